"""Scalability tests for physical plans, data skew and broadcast thresholds."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, last, row_number, spark_partition_id

from seriesmill.operators.hierarchy import find_ancestors
from seriesmill.operators.joins import (
    SALTS,
    hot_key_salts,
    join_on_few_keys,
    null_safe_join,
    salted_join,
    salted_null_safe_join,
)
from seriesmill.operators.ordering import with_row_number, with_preceding_value
from seriesmill.operators.series_files import parse_file_lines
from seriesmill.plans import discover_queries
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.files import read_series_file, write_series_file
from tests.awkward_rows import HEADER
from tests.support import assert_same_rows, create_df, collect_rows, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def plan(spark, data_root, explain):
    def get_query_plan(query_name: str) -> str:
        with settings(spark, NO_AUTOMATIC_BROADCASTS):
            return explain(
                discover_queries()[query_name](spark, str(data_root / "sf0.001"))
            )

    return get_query_plan


def test_scans_prune_columns_and_push_down_filters(plan):
    assert not re.findall("footnote_codes|released_at", plan("best_year"))
    assert "StringContains(series_id,PRS30006032)" in plan("series_with_population")
    assert "StringStartsWith(object_key,pr.data.)" in plan("series_file_validation")


def test_file_contents_are_hashed_before_any_shuffle(plan):
    for query_name in (
        "sync_plan",
        "sync_shortcut_audit",
        "duplicate_objects",
        "key_collisions",
    ):
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan(query_name))
        assert shuffle_inputs and not any(
            "content#" in columns for columns in shuffle_inputs
        ), query_name


def test_blocks_are_split_once_and_empty_blocks_yield_no_rows(spark, tmp_path, explain):
    # Synthetic files: duplicate lines around blank blocks, header only, empty and invalid UTF-8.
    line = b"A\t2013\tQ01\t1\t\n"
    contents = [
        HEADER + line + b"\n" * 100 + line + b"B",
        HEADER,
        b"",
        HEADER + b"\xff",
    ]
    objects = [(feed_id, "file", content) for feed_id, content in enumerate(contents)]
    store = BucketStore(spark, str(tmp_path), block_bytes=20)
    store.write(
        create_df(spark, objects, "feed_id bigint, object_key string, content binary")
    )
    lines_df = parse_file_lines(store.open_text(store.list_objects()))
    assert explain(lines_df).count("array_remove(split(") == 1
    expected = [(0, "file", line_no, "A", "2013", "Q01", "1", "") for line_no in (1, 2)]
    assert_same_rows(lines_df, [*expected, (0, "file", 3, "B", None, None, None, None)])


def test_sector_leaders_applies_partial_window_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 3, Partial", plan("sector_leaders"))


def test_lookup_too_large_to_broadcast_is_salted(spark, explain):
    df = create_df(
        spark, [(n, (None, 1, 2)[n % 3]) for n in range(90)], "id int, year int"
    )
    lookup_df = create_df(
        spark, [(None, 10), (1, 11), (1, 12), (5, 13)], "year int, people int"
    )
    matches_by_year = {None: [10], 1: [11, 12], 2: [None]}
    expected = [
        (*row, population)
        for row in collect_rows(df)
        for population in matches_by_year[row[1]]
    ]
    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        for broadcast_rows, is_broadcast in ((4, True), (3, False)):
            joined_df = join_on_few_keys(df, lookup_df, ["year"], broadcast_rows)
            assert ("Broadcast" in explain(joined_df)) == is_broadcast
            assert_same_rows(joined_df, expected)


def test_salted_join_reduces_skew_and_matches_unsalted_join(spark):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 7 ELSE id END AS key"
    )
    lookup_df = df.filter("key < 5000").groupBy("key").count()
    with settings(spark, NO_AUTOMATIC_BROADCASTS | NO_PARTITION_COALESCING):
        for salts in (SALTS, hot_key_salts(df, "key")):
            joined_df = salted_join(df, lookup_df, ["key"], "left", salts)
            assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
            partition_sizes = Counter(
                row[-1]
                for row in collect_rows(joined_df.select("*", spark_partition_id()))
            )
            assert max(partition_sizes.values()) < 1500


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_salted_null_safe_join_reduces_skew_without_broadcast(spark, explain, hot):
    key_exprs = (
        f"CASE WHEN id < 3000 THEN {hot} ELSE id END AS feed",
        "nullif(id DIV 4000, 0) AS year",
    )
    df = spark.range(6000).selectExpr("id", *key_exprs)
    lookup_df = df.filter("id BETWEEN 2998 AND 5000").withColumnRenamed("id", "people")
    with settings(spark, NO_PARTITION_COALESCING):
        joined_df = salted_null_safe_join(df, lookup_df, ["feed", "year"])
        assert "Broadcast" not in explain(joined_df) + explain(
            salted_join(df, lookup_df, ["feed"])
        )
        assert_same_rows(joined_df, null_safe_join(df, lookup_df, ["feed", "year"]))
        partition_sizes = Counter(
            row[-1] for row in collect_rows(joined_df.select("*", spark_partition_id()))
        )
        assert max(partition_sizes.values()) < 3000


def test_order_is_preserved_across_partitions_of_skewed_group(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("hhhhab"), n, n if rng.random() < 0.02 else None)
        for n in range(600)
    ]
    df = create_df(
        spark, rng.sample(rows, len(rows)), "key string, place int, value int"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with settings(spark, NO_PARTITION_COALESCING):
        result_df = with_preceding_value(df, ["key"], ["place"], col("value"), "last")
        assert len(result_df.inputFiles()) > 4
        assert_same_rows(
            result_df, df.select("*", last("value", True).over(preceding_window))
        )
        assert_same_rows(
            with_row_number(df, ["place"], "n"), [(*row, row[1] + 1) for row in rows]
        )


@pytest.fixture
def slices_of_fifty(monkeypatch):
    monkeypatch.setattr("seriesmill.operators.ordering.SLICE_ROWS", 50, raising=False)


def test_partition_count_scales_with_row_count(spark, slices_of_fifty):
    df = spark.range(1000).selectExpr(
        "id % 10 = 0 AS key", "999 - id AS place", "if(id % 170 = 3, id, NULL) AS value"
    )
    window = Window.partitionBy("key").orderBy("place")
    preceding_value = last("value", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    for result_df, expected_col in (
        (with_row_number(df, ["place"], "n", ["key"]), row_number().over(window)),
        (
            with_preceding_value(df, ["key"], ["place"], col("value"), "last"),
            preceding_value,
        ),
    ):
        actual_rows = collect_rows(result_df.select("*", spark_partition_id()))
        assert_same_rows(
            [row[:-1] for row in actual_rows], df.select("*", expected_col)
        )
        assert max(Counter(row[-1] for row in actual_rows).values()) <= 75


def test_large_series_file_is_written_as_small_sorted_parts(
    spark, tmp_path, slices_of_fifty
):
    lines = [(n, None, "S", "2020", "Q01", str(n), "P") for n in range(1000)]
    unordered_df = create_df(
        spark, random.Random(5).sample(lines, len(lines)), "observations"
    )
    write_series_file(unordered_df, f"{tmp_path}/file")
    parts = [
        part.read_text().splitlines()[1:] for part in (tmp_path / "file").glob("part-*")
    ]
    assert max(map(len, parts)) <= 75
    reloaded_df = read_series_file(spark, f"{tmp_path}/file").select("line_id", "value")
    assert [int(value) for _, value in sorted(collect_rows(reloaded_df))] == list(
        range(1000)
    )


def test_transitive_closure_handles_deep_and_cyclic_hierarchies(spark):
    chain_edges = [(node, node + 1) for node in range(20)]
    cycle_edges = [(100, 101), (101, 102), (102, 100), (103, 100)]
    expected = [(node, ancestor) for node in range(20) for ancestor in range(node, 20)]
    expected += [
        (node, ancestor)
        for node, _ in cycle_edges
        for ancestor in {node, 100, 101, 102}
    ]
    assert_same_rows(
        find_ancestors(
            create_df(spark, chain_edges + cycle_edges, "node int, parent int")
        ),
        expected,
    )
