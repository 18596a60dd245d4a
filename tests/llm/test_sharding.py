"""Test shard assignment against the optimal contiguous partitioning."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from seriesmill.llm.queries import document_shards
from seriesmill.llm.sharding import (
    Boundaries,
    assign_shards,
    find_min_capacity,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, simulate_cluster, documents, with_clashes


def reference_minimax_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.array([0, *itertools.accumulate(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[:i], end - prefix_sums[:i]).min()
            for i, end in enumerate(prefix_sums, 1)
        ]
    return best[-1]


def run_sharding(spark, rows, num_shards):
    df = with_clashes(spark.createDataFrame(rows, "id long, bytes long, cluster long"))
    df = df.withColumn("shard", lit("old"))
    return assign_shards(df, num_shards, col("bytes"), col("cluster"), col("id"))


@pytest.mark.parametrize(
    ("count", "copies", "shards"), [(3_000, 0, 7), (600, 300, 5), (3, 2, 8), (9, 0, 1)]
)
def test_minimizes_max_shard_size(spark, count, copies, shards):
    rng = random.Random(count)
    sizes = [int(rng.lognormvariate(4, 1.5)) + 1 for _ in range(count)]
    rows = [(i, size, rng.randrange(count)) for i, size in enumerate(sizes)]
    rows += [(None, 150, count // 2)] * copies
    with simulate_cluster(spark):
        actual = (
            run_sharding(spark, rows, shards).toPandas().sort_values(["shard", "slot"])
        )
    assert len(actual) == len(rows) and actual.shard.between(0, shards - 1).all()
    assert actual.cluster.is_monotonic_increasing
    assert (actual.groupby("cluster").shard.nunique() == 1).all()
    assert (actual.slot == actual.groupby("shard").cumcount()).all()
    group_sizes = actual.groupby("cluster").bytes.sum().tolist()
    assert actual.groupby("shard").bytes.sum().max() == reference_minimax_shard_size(
        group_sizes, shards
    )


@pytest.mark.parametrize("place", [-1, 400, 900])
def test_balances_remaining_shards_around_oversized_group(spark, place):
    rows = [(i, 1, i) for i in range(700)] + [(None, 350, place)]
    sizes = sorted(run_sharding(spark, rows, 8).toPandas().groupby("shard").bytes.sum())
    assert sizes == pytest.approx([100] * 7 + [350], abs=1)


def test_capacity_search_fetches_small_subset_of_boundaries(spark):
    boundaries = Boundaries(
        spark.range(200_000).selectExpr("7 * id AS start", "7 * id + 7 AS end")
    )
    assert find_min_capacity(boundaries, 6) == 7 * 33_334
    assert sum(map(len, boundaries._pages.values())) < 2_000


def test_colocates_duplicate_texts_and_assigns_slots_to_edge_case_rows(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    actual = document_shards(spark, str(tmp_path)).collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, _, _ in EDGE_CASE_ROWS
    )
    assert Counter(row[:2] for row in actual) == expected_sizes
    assert len({(row.shard, row.slot) for row in actual}) == len(EDGE_CASE_ROWS)
    non_empty = [row for row in actual if row.size > 1]
    assert len({(row.text_crc32, row.shard) for row in non_empty}) == len(
        {r.text_crc32 for r in non_empty}
    )


def test_written_shards_read_back_in_order(spark, tmp_path):
    rows = [(i, None if i % 2 else 0, i // 3 or None) for i in range(60)]
    write_shards(run_sharding(spark, rows, 4), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ] == list(range(60))
    assert len({file.parent for file in files}) == 4


def test_empty_input_returns_no_rows(spark):
    assert run_sharding(spark, [], 16).isEmpty()
