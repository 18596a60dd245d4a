"""Tests that data that grows with the input is never broadcast, even when its files are small."""

import re

import pytest

from seriesmill.operators.joins import BROADCAST_ROWS
from seriesmill.plans import discover_queries
from seriesmill.sources.buckets import BucketSnapshot, build_object_refs
from seriesmill.sources.tables import Table
from tests.support import make_timestamp, create_df, collect_rows, write_dataset

# The site, series file and population document are synthetic test data.
BASE_URL = "https://files.example/open/"
SERIES_KEY = "pr.data.0.Current"
SERIES_FILE = (
    b"series_id\tyear\tperiod\tvalue\tfootnote_codes\nPRS30006032\t2015\tQ01\t1.5\t\n"
)
POPULATION_DOCUMENT = '{"data": [{"Year": 2015, "Population": 300}]}'


@pytest.fixture
def broadcast_for(spark, monkeypatch, capsys):
    """Return a function that finds the columns broadcast by a query plan or intermediate writes."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def explain_and_get_writer(df):
        df.explain("formatted")
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(explain_and_get_writer))

    def get_broadcast_columns(df) -> set[str]:
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) BroadcastExchange\nInput .*", capsys.readouterr().out
        )
        return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))

    return get_broadcast_columns


@pytest.fixture
def run(spark, tmp_path, broadcast_for):
    """Return a function that runs a query on one feed and returns rows and broadcast columns."""
    dataset = write_dataset(
        tmp_path,
        feeds=[(1, "mirror", BASE_URL, "https://api.example/")],
        index_pages=[
            (
                BASE_URL,
                200,
                f'<a href="{SERIES_KEY}">now</a><a href="old/">earlier</a>',
            ),
            (f"{BASE_URL}old/", 200, '<a href="notes">notes</a><a href="./">here</a>'),
        ],
        remote_files=[(BASE_URL + SERIES_KEY, 200, make_timestamp(), SERIES_FILE)],
        api_responses=[(1, 1, make_timestamp(), 200, POPULATION_DOCUMENT)],
        bucket_objects=[
            (1, SERIES_KEY, make_timestamp(), SERIES_FILE),
            (1, "population.json", make_timestamp(), POPULATION_DOCUMENT.encode()),
        ],
        object_events=[
            (
                9,
                1,
                "population.json",
                "created",
                len(POPULATION_DOCUMENT),
                make_timestamp(),
                make_timestamp(),
            )
        ],
    )

    def run_query(query_name: str) -> tuple[list[tuple], set[str]]:
        result_df = discover_queries()[query_name](spark, dataset)
        broadcast_columns = broadcast_for(result_df)
        return collect_rows(result_df), broadcast_columns

    return run_query


def test_feed_reports_do_not_broadcast_population(run):
    rows, broadcast_columns = run("bucket_analytics")
    assert rows == [(1, "analytics complete", 300.0, None, 1, 1)]
    assert "population" not in broadcast_columns


def test_landed_documents_are_not_broadcast(run):
    rows, broadcast_columns = run("landing_to_log")
    assert (1, "summary", 1, "analytics complete", 300.0, None, 1) in rows
    assert not broadcast_columns & {"records", "population"}


def test_triggered_run_does_not_broadcast_documents_or_population(run):
    rows, broadcast_columns = run("recompute_on_arrival")
    assert rows == [(1, 1, 9, "analytics complete", 300.0, None, 1, 1)]
    assert not broadcast_columns & {"content", "records", "population"}


def test_daily_chain_does_not_broadcast_files_or_population(run):
    rows, broadcast_columns = run("ingest_to_reports")
    assert (
        1,
        "series_population",
        "PRS30006032",
        2015,
        "Q01",
        1.5,
        300,
        None,
        None,
    ) in rows
    assert not broadcast_columns & {
        "html",
        "content",
        "object_key",
        "records",
        "population",
    }


def test_crawl_does_not_broadcast_pages_or_visited_directories(run):
    rows, broadcast_columns = run("crawl_directories")
    assert sorted(rows) == [(1, "old/notes", 1), (1, SERIES_KEY, 0)]
    assert not broadcast_columns


def test_triggered_run_does_not_broadcast_summaries_or_triggers(run):
    rows, broadcast_columns = run("recompute_on_arrival")
    assert rows == [(1, 1, 9, "analytics complete", 300.0, None, 1, 1)]
    assert broadcast_columns <= {"feed_id"}


@pytest.mark.parametrize(
    ("count", "broadcast"), [(3, {"key"}), (BROADCAST_ROWS + 1, set())]
)
def test_only_small_redelivered_batches_are_broadcast(
    spark, tmp_path, broadcast_for, count, broadcast
):
    table = Table(spark, str(tmp_path), ["key"])
    table.insert(spark.range(count).toDF("key"))
    inserted_df = table.insert(spark.range(count + 1).toDF("key"))
    assert broadcast_for(inserted_df) == broadcast
    assert collect_rows(inserted_df) == [(count,)]


def test_table_read_does_not_broadcast_large_set_of_upserted_keys(
    spark, tmp_path, broadcast_for
):
    table = Table(spark, str(tmp_path), ["key"])
    for value, count in enumerate([BROADCAST_ROWS + 3, BROADCAST_ROWS + 1, 1]):
        table.upsert(spark.range(count).selectExpr("id AS key", f"{value} AS value"))
    counts_df = table.read().groupBy("value").count()
    assert not broadcast_for(counts_df)
    assert sorted(collect_rows(counts_df)) == [(0, 2), (1, BROADCAST_ROWS), (2, 1)]


def test_snapshot_does_not_broadcast_large_set_of_object_refs(spark, broadcast_for):
    objects = [
        (feed_id, SERIES_KEY, make_timestamp(), SERIES_FILE) for feed_id in (-1, 1)
    ]
    snapshot = BucketSnapshot(create_df(spark, objects, "bucket_objects"))
    object_refs = build_object_refs(
        spark.range(BROADCAST_ROWS + 1).toDF("feed_id"), SERIES_KEY
    )
    for result_df in (
        snapshot.read(object_refs),
        snapshot.open_text(object_refs).headers,
    ):
        assert not broadcast_for(result_df)
        assert collect_rows(result_df.select("feed_id")) == [(1,)]
