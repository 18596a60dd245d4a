"""Tests that streaming jobs match batch results despite out-of-order data, restarts and replays."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from seriesmill.jobs.feed_reports import FeedReports
from seriesmill.jobs.merges import ReleaseTable
from seriesmill.plans import streams
from seriesmill.sources.buckets import BucketSnapshot
from seriesmill.sources.datasets import load_stream
from seriesmill.streaming.activity import (
    track_change_triggers,
    track_daily_activity,
    track_sessions,
)
from seriesmill.streaming.arrivals import record_arrivals, refresh_on_arrival
from seriesmill.streaming.observations import track_best_years, track_newest_values
from seriesmill.streaming.population import track_figure_changes
from tests.awkward_rows import HEADER
from tests.support import (
    assert_same_rows,
    make_timestamp,
    delete_checkpoint_commit,
    create_df,
    read_dataset,
    collect_rows,
    run_sql,
    write_table,
)

JOBS = [
    (record_arrivals, "object_events", streams.STREAM_ARRIVALS_SQL),
    (track_daily_activity, "object_events", streams.STREAM_DAILY_ACTIVITY_SQL),
    (track_sessions, "object_events", streams.STREAM_SYNC_SESSIONS_SQL),
    (track_change_triggers, "object_events", streams.STREAM_UNTRIGGERED_CHANGES_SQL),
    (track_newest_values, "observations", streams.STREAM_SERIES_UPSERT_SQL),
    (track_best_years, "observations", streams.STREAM_BEST_YEAR_SQL),
    (track_figure_changes, "api_responses", streams.STREAM_POPULATION_CHANGES_SQL),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends a Parquet file to a table and returns the table's stream."""

    def append_batch(table: str, rows: list[tuple]):
        table_dir = tmp_path / f"{table}.parquet"
        write_table(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows
        )
        return load_stream(spark, str(tmp_path), table)

    return append_batch


def make_event(
    event_id: int, seconds: float, object_key: str = "population.json"
) -> tuple:
    return (
        event_id,
        1,
        object_key,
        "created",
        1,
        make_timestamp(seconds),
        make_timestamp(seconds),
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_out_of_order_and_replayed_batches_match_sql(
    mixed_dataset, deliver, tmp_path, job, table, sql
):
    rows = read_dataset(mixed_dataset)[table]
    output_dir = tmp_path / "output"
    random.Random(3).shuffle(rows)
    job(deliver(table, rows[0::3]), str(output_dir))
    assert_same_rows(
        job(deliver(table, rows[1::3]), str(output_dir)), run_sql(tmp_path, sql)
    )
    delete_checkpoint_commit(output_dir, 1)
    assert_same_rows(
        job(deliver(table, rows[2::3]), str(output_dir)), run_sql(tmp_path, sql)
    )


def measure_file_scan_ratio(directory: Path, action) -> float:
    files = list(directory.rglob("*.parquet"))
    for file in files:
        os.utime(file, (0, file.stat().st_mtime))
    action()
    scan_ratio = sum(file.stat().st_atime > 0 for file in files) / len(files)
    if files[0].read_bytes() and not files[0].stat().st_atime:
        pytest.skip("this file system does not record when a file is read")
    return scan_ratio


def make_small_batch(table: str, rows: list[tuple]) -> list[tuple]:
    """Build two observation revisions decades apart, or one new entry at the end of a log table."""
    if table == "observations":
        years = enumerate(["1995", "2023"], 10**10)
        return [
            (line_id, make_timestamp(), "PRS30006032", year, "Q01", "1", None)
            for line_id, year in years
        ]
    if table == "api_responses":
        return [(10**10, *max(rows, key=lambda row: row[2])[1:3], 200, "{}")]
    return [(10**10, *max(rows, key=lambda row: row[5])[1:])]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (track_newest_values, "observations"),
        (track_best_years, "observations"),
        (track_sessions, "object_events"),
        (track_figure_changes, "api_responses"),
    ],
)
def test_small_batch_scans_few_existing_files(
    spark, mixed_dataset, deliver, tmp_path, job, table
):
    rows = read_dataset(mixed_dataset)[table]
    output_dir = tmp_path / "output"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.iterdir())
    job(deliver(table, rows), str(output_dir))
    stream_df = deliver(table, make_small_batch(table, rows))
    assert (
        0
        < measure_file_scan_ratio(output_dir, lambda: job(stream_df, str(output_dir)))
        < 0.05
    )
    assert set(checkpoint_dir.iterdir()) == scratch_before


def test_small_merge_scans_few_existing_files(spark, mixed_dataset, tmp_path):
    rows = read_dataset(mixed_dataset)["observations"]
    table = ReleaseTable(spark, str(tmp_path))
    table.merge(create_df(spark, rows, "observations"))
    batch_df = create_df(spark, make_small_batch("observations", rows), "observations")
    assert 0 < measure_file_scan_ratio(tmp_path, lambda: table.merge(batch_df)) < 0.05


def test_late_event_merges_only_adjacent_sessions(deliver, tmp_path):
    initial_events = [
        make_event(1, -5000),
        make_event(2, -300),
        make_event(3, 0),
        make_event(4, 600),
        make_event(5, 900, "other"),
    ]
    assert (
        track_sessions(
            deliver("object_events", initial_events), f"{tmp_path}/output"
        ).count()
        == 3
    )
    sessions_df = track_sessions(
        deliver("object_events", [make_event(6, 300)]), f"{tmp_path}/output"
    )
    expected = [
        (1, make_timestamp(-5000), make_timestamp(-5000), 1, 1, True),
        (1, make_timestamp(-300), make_timestamp(900), 5, 2, True),
    ]
    assert_same_rows(sessions_df, expected)


def test_revision_in_file_with_old_mtime_updates_best_year(deliver, tmp_path):
    initial_rows = [
        (1, make_timestamp(), "A", "2013", "Q01", "5", None),
        (2, make_timestamp(), "A", "2014", "Q01", "9", None),
    ]
    track_best_years(deliver("observations", initial_rows), f"{tmp_path}/output")
    revision_df = deliver(
        "observations", [(3, make_timestamp(), "A", "2014", "Q01", "1", "R")]
    )
    os.utime(tmp_path / "observations.parquet/1.parquet", (1, 1))
    assert collect_rows(track_best_years(revision_df, f"{tmp_path}/output")) == [
        ("A", 2013, 5.0)
    ]


def test_retries_failed_refresh_and_ignores_redelivered_event(spark, deliver, tmp_path):
    reports = FeedReports(spark, f"{tmp_path}/output")

    def refresh(events: list[tuple], population_json: bytes | None):
        def get_bucket_snapshot():
            if population_json is None:
                raise OSError("the store is down")
            series_object = (
                1,
                "pr.data.0.Current",
                make_timestamp(),
                HEADER + b"A\t2013\tQ01\t1\t",
            )
            objects = [
                series_object,
                (1, "population.json", make_timestamp(), population_json),
            ]
            return BucketSnapshot(create_df(spark, objects, "bucket_objects"))

        stream_df = deliver("object_events", events)
        return collect_rows(
            refresh_on_arrival(
                stream_df, get_bucket_snapshot, reports, f"{tmp_path}/output"
            )
        )

    with pytest.raises(StreamingQueryException, match="the store is down"):
        refresh([make_event(2, 10)], None)
    assert refresh([], b'{"data": [{"Year": 2013, "Population": 5}]}') == [(1, 1, 2)]
    assert refresh(
        [make_event(2, 10), make_event(3, 20, "pr.data.0.Current")], None
    ) == [(1, 1, 2)]
    assert collect_rows(reports.reports().best_year) == [(1, "A", 2013, 1.0)]

    assert refresh([make_event(1, 0)], b"broken") == [(1, 2, 2)]
    assert reports.reports().best_year.isEmpty()
    assert collect_rows(reports.summary().select("reason")) == [
        ("population.json: invalid json",)
    ]
