"""Tests for merging releases into the stored observations, using synthetic data."""

import re

import pytest

from seriesmill.jobs.merges import ReleaseTable
from seriesmill.operators.joins import BROADCAST_ROWS
from tests.support import assert_same_rows, make_timestamp, create_df, collect_rows


def release(spark, day: int, *lines: tuple):
    """Build raw observations for Q1 2020 from (series_id, value) pairs."""
    rows = [
        (line_id, make_timestamp(day=day), series_id, "2020", "Q01", value, None)
        for line_id, (series_id, value) in enumerate(lines)
    ]
    return create_df(spark, rows, "observations")


@pytest.fixture
def table(spark, tmp_path) -> ReleaseTable:
    release_table = ReleaseTable(spark, str(tmp_path))
    release_table.merge(release(spark, 1, ("A", "1"), ("B", "2")))
    return release_table


def test_large_batch_uses_single_sort_merge_join(
    spark, table, monkeypatch, written_plans
):
    monkeypatch.setattr("seriesmill.operators.joins.BROADCAST_ROWS", 1)
    table.merge(release(spark, 2, ("A", "5"), ("C", "3")))
    assert re.findall(r"\w+Join", written_plans[-1]) == ["SortMergeJoin"]


def test_read_looks_up_only_replaced_keys(spark, table, monkeypatch):
    table.merge(release(spark, 2, ("A", "5"), ("C", "3")))
    lookup_keys = []

    def capture_keys(keys_df):
        lookup_keys.extend(collect_rows(keys_df.select("series_id")))
        return keys_df

    monkeypatch.setattr("seriesmill.sources.tables.shuffled_if_long", capture_keys)
    assert table.read().count() == 3
    assert lookup_keys == [("A",)]


@pytest.mark.parametrize("broadcast_rows", [0, BROADCAST_ROWS])
def test_dirty_and_empty_batches_keep_one_row_per_key(
    spark, table, monkeypatch, broadcast_rows
):
    def merge_and_read(day: int, *lines: tuple):
        table.merge(release(spark, day, *lines))
        return table.read().select("series_id", "value", "previous_value", "action")

    def make_untouched_rows(**values: float) -> list[tuple]:
        return [
            (series_id, value, value, "untouched")
            for series_id, value in values.items()
        ]

    monkeypatch.setattr("seriesmill.operators.joins.BROADCAST_ROWS", broadcast_rows)
    table.table.fold_every = 4
    dirty_lines = [(None, "1"), ("", "1"), ("B", None), ("B", "junk"), ("C", "9")]
    merge_and_read(2, *dirty_lines, (" C ", "3"), ("D", "4"), ("D", "4"), ("A", "5"))
    day_3_rows = [
        ("A", 5.0, 5.0, "unchanged"),
        ("C", 6.0, 3.0, "updated"),
        ("E", 7.0, None, "inserted"),
    ]
    assert_same_rows(
        merge_and_read(3, ("A", "5"), ("C", "6"), ("E", "7")),
        day_3_rows + make_untouched_rows(B=2.0, D=4.0),
    )
    assert_same_rows(
        merge_and_read(4), make_untouched_rows(A=5.0, B=2.0, C=6.0, D=4.0, E=7.0)
    )
