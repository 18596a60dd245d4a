"""Query tests on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from seriesmill.plans import discover_queries
from tests.awkward_rows import HEADER, BASE_URL
from tests.support import assert_same_rows, make_timestamp, write_dataset

FIRST, SECOND, THIRD, FOURTH = (make_timestamp(day=day) for day in (1, 2, 3, 4))


@pytest.fixture
def check(spark, tmp_path):
    """Assert a query's result on the given tables, adding sequential IDs where required."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        for table in tables.keys() & {
            "observations",
            "area_population",
            "api_responses",
        }:
            tables[table] = [
                (row_id, *row) for row_id, row in enumerate(tables[table], 1)
            ]
        assert_same_rows(
            discover_queries()[query_name](spark, write_dataset(tmp_path, **tables)),
            expected,
        )

    return assert_query_result


def make_quarterly_rows(
    series_id: str, year: int, *values, released=FIRST
) -> list[tuple]:
    """Build observation rows for periods Q01, Q02, ..., skipping None values."""
    periods = (
        (f"Q0{quarter}", value)
        for quarter, value in enumerate(values, 1)
        if value is not None
    )
    return [
        (released, series_id, str(year), period, str(value), None)
        for period, value in periods
    ]


def listed(series_id: str, sector="S", duration="IX", seasonal="U", area_id=1) -> tuple:
    return series_id, None, sector, "M", duration, seasonal, area_id, None, None


def people(area_id: int, *yearly_populations: tuple) -> list[tuple]:
    return [
        (area_id, None, str(year), str(population))
        for year, population in yearly_populations
    ]


def notice(
    event_id: int, key: str, event_time, size=None, kind="created", feed_id=1
) -> tuple:
    return event_id, feed_id, key, kind, size, event_time, event_time


def document(*yearly_populations: tuple) -> str:
    records = [
        f'{{"Year": {year}, "Population": {population}}}'
        for year, population in yearly_populations
    ]
    return f'{{"data": [{", ".join(records)}]}}'


FEEDS = [(feed_id, "b", f"{BASE_URL}{feed_id}/", BASE_URL) for feed_id in (1, 2)]


def test_growth_is_null_after_gap_or_zero_value(check):
    expected = [
        ("A", 2013, "Q01", -2.0, None, None, None),
        ("A", 2013, "Q02", 0.0, 100.0, None, None),
        ("A", 2013, "Q03", 4.0, None, None, None),
        ("A", 2013, "Q04", 5.0, 25.0, None, 1.75),
        ("A", 2014, "Q02", 3.0, None, None, None),
        ("A", 2014, "Q03", 6.0, 100.0, 50.0, None),
    ]
    rows = make_quarterly_rows("A", 2013, -2, 0, 4, 5, 99) + make_quarterly_rows(
        "A", 2014, None, 3, 6
    )
    check("series_growth", expected, observations=rows)


def test_gaps_are_reported_only_between_observed_quarters(check):
    rows = make_quarterly_rows("A", 2013, None, 1, "junk", 1) + make_quarterly_rows(
        "A", 2015, None, 1, None, None, 9
    )
    expected = [("A", 2013, "Q03", 2013, "Q03", 1), ("A", 2014, "Q01", 2015, "Q01", 5)]
    check(
        "series_gaps",
        expected,
        observations=rows + make_quarterly_rows("WHOLE", 2013, 1, 1),
    )


def test_seasonal_adjustment_recovers_linear_trend(check):
    seasonal_effects = [3.0, -1.0, -4.0, 2.0]
    rows = [
        row
        for series_id in ("A", "ADJUSTED")
        for row in make_quarterly_rows(series_id, 2013, 3, 0, -2, 5)
        + make_quarterly_rows(series_id, 2014, 7, 4, 2, 9)
    ]
    rows += make_quarterly_rows("SHORT", 2013, 1, 2, 3, 4) + make_quarterly_rows(
        "SHORT", 2014, 1, 2, 3
    )
    expected = [
        (
            "A",
            2013 + offset // 4,
            f"Q0{offset % 4 + 1}",
            offset + effect,
            effect,
            float(offset),
        )
        for offset, effect in enumerate(seasonal_effects * 2)
    ]
    catalog = [listed("A"), listed("ADJUSTED", seasonal="S"), listed("SHORT")]
    check("seasonal_adjustment", expected, observations=rows, series_catalog=catalog)


def test_annual_average_tolerance_is_one_tenth(check):
    rows = make_quarterly_rows("A", 2013, 1, 2, 3, 4, 2.6) + make_quarterly_rows(
        "A", 2014, 1, 2, 3, 4, 2.399
    )
    rows += make_quarterly_rows("A", 2015, 1, None, 3, 4, 2) + make_quarterly_rows(
        "A", 2016, 0, 0, 0, 1
    )
    expected = [
        ("A", 2013, 1.0, 2.0, 3.0, 4.0, 2.6, 2.5, True),
        ("A", 2014, 1.0, 2.0, 3.0, 4.0, 2.399, 2.5, False),
        ("A", 2015, 1.0, None, 3.0, 4.0, 2.0, None, None),
        ("A", 2016, 0.0, 0.0, 0.0, 1.0, None, 0.25, None),
    ]
    check("series_quarter_table", expected, observations=rows)


def test_best_complete_year_breaks_ties_by_earliest_year(check):
    rows = make_quarterly_rows("A", 2014, 0.1, 0.2, 0, 0, 50) + make_quarterly_rows(
        "A", 2013, 0.3, 0, 0, 0
    )
    rows += make_quarterly_rows("A", 2015, 9, 9, 9, "NA") + make_quarterly_rows(
        "B", 2013, 1
    )
    check("best_complete_year", [("A", 2013, 0.3, 2)], observations=rows)


def test_best_year_uses_values_as_of_each_release(check):
    rows = make_quarterly_rows("A", 2014, 5, released=THIRD) + make_quarterly_rows(
        "A", 2013, 2, 3
    )
    rows += make_quarterly_rows("A", 2014, 6, released=SECOND) + make_quarterly_rows(
        "A", 2012, 1, released=FOURTH
    )
    expected = [
        ("A", FIRST, 2013, 5.0, False),
        ("A", SECOND, 2014, 6.0, True),
        ("A", THIRD, 2013, 5.0, True),
        ("A", FOURTH, 2013, 5.0, False),
    ]
    check("best_year_by_release", expected, observations=rows)


def test_reverting_to_earlier_value_creates_new_version(check):
    releases = [
        (FOURTH, "1"),
        (FIRST, "1.0"),
        (SECOND, "1e0"),
        (THIRD, "9"),
        (THIRD, "1.3"),
    ]
    rows = [
        row
        for released, value in releases
        for row in make_quarterly_rows("A", 2013, value, released=released)
    ]
    expected = [
        ("A", 2013, "Q01", 1, 1.0, FIRST, THIRD, None),
        ("A", 2013, "Q01", 2, 1.3, THIRD, FOURTH, 0.3),
        ("A", 2013, "Q01", 3, 1.0, FOURTH, None, -0.3),
    ]
    check("series_revision_history", expected, observations=rows)


def test_observation_reverted_to_initial_value_counts_as_unrevised(check):
    rows = make_quarterly_rows("A", 2013, 1, 5, 7, 9) + make_quarterly_rows(
        "A", 2013, 4, 4, 0, released=SECOND
    )
    rows += make_quarterly_rows(
        "A", 2013, None, None, 7, released=THIRD
    ) + make_quarterly_rows("UNLISTED", 2013, 1)
    expected = [("M", "IX", 4, 2, 1.0, 2.0), (None, None, 1, 0, None, None)]
    check("revision_summary", expected, observations=rows, series_catalog=[listed("A")])


def test_sector_leaders_break_ties_by_series_id_in_code_point_order(check):
    totals = {
        "b": 5,
        "Z": 5,
        "top": 7,
        "c": 5,
        "uncoded": 9,
        "unlisted": 9,
        "alone": -1,
    }
    rows = [
        row
        for series_id, total in totals.items()
        for row in make_quarterly_rows(series_id, 2013, total - 1, 1)
    ]
    catalog = [
        *map(listed, ["b", "Z", "top", "c"]),
        listed("uncoded", None),
        listed("alone", "T"),
    ]
    rankings = [
        ("S", 1, "top", 7.0),
        ("S", 2, "Z", 5.0),
        ("S", 3, "b", 5.0),
        ("T", 1, "alone", -1.0),
    ]
    expected = [(sector, "M", "IX", 2013, *ranking) for sector, *ranking in rankings]
    check("sector_leaders", expected, observations=rows, series_catalog=catalog)


def test_rollup_counts_series_once_per_ancestor_sector(check):
    parents = {"leaf": "up", "up": "top", "top": "up", "other": "gone"}
    metrics_by_sector = {
        "leaf": (1, 2, 3.0, 1.5),
        "up": (2, 3, 9.0, 3.0),
        "top": (2, 3, 9.0, 3.0),
    }
    check(
        "sector_tree_rollup",
        [
            (sector, "IX", 2013, *metrics)
            for sector, metrics in metrics_by_sector.items()
        ],
        observations=make_quarterly_rows("A", 2013, 1, 2, None, None, 50)
        + [
            row
            for series_id in "BCD"
            for row in make_quarterly_rows(series_id, 2013, 6)
        ],
        series_catalog=[
            *map(listed, "ABC", ["leaf", "top", "gone"]),
            listed("D", "other", None),
        ],
        code_lists=[("sector", code, None, parent) for code, parent in parents.items()],
    )


def test_per_capita_uses_latest_population_as_of_year(check):
    rows = [
        row
        for year in (2011, 2013, 2014)
        for row in make_quarterly_rows("A", year, 1, 2)
    ]
    expected = [
        ("A", 2011, 3.0, 1, None, None, None),
        ("A", 2013, 3.0, 1, 2012, 1500, 2000.0),
        ("A", 2014, 3.0, 1, 2014, 0, None),
        ("UNLISTED", 2013, 4.0, None, None, None, None),
    ]
    check(
        "series_per_capita",
        expected,
        observations=rows + make_quarterly_rows("UNLISTED", 2013, 4),
        series_catalog=[listed("A")],
        area_population=people(1, (2012, 9), (2012, 1500.9), (2013, "junk"), (2014, 0)),
    )


def test_correlation_is_null_for_zero_variance(check):
    values_by_series = {
        "A": (1, 3, 2),
        "FLAT": (0.1, 0.1, 0.1),
        "STILL": (1, 2, 3),
        "SHORT": (1, 2),
    }
    check(
        "series_population_correlation",
        [("A", 3, 0.5, 0.05), ("FLAT", 3, None, 0.0), ("STILL", 3, None, None)],
        observations=[
            row
            for series_id, values in values_by_series.items()
            for year, value in enumerate(values, 2013)
            for row in make_quarterly_rows(series_id, year, value, 77)
        ],
        series_catalog=[
            listed(series_id, area_id=1 + (series_id == "STILL"))
            for series_id in values_by_series
        ],
        area_population=people(1, (2013, 10), (2014, 20), (2015, 30))
        + people(2, (2013, 7), (2014, 7), (2015, 7)),
    )


def test_missing_years_are_linearly_interpolated(check):
    population_rows = people(1, (2010, 0), (2013, 1), (2013, 10), (2014, "")) + people(
        2, (2000, 5)
    )
    expected = [
        (1, 2010, 0.0, False, None),
        (1, 2011, 10 / 3, True, None),
        (1, 2012, 20 / 3, True, 2.0),
        (1, 2013, 10.0, False, 1.5),
        (2, 2000, 5.0, False, None),
    ]
    check(
        "population_gap_fill",
        expected,
        area_population=population_rows + people(3, ("x", 5)),
    )


def test_missed_runs_include_leading_and_trailing_gaps(check):
    events = [
        notice(1, "old/population.json", FIRST),
        *[notice(2, "population.json", make_timestamp(-1, day=3))] * 2,
        notice(3, "population.json", FOURTH, kind="removed"),
    ]
    gaps = [(1, 1, 1), (1, 3, 4), (2, 1, 4)]
    expected = [
        (feed_id, date(2025, 2, start), date(2025, 2, end), end - start + 1)
        for feed_id, start, end in gaps
    ]
    check("missed_daily_runs", expected, feeds=FEEDS, object_events=events)


def test_reconciliation_compares_objects_with_latest_event_per_key(check):
    events = [
        notice(2, "tied", FIRST, kind="removed"),
        notice(1, "tied", FIRST, 3),
        notice(3, "resized", SECOND, 9),
        notice(4, "resized", FIRST, 3),
        notice(5, "unsized", FIRST),
        notice(6, "Silent", FIRST, 3),
    ]
    expected = [
        (1, "tied", "unannounced", 2, None, 3),
        (1, "resized", "size differs", 3, 9, 3),
        (1, "Silent", "vanished", 6, 3, None),
        (1, "silent", "unannounced", None, None, 3),
    ]
    bucket_objects = [
        (1, key, FIRST, b"abc") for key in ("tied", "resized", "unsized", "silent")
    ]
    check(
        "bucket_event_reconciliation",
        expected,
        object_events=events,
        bucket_objects=bucket_objects,
    )


def test_rename_detection_matches_only_stale_objects_in_same_feed(check):
    remote_contents = {
        "new": b"x",
        "twin": b"x",
        "empty": b"",
        "copy": b"y",
        "foreign": b"z",
    }
    bucket_contents = {
        (1, "b"): b"x",
        (1, "B"): b"x",
        (1, "void"): b"",
        (1, "down"): b"y",
        (2, "f"): b"z",
    }
    check(
        "renamed_objects",
        [(1, "new", "B", 2, 1), (1, "twin", "B", 2, 1)],
        feeds=FEEDS,
        remote_files=[
            (f"{BASE_URL}1/{key}", 200, None, content)
            for key, content in remote_contents.items()
        ]
        + [(f"{BASE_URL}1/down", 503, None, b"x")],
        bucket_objects=[
            (*key, FIRST, content) for key, content in bucket_contents.items()
        ],
    )


def test_sync_shortcut_skips_files_with_same_size_and_no_newer_timestamp(check):
    responses = {
        "same": (200, SECOND, b"ab"),
        "missed": (200, FIRST, b"xy"),
        "touched": (200, THIRD, b"ab"),
        "undated": (200, None, b"ab"),
        "longer": (200, FIRST, b"abc"),
        "refused": (403, FIRST, b"ab"),
    }
    check(
        "sync_shortcut_audit",
        [(1, 5, 2, 4, 1, 2), (2, 0, 0, 0, 0, 0)],
        feeds=FEEDS,
        remote_files=[
            (f"{BASE_URL}1/{key}", *response) for key, response in responses.items()
        ],
        bucket_objects=[(1, key, SECOND, b"ab") for key in responses],
    )


def test_file_diff_compares_values_and_ignores_formatting(check):
    old = HEADER + b"SAME\t1\tQ\t1\nEDIT\t1\tQ\t2\nGONE\t1\tQ\t3\n"
    new = b"value\tyear\tperiod\tseries_id\tfootnote_codes\r\n"
    new += b"1.0\t1\tQ\t SAME\tR\r\n2\t1\tQ\tEDIT\r\n5\t1\tQ\tEDIT\r\n-\t1\tQ\tGONE\r\n0\t1\tQ\tNEW"
    expected = [
        (1, "EDIT", 1, "Q", "revised", 2.0, 5.0),
        (1, "GONE", 1, "Q", "withdrawn", 3.0, None),
        (1, "NEW", 1, "Q", "added", None, 0.0),
    ]
    check(
        "changed_file_row_diff",
        expected,
        feeds=FEEDS,
        remote_files=[
            (f"{BASE_URL}{feed_id}/pr.data.0.Current", 200, None, content)
            for feed_id, content in ((1, new), (2, b"<html>"))
        ],
        bucket_objects=[
            (feed_id, "pr.data.0.Current", FIRST, old) for feed_id in (1, 2)
        ],
    )


def test_schema_drift_compares_against_latest_response_with_records(check):
    responses = [
        (1, FIRST, 200, '{"data": [{"Year": 1}, {"Year": 2.5}]}'),
        (1, SECOND, 200, '{"data": [{"Year": 1}]}'),
        (1, SECOND, 200, '{"data": [{"Year": "1", "year ": null}]}'),
        (1, THIRD, 200, '{"data": []}'),
        (1, FOURTH, 500, '{"data": [{"Year": true}]}'),
    ]
    expected = [
        (1, "Year", "number", 3, 2, FIRST, SECOND, False),
        (1, "Year", "string", 1, 1, SECOND, SECOND, True),
        (1, "year ", "null", 1, 1, SECOND, SECOND, True),
    ]
    check("api_schema_drift", expected, api_responses=responses)


def test_successful_response_ends_outage(check):
    responses = [
        (FIRST, 500, "{}"),
        (SECOND, 200, "{}"),
        (SECOND, 200, "{"),
        (THIRD, 404, "x"),
    ]
    responses = [(1, *response) for response in responses] + [(2, FIRST, 399, "1")]
    expected = [(1, None, FIRST, FIRST, 1, 0), (1, 2, SECOND, THIRD, 1, 1)]
    check("api_outages", expected, api_responses=responses)


def test_outdated_documents_report_added_removed_and_changed_years(check):
    response_body = document((2014, 5), (999, 1), (2013, 4), (2015, 6))
    stored_docs = {
        1: document((2012, 3), (2013, 4), (2014, 9)),
        2: response_body.replace("5}", "5.5}"),
        3: "{",
    }
    expected = [
        (1, 1, "outdated", "999,2015", "2012", "2014"),
        (3, 3, "invalid json", "999,2013,2014,2015", "", ""),
        (4, 4, "absent", "999,2013,2014,2015", "", ""),
    ]
    check(
        "outdated_population_documents",
        expected,
        api_responses=[(feed_id, FIRST, 200, response_body) for feed_id in (1, 2, 3, 4)]
        + [(1, THIRD, 200, "")],
        bucket_objects=[
            (feed_id, "population.json", FIRST, stored_docs[feed_id].encode())
            for feed_id in stored_docs
        ],
    )


def test_current_versions_are_never_reclaimable(check):
    events = [
        *[notice(1, "a", FIRST, 10)] * 2,
        notice(2, "a", SECOND, None),
        notice(3, "a", THIRD, kind="removed"),
        notice(4, "a", FOURTH, kind="removed"),
        notice(5, "A", SECOND, 7),
        notice(6, "A", SECOND, 7),
        notice(7, "a", FIRST, 99, feed_id=2),
    ]
    expected = [
        (1, 1, "a", 10, FIRST, SECOND, "replaced", 17),
        (5, 1, "A", 7, SECOND, SECOND, "replaced", 17),
        (2, 1, "a", None, SECOND, THIRD, "removed", 17),
    ]
    check("reclaimable_storage", expected, object_events=events)


def test_duplicate_lookup_codes_use_label_from_last_row(check):
    files = {
        "pr.sectors": b"Label\t CODE\nOld\t01\n \t 01\nNA\t1\nNo code\t \nShort\n",
        "pr.catalog": b"series_id\tcode\ttitle\nA \tx\t The title\r\n",
        "pr.periods": b"code\tlabel\tcode\nQ\tTwice\tQ\n",
        "pr.others": b"code\tlabel\nX\tNot asked for\n",
    }
    expected = [
        (1, "pr.sectors", "01", None, 2),
        (1, "pr.sectors", "1", "NA", 1),
        (1, "pr.catalog", "A", "The title", 1),
    ]
    bucket_objects = [(1, key, FIRST, content) for key, content in files.items()]
    check("mirrored_lookup_tables", expected, bucket_objects=bucket_objects)


def test_rebasing_chains_changes_only_over_quarters_contiguous_with_base_year(check):
    values_by_series = {
        "INDEX": {2016: [1], 2017: [1, 2, 2, 3]},
        "ZERO": {2017: [-1, 1, 0, 0]},
        "CHANGE": {
            2016: [None, 5, -100, 7],
            2017: [100, 100, 0, 50],
            2018: [-50, None, 1],
        },
    }
    expected_levels = {
        "INDEX": [50.0, 50.0, 100.0, 100.0, 150.0],
        "ZERO": [None] * 4,
        "CHANGE": [None, 25.0, 50.0, 100.0, 100.0, 150.0, 75.0, None],
    }
    rows = [
        row
        for series_id, values_by_year in values_by_series.items()
        for year in values_by_year
        for row in make_quarterly_rows(series_id, year, *values_by_year[year])
    ]
    parsed_rows = [
        (series_id, int(year), period, float(value))
        for _, series_id, year, period, value, _ in rows
    ]
    check(
        "series_common_base",
        [
            (*row, expected_levels[row[0]].pop(0))
            for row in parsed_rows
            if row[3] > -100
        ],
        observations=rows + make_quarterly_rows("SHORT", 2017, 1, 1, 1),
        series_catalog=[
            *map(listed, ["INDEX", "ZERO", "SHORT"]),
            listed("CHANGE", duration="PQ"),
        ],
    )
