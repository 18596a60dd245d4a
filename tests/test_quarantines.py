"""Tests that jobs quarantine invalid input with a rejection reason, using synthetic data."""

from seriesmill.jobs.curation import (
    publish_combined_files,
    publish_population,
    publish_records,
)
from seriesmill.jobs.mirror import publish_manifest
from seriesmill.operators.text_files import from_contents
from seriesmill.plans.inputs import load_recorded_web
from seriesmill.sources.datasets import load, load_stream
from seriesmill.sources.tables import Table
from seriesmill.streaming.observations import track_newest_values
from tests.awkward_rows import HEADER, BASE_URL
from tests.support import assert_same_rows, make_timestamp, create_df, write_dataset


def stored(spark, output_dir, table_name: str, *columns: str):
    return Table(spark, f"{output_dir}/{table_name}").read().select(*columns)


def test_quarantines_malformed_values_but_not_missing_values(spark, tmp_path):
    records = [
        (1, 1, "A", "2013", "withheld"),
        (2, 1, "A", "FY13", None),
        (3, 1, "A", "", "1"),
    ]
    publish_population(create_df(spark, records, "area_population"), str(tmp_path))
    quarantined_df = stored(spark, tmp_path, "junk_records", "record_id", "reason")
    assert_same_rows(quarantined_df, [(1, "junk population"), (2, "junk year")])


def test_quarantines_malformed_stream_lines(spark, tmp_path):
    lines = [
        (1, make_timestamp(), "A", "2013", "Q01", " NA", None),
        (2, make_timestamp(), "A", "2013", "Q01", "NA", None),
    ]
    dataset = write_dataset(tmp_path / "input", observations=lines)
    track_newest_values(load_stream(spark, dataset, "observations"), str(tmp_path))
    assert_same_rows(
        stored(spark, tmp_path, "junk_lines", "line_id", "value"), [(1, " NA")]
    )


def test_quarantines_unreadable_files_and_malformed_lines(spark, tmp_path):
    reason_by_content = {
        b"\r\n": "no header",
        HEADER + b"\xff": "not UTF-8",
        b"year\tvalue\tperiod": "absent columns: series_id,footnote_codes",
        b"Year\t" + HEADER: "repeated columns",
    }
    files = [(1, reason, content) for content, reason in reason_by_content.items()]
    files.append((1, "good", HEADER + b"A\t2013\tQ01\t1\n\nA\t2013\tQ02\t-\n"))
    objects_df = create_df(
        spark, files, "feed_id bigint, object_key string, content binary"
    )
    publish_combined_files(from_contents(objects_df), str(tmp_path))
    unreadable_df = stored(spark, tmp_path, "unreadable_files", "object_key", "reason")
    assert_same_rows(
        unreadable_df, [(reason, reason) for reason in reason_by_content.values()]
    )
    assert_same_rows(
        stored(spark, tmp_path, "junk_lines", "line_no", "value"), [(2, "-")]
    )


def test_quarantines_invalid_api_responses(spark, tmp_path):
    status_body_pairs = [(500, "{}"), (200, "{"), (200, "[]"), (200, '{"data": []}')]
    responses = [
        (response_id, 1, make_timestamp(), *pair)
        for response_id, pair in enumerate(status_body_pairs)
    ]
    publish_records(create_df(spark, responses, "api_responses"), str(tmp_path))
    expected = [("{}", "http error"), ("{", "invalid json"), ("[]", "no data array")]
    assert_same_rows(
        stored(spark, tmp_path, "unusable_responses", "body", "rejection"), expected
    )


def test_quarantines_rejected_links(spark, tmp_path):
    page = '<a href="old/f"><a href=".."><a href="sub/"><a href="f">'
    tables = {
        "feeds": [(1, "b", BASE_URL, BASE_URL)],
        "index_pages": [(BASE_URL, 200, page)],
    }
    dataset = write_dataset(tmp_path / "input", **tables)
    publish_manifest(
        load(spark, dataset, "feeds"), load_recorded_web(spark, dataset), str(tmp_path)
    )
    rejected_df = stored(spark, tmp_path, "rejected_links", "pos", "rejection")
    assert_same_rows(
        rejected_df, [(0, "a later link has the same name"), (1, "no file name")]
    )
