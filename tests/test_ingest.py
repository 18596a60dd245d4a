"""Tests for mirroring, landing and the daily chain, using fake HTTP responses and contact info."""

import io
import itertools
import json
import socket
from datetime import timedelta
from http.client import HTTPResponse
from pathlib import Path
from types import SimpleNamespace
from urllib.error import URLError

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, format_string

from seriesmill.cli import main
from seriesmill.jobs.daily_chain import report_on_arrivals, run_daily_chain
from seriesmill.jobs.housekeeping import publish_expirable
from seriesmill.jobs.ingest import ingest_feeds
from seriesmill.jobs.landing import NOTIFICATIONS_TABLE, land_validated
from seriesmill.jobs.mirror import download, mirror_feeds
from seriesmill.plans.ingest import live_ingest
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.datasets import load
from seriesmill.sources.tables import Table
from seriesmill.sources.web import Response, LiveWebClient, RequestPolicy, http_get
from tests.awkward_rows import HEADER, BASE_URL
from tests.support import (
    assert_same_rows,
    make_timestamp,
    delete_checkpoint_commit,
    create_df,
    collect_rows,
    settings,
    write_dataset,
    write_table,
)

POLICY = RequestPolicy("Data team (team@corp.example)", 2, first_pause_seconds=0)
SITE_CONTENT = {
    "1/": b'<a href="pr.data.0.Current"><a href="kept"><a href="edited">',
    "1/pr.data.0.Current": HEADER + b"A\t2013\tQ01\t1\t\nA\t2014\tQ01\t2\t\n",
    "1/kept": b"same",
    "1/edited": b"new",
    "api/1": b'{"data": [{"Year": 2013, "Population": 5}]}',
    "2/": b'<a href="fine"><a href="dead">',
    "2/fine": b"fine",
    "api/2": b"{}",
}
STORED_OBJECTS = {
    "1/kept": b"same",
    "1/edited": b"old",
    "1/stale": b"gone",
    "2/stale": b"stays",
}


def make_fake_web_client(content: dict[str, bytes]) -> LiveWebClient:
    base_url, user_agent = BASE_URL, POLICY.user_agent

    def transport(url, headers, timeout):
        body = content.get(url.removeprefix(base_url))
        if headers["User-Agent"] != user_agent:
            return Response(403, [b"who are you?"])
        return (
            Response(404, [b"not here"])
            if body is None
            else Response(200, [body[:2], body[2:]])
        )

    return LiveWebClient(POLICY, transport)


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_bucket_files(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes() for path in root.glob("[0-9]*/*")
    }


@pytest.fixture
def root(tmp_path) -> Path:
    for key, content in STORED_OBJECTS.items():
        (tmp_path / "buckets" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "buckets" / key).write_bytes(content)
    return tmp_path / "buckets"


@pytest.fixture
def run(spark, root, tmp_path):
    """Return a function that runs a job on two feeds. The second feed has a broken link."""
    feeds_df = create_df(
        spark,
        [(n, "b", f"{BASE_URL}{n}/", f"{BASE_URL}api/{n}") for n in (1, 2)],
        "feeds",
    )
    store = BucketStore(spark, str(root))
    output_dir = str(tmp_path / "output")
    return lambda job, content=SITE_CONTENT: job(
        feeds_df, make_fake_web_client(content), store, output_dir
    )


def test_interrupted_mirror_resumes_without_rewriting_files(run, root, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    unchanged_inode = (root / "1/kept").stat().st_ino
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BucketStore, "retire", interrupt)
        run(mirror_feeds)
    assert (root / "1/stale").exists()
    edited_inode = (root / "1/edited").stat().st_ino

    resumed_run = run(mirror_feeds)
    mirrored_files = {
        key: SITE_CONTENT[key] for key in ("1/pr.data.0.Current", "1/kept", "1/edited")
    }
    assert read_bucket_files(root) == mirrored_files | {"2/stale": b"stays"}
    assert [(root / key).stat().st_ino for key in ("1/kept", "1/edited")] == [
        unchanged_inode,
        edited_inode,
    ]
    assert (root / "_retired" / resumed_run.run_id / "1/stale").read_bytes() == b"gone"
    reason = f"file request failed for {BASE_URL}2/dead: status 404"
    assert collect_rows(resumed_run.failed_feeds) == [(2, reason)]


def test_task_retry_does_not_drop_or_duplicate_downloads(spark, tmp_path):
    requested_urls = []

    def transport(url, headers, timeout):
        requested_urls.append(url)
        if len(requested_urls) == 3 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return Response(200, [url.encode()])

    urls = [f"{BASE_URL}{name}" for name in range(20)]
    staged_df = download(
        create_df(spark, zip(urls), "url string"),
        LiveWebClient(POLICY, transport),
        str(tmp_path),
    )
    bodies = [
        (row.url, local(row.staged_path).read_bytes()) for row in staged_df.collect()
    ]
    assert_same_rows(bodies, [(url, url.encode()) for url in urls])


def test_only_new_and_changed_files_are_staged(spark, run, tmp_path):
    run(mirror_feeds)
    staged_df = (
        Table(spark, f"{tmp_path}/output/downloads")
        .read()
        .dropna(subset=["staged_path"])
    )
    assert_same_rows(
        staged_df.select("object_key"), zip(["pr.data.0.Current", "edited", "fine"])
    )
    assert "binary" not in dict(staged_df.dtypes).values()
    assert not any((tmp_path / "buckets/_incoming").iterdir())


def test_file_larger_than_one_gib_is_streamed(spark, tmp_path):
    client = LiveWebClient(
        POLICY, lambda *_: Response(200, itertools.repeat(bytes(1 << 20), 1025))
    )
    with BucketStore(spark, str(tmp_path)).staging() as staging_dir:
        [file] = client.files(
            create_df(spark, [(BASE_URL,)], "url string"), staging_dir
        ).collect()
        assert file.size_bytes == local(file.staged_path).stat().st_size == 1025 << 20


def test_interrupted_download_is_retried_and_leaves_no_partial_file(spark, tmp_path):
    calls = []

    def iter_chunks():
        calls.append("call")
        yield b"first, "
        if len(calls) == 1:
            raise ConnectionResetError
        yield b"second"

    client = LiveWebClient(POLICY, lambda *_: Response(200, iter_chunks()))
    assert (
        client.files(create_df(spark, [(BASE_URL,)], "url string"), str(tmp_path))
        .first()
        .error
        is None
    )
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"first, second"]


def test_reports_are_recomputed_only_on_arrival(spark, run, root, tmp_path):
    store = BucketStore(spark, str(root))
    output_dir = str(tmp_path / "output")
    assert report_on_arrivals(store, output_dir).summary().isEmpty()
    run(ingest_feeds)
    # Resume the daily chain after its ingest step.
    resumed_run = report_on_arrivals(store, output_dir)
    assert collect_rows(resumed_run.reports().best_year) == [(1, "A", 2014, 2.0)]

    revised_content = SITE_CONTENT | {
        "1/pr.data.0.Current": HEADER + b"B\t2015\tQ01\t3\t\n"
    }
    reports_without_arrival = run(
        run_daily_chain, revised_content | {"api/1": b"<html>"}
    )
    assert collect_rows(reports_without_arrival.best_year) == [(1, "A", 2014, 2.0)]
    assert json.loads(read_bucket_files(root)["1/population.json"]) == json.loads(
        SITE_CONTENT["api/1"]
    )
    unreported_df = Table(spark, f"{output_dir}/unreported_feeds").read()
    assert_same_rows(
        unreported_df.drop("reason"), [(1, "api failed"), (2, "mirror failed")]
    )

    assert collect_rows(run(run_daily_chain, revised_content).best_year) == [
        (1, "B", 2015, 3.0)
    ]
    assert (
        load(spark, output_dir, NOTIFICATIONS_TABLE)
        .select("event_id")
        .distinct()
        .count()
        == 2
    )


def test_document_is_compacted_once_for_object_and_notification(
    spark, run, root, tmp_path, written_plans
):
    report_df = run(ingest_feeds, SITE_CONTENT | {"2/dead": b"", "api/2": b""})
    assert_same_rows(
        report_df.select("feed_id", "reason"), [(1, None), (2, "invalid json")]
    )
    document = b'{"data":[{"Year":2013,"Population":5}]}'
    assert [path.read_bytes() for path in root.glob("*/population.json")] == [document]
    notifications_df = load(spark, f"{tmp_path}/output", NOTIFICATIONS_TABLE)
    assert collect_rows(notifications_df.select("feed_id", "size_bytes")) == [
        (1, len(document))
    ]
    assert sum(plan.count("regexp_replace(body") for plan in written_plans) == 1


def test_standalone_landing_triggers_reports_and_logs_once(spark, root, tmp_path):
    (root / "1/pr.data.0.Current").write_bytes(
        HEADER + b"PRS30006032\t2013\tQ01\t1.5\t\n"
    )
    responses = [
        (feed_id, feed_id, make_timestamp(), 200, SITE_CONTENT["api/1"].decode())
        for feed_id in (1, 2)
    ]
    feeds = [(feed_id, "b", BASE_URL, BASE_URL) for feed_id in (1, 2)]
    dataset = write_dataset(tmp_path / "input", feeds=feeds, api_responses=responses)
    path_args = ["--buckets", str(root), "--output", f"{tmp_path}/output"]
    main(
        [
            "land",
            *path_args,
            "--dataset",
            dataset,
            "--user-agent",
            "tests",
            "--recorded",
        ]
    )
    main(["watch", *path_args])
    delete_checkpoint_commit(tmp_path / "output/reports", 0)
    main(["watch", *path_args])
    parts = sorted(tmp_path.glob("output/reports/log/*/*/part-*"))
    assert "".join(part.read_text(encoding="utf-8") for part in parts).splitlines() == [
        "Feed 1: analytics complete",
        "   • Population: mean=5.000, standard deviation=null",
        "   • Series with a best year: 1",
        "   • PRS30006032: 2013 → 1.500",
        "   • Year 2013: value=1.500, population=5",
        "Feed 2: failed, pr.data.0.Current: absent",
    ]


def test_watch_supports_store_notifications_and_custom_keys(spark, root, tmp_path):
    (root / "1/series").write_bytes(SITE_CONTENT["1/pr.data.0.Current"])
    (root / "1/us-population.json").write_bytes(SITE_CONTENT["api/1"])
    notification = (
        7,
        1,
        "us-population.json",
        "created",
        1,
        make_timestamp(),
        make_timestamp(),
    )
    write_table(tmp_path / "queue/first.parquet", "object_events", [notification])
    key_args = ["--series-key", "series", "--population-key", "us-population.json"]
    path_args = ["--buckets", str(root), "--output", f"{tmp_path}/output"]
    main(["watch", *path_args, "--notifications", f"{tmp_path}/queue", *key_args])
    best_year_df = Table(spark, f"{tmp_path}/output/reports/best_year").read()
    assert collect_rows(best_year_df) == [(1, "A", 2014, 2.0)]


def test_current_files_are_not_listed_as_expirable(spark, run, root, tmp_path):
    store = BucketStore(spark, str(root))
    output_dir = tmp_path / "output"
    for _ in range(2):
        reports = run(run_daily_chain)
    default_expirable = publish_expirable(store, str(output_dir)).collect()
    assert {row.kind for row in default_expirable} == {
        "retired objects",
        "superseded version",
    }

    all_expirable = publish_expirable(
        store, str(output_dir), idle_for=timedelta()
    ).collect()
    assert "scratch" in {row.kind for row in all_expirable}
    table_dfs = [
        Table(spark, str(pointer_file.parent)).read()
        for pointer_file in output_dir.glob("*/_CURRENT")
    ]
    current_files = [
        local(file) for df in (*reports, *table_dfs) for file in df.inputFiles()
    ]
    current_files += [root / key for key in read_bucket_files(root)]
    assert not [
        row
        for row in all_expirable
        for file in current_files
        if file.is_relative_to(local(row.folder))
    ]


def test_rejected_responses_are_quarantined_without_modifying_objects(
    spark, root, tmp_path
):
    (root / "2/population.json").write_bytes(b"earlier")
    responses = [
        (1, 1, make_timestamp(1), 200, '{ "a": 1 }'),
        (2, 1, make_timestamp(2), 500, "{}"),
        (3, 2, make_timestamp(1), 200, "{"),
    ]
    output_dir = f"{tmp_path}/output"
    land_validated(
        create_df(spark, responses, "api_responses"),
        BucketStore(spark, str(root)),
        output_dir,
    )
    documents = {"1/population.json": b'{"a":1}', "2/population.json": b"earlier"}
    assert read_bucket_files(root) == STORED_OBJECTS | documents
    rejected_df = (
        Table(spark, f"{output_dir}/rejected_responses")
        .read()
        .select("body", "rejection")
    )
    assert_same_rows(rejected_df, [("{}", "http error"), ("{", "invalid json")])


def test_requests_are_retried_only_on_transient_errors(spark, tmp_path):
    attempts = {}

    def transport(url, headers, timeout):
        attempts[url] = attempts.get(url, 0) + 1
        if url.endswith("reset"):
            raise ConnectionResetError(f"try {attempts[url]}")
        if url.endswith("unknown"):
            raise URLError(socket.gaierror(f"try {attempts[url]}"))
        return Response(int(url[-3:]) if attempts[url] < 3 else 200, [b"body"])

    urls = [f"{BASE_URL}{name}" for name in ("503#part", "404", "reset", "unknown")] + [
        "file:///x"
    ]
    responses_df = LiveWebClient(POLICY, transport).files(
        create_df(spark, zip(urls), "url string"), str(tmp_path)
    )
    expected = [
        (200, 4, None),
        (404, None, "status 404"),
        (None, None, "ConnectionResetError: try 3"),
        (None, None, "URLError: <urlopen error try 1>"),
        (None, None, "ValueError: not an HTTP URL"),
    ]
    assert_same_rows(responses_df.select("status", "size_bytes", "error"), expected)


def test_request_concurrency_respects_policy_limits(spark, tmp_path):
    url = format_string("https://host%d.example/%d", col("id") % 20, "id")
    client = LiveWebClient(
        RequestPolicy("tests", 12, max_requests_per_host=2),
        lambda *_: Response(404, []),
    )
    responses_df = client.files(
        spark.range(400, numPartitions=8).select(url.alias("url")), str(tmp_path)
    )
    host_tasks_df = responses_df.selectExpr(
        "parse_url(url, 'HOST') AS host", "spark_partition_id() AS task"
    )
    host_tasks_df = host_tasks_df.toPandas()
    assert host_tasks_df.groupby("host").task.nunique().max() == 2
    assert 8 < host_tasks_df.task.nunique() <= 12


def test_pages_are_decoded_by_their_declared_charset(spark):
    client = LiveWebClient(
        POLICY, lambda url, *_: Response(200, [b"caf\xe9"], url.rpartition("/")[2])
    )
    requests_df = create_df(
        spark, [(f"{BASE_URL}latin-1",), (f"{BASE_URL}nonsense",)], "url string"
    )
    assert_same_rows(
        client.pages(requests_df).select("html"), [("café",), ("caf\ufffd",)]
    )


def test_http_get_sends_headers_and_percent_encodes_url(monkeypatch):
    def fake_urlopen(request, timeout):
        raise URLError((request.full_url, request.header_items(), timeout))

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    with pytest.raises(URLError) as exc_info:
        http_get(f"{BASE_URL}ü b%20?a=1&b", {"User-Agent": "me"}, 5)
    assert exc_info.value.reason == (
        f"{BASE_URL}%C3%BC%20b%20?a=1&b",
        [("User-agent", "me")],
        5,
    )


def test_truncated_response_raises_connection_error(monkeypatch):
    def fetch_body(content_length: int) -> bytes:
        raw_response = io.BytesIO(
            b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\nbody" % content_length
        )
        response = HTTPResponse(SimpleNamespace(makefile=lambda mode: raw_response))
        response.begin()
        monkeypatch.setattr("urllib.request.urlopen", lambda request, timeout: response)
        return b"".join(http_get(BASE_URL, {}, 5).pieces)

    assert fetch_body(4) == b"body"
    with pytest.raises(ConnectionError, match="broke off"):
        fetch_body(5)


def test_live_ingest_populates_buckets_and_reports_api_failure_reason(
    spark, root, tmp_path
):
    base_transport = make_fake_web_client(SITE_CONTENT | {"2/dead": b""}).transport

    def transport(url, headers, timeout):
        if url.endswith("api/2"):
            raise URLError(socket.gaierror("unknown host"))
        return base_transport(url, headers, timeout)

    feeds = [
        (feed_id, "b", f"{BASE_URL}{feed_id}/", f"{BASE_URL}api/{feed_id}")
        for feed_id in (1, 2)
    ]
    conf = {
        "userAgent": POLICY.user_agent,
        "bucketRoot": str(root),
        "maxRequestsPerHost": "1",
    }
    with settings(
        spark, {f"spark.seriesmill.{name}": value for name, value in conf.items()}
    ):
        report_df = live_ingest(
            spark, write_dataset(tmp_path / "input", feeds=feeds), transport
        )
    assert_same_rows(
        report_df.select("feed_id", "status", "reason"),
        [
            (1, "ingest complete", None),
            (2, "api failed", "URLError: <urlopen error unknown host>"),
        ],
    )
    assert (
        read_bucket_files(root).items()
        >= {"1/edited": b"new", "2/fine": b"fine", "2/dead": b""}.items()
    )


def test_live_ingest_reports_unreachable_feed(spark, tmp_path):
    dataset = write_dataset(tmp_path, feeds=[(1, "b", "file:///", "file:///")])
    [report] = live_ingest(spark, dataset).collect()
    assert report.status == "mirror failed"
    assert report.reason.endswith("not an HTTP URL")
