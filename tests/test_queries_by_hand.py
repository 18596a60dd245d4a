"""Tests that the link-crawling queries match a pure-Python reference implementation."""

import pytest

from seriesmill.plans import ingest
from tests.by_hand import build_feeds, fingerprint, extract_hrefs, resolve
from tests.support import assert_same_rows, read_dataset


@pytest.fixture
def feeds(mixed_dataset):
    return build_feeds(read_dataset(mixed_dataset))


def test_extract_links(spark, mixed_dataset):
    tables = read_dataset(mixed_dataset)
    pages = [("index_pages", url, url, page) for url, _, page in tables["index_pages"]]
    pages += [
        ("pages", str(page_id), url, page) for page_id, url, page in tables["pages"]
    ]
    expected = [
        (
            source,
            page_key,
            pos,
            link,
            not link.endswith("/"),
            link.split("/")[-1],
            resolve(url, link),
        )
        for source, page_key, url, page in pages
        for pos, link in enumerate(extract_hrefs(page))
    ]
    assert_same_rows(ingest.extract_links(spark, mixed_dataset), expected)


def test_link_manifest(spark, mixed_dataset, feeds):
    expected = [
        (feed.id, key, *link) for feed in feeds for key, link in feed.manifest().items()
    ]
    assert_same_rows(ingest.link_manifest(spark, mixed_dataset), expected)


def test_key_collisions(spark, mixed_dataset, feeds):
    expected = set()
    for feed in feeds:
        manifest = feed.manifest()
        for key, _, candidate_url in feed.file_links():
            selected_url = manifest[key][1]
            contents = {feed.get(candidate_url), feed.get(selected_url)}
            if candidate_url != selected_url:
                same_content = None if None in contents else len(contents) == 1
                expected.add((feed.id, key, candidate_url, selected_url, same_content))
    assert_same_rows(ingest.key_collisions(spark, mixed_dataset), expected)


def test_crawl_directories(spark, mixed_dataset, feeds):
    expected = [(feed.id, *file) for feed in feeds for file in feed.tree().items()]
    assert_same_rows(ingest.crawl_directories(spark, mixed_dataset), expected)


def test_fetch_manifest_files(spark, mixed_dataset, feeds):
    status_by_url = {
        url: status for url, status, _, _ in read_dataset(mixed_dataset)["remote_files"]
    }
    expected = []
    for feed in feeds:
        for key, (_, url) in feed.manifest().items():
            status, content = status_by_url.get(url.partition("#")[0]), feed.get(url)
            expected.append(
                (feed.id, key, url, status, content is not None, *fingerprint(content))
            )
    assert_same_rows(ingest.fetch_manifest_files(spark, mixed_dataset), expected)


def test_mirror_sync(spark, mixed_dataset, feeds):
    expected = [
        (feed.id, key, action, *fingerprint(feed.bucket.get(key)))
        for feed in feeds
        for key, action in (
            feed.mirror() or dict.fromkeys(feed.bucket, "untouched")
        ).items()
    ]
    assert {row[2] for row in expected} == {
        "new",
        "updated",
        "unchanged",
        "stale",
        "untouched",
    }
    assert_same_rows(ingest.mirror_sync(spark, mixed_dataset), expected)


def test_daily_ingest(spark, mixed_dataset, feeds):
    expected = [feed.ingest() for feed in feeds]
    assert {row[1] for row in expected} == {
        "ingest complete",
        "mirror failed",
        "api failed",
    }
    assert_same_rows(ingest.daily_ingest(spark, mixed_dataset), expected)


def test_ingest_to_reports(spark, mixed_dataset, feeds):
    ingested_feeds = [feed for feed in feeds if feed.ingest()[1] == "ingest complete"]
    expected = [row for feed in ingested_feeds for row in feed.strict_reports()]
    assert_same_rows(ingest.ingest_to_reports(spark, mixed_dataset), expected)
