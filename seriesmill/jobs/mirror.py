"""Sync each feed's bucket with the files listed on its index page."""

import uuid
from collections.abc import Collection
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, format_string, lit, when

from seriesmill.cluster import run_concurrently, materialize, qualify_path
from seriesmill.layout import OBJECT_KEY
from seriesmill.operators.joins import salted_join, prevent_broadcast
from seriesmill.operators.links import (
    file_links,
    build_index_requests,
    manifest,
    rejected_links,
)
from seriesmill.operators.snapshots import NEW, STALE, UPDATED, sync_action
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.tables import publish_tables
from seriesmill.sources.web import WebClient

UNTOUCHED = "untouched"


class MirrorRun(NamedTuple):
    """Result of a mirror run: the ``action`` per object key and the ``reason`` per failed feed."""

    run_id: str
    actions: DataFrame
    failed_feeds: DataFrame


def publish_manifest(feeds: DataFrame, web: WebClient, output: str) -> DataFrame:
    """Publish ``manifest`` and ``rejected_links`` under ``output`` and return ``manifest``."""
    links = materialize(file_links(web.pages(build_index_requests(feeds))))
    tables = publish_tables(
        output, manifest=manifest(links), rejected_links=rejected_links(links)
    )
    return tables["manifest"]


def download(
    requests: DataFrame, web: WebClient, output: str, staging_dir: str | None = None
) -> DataFrame:
    """Stream each ``url`` to a file once and record the results in the ``downloads`` table.

    Files are written to ``staging_dir``, which defaults to ``<output>/downloaded``. If ``requests``
    has a ``stored_sha256`` column, files with a matching checksum are discarded.
    """
    staging_dir = staging_dir or qualify_path(
        requests.sparkSession, f"{output}/downloaded"
    )
    return publish_tables(output, downloads=web.files(requests, staging_dir))[
        "downloads"
    ]


def _find_failed_feeds(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    error_message = when(
        col("error").isNotNull(), format_string("%s: %s", "url", "error")
    )
    download_stats = downloads.groupBy("feed_id").agg(
        count("*").alias("files"), F.min(error_message).alias("file_failure")
    )
    reason = coalesce(
        concat(lit("index request failed for "), error_message),
        when(col("files").isNull(), "the index page lists no files"),
        concat(lit("file request failed for "), "file_failure"),
    )
    return (
        pages.join(download_stats, "feed_id", "left")
        .select("feed_id", reason.alias("reason"))
        .dropna()
    )


def _plan_sync_actions(
    downloads: DataFrame, stored_checksums: DataFrame, failed_feeds: DataFrame
) -> DataFrame:
    checksums = downloads.select(*OBJECT_KEY, "sha256").join(
        stored_checksums, OBJECT_KEY, "full"
    )
    has_failed = col("reason").isNotNull()
    stored_sha256 = col("stored_sha256")
    action = when(has_failed, UNTOUCHED).otherwise(
        sync_action(col("sha256"), stored_sha256)
    )
    return (
        salted_join(checksums, failed_feeds, ["feed_id"], "left")
        .filter(~has_failed | stored_sha256.isNotNull())
        .select(*OBJECT_KEY, action.alias("action"))
    )


def mirror_feeds(
    feeds: DataFrame,
    web: WebClient,
    store: BucketStore,
    output: str,
    protected: Collection[str] = (),
) -> MirrorRun:
    """Write new and changed files to the feeds' buckets, then retire stale objects.

    Files are streamed to a staging directory next to the buckets and renamed into place once the
    sync plan is persisted, so Spark handles only their names and checksums. A feed fails, leaving
    its bucket unchanged, if any of its requests fails or its index page lists no files.
    ``protected`` keys are owned by other jobs and are neither fetched nor retired. Rerunning after
    an interruption completes the sync.
    Publishes the ``downloads``, ``failed_feeds`` and ``actions`` tables under ``output``.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    is_mirrored = ~col("object_key").isin(*protected)
    inventory = store.inventory(feeds, is_mirrored)
    pages, stored_checksums = run_concurrently(
        store.spark,
        lambda: materialize(web.pages(build_index_requests(feeds))),
        lambda: materialize(
            inventory.selectExpr(*OBJECT_KEY, "sha256 AS stored_sha256")
        ),
    )
    listed_files = manifest(file_links(pages)).filter(is_mirrored)
    requests = listed_files.join(
        prevent_broadcast(stored_checksums), OBJECT_KEY, "left"
    )
    with store.staging() as staging_dir:
        downloads = download(requests, web, output, staging_dir)
        failed_feeds = publish_tables(
            output, failed_feeds=_find_failed_feeds(pages, downloads)
        )["failed_feeds"]
        actions = publish_tables(
            output,
            actions=_plan_sync_actions(downloads, stored_checksums, failed_feeds),
        )["actions"]
        new_or_updated = actions.filter(col("action").isin(NEW, UPDATED))
        store.commit(
            downloads.join(prevent_broadcast(new_or_updated), OBJECT_KEY, "left_semi")
        )
    store.retire(actions.filter(col("action") == STALE), run_id)
    return MirrorRun(run_id, actions, failed_feeds)
