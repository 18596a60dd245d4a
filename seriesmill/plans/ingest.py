"""Ingestion queries that discover files on index pages and mirror them to buckets.

All except ``live_ingest`` replay the dataset's recorded HTTP responses against a fresh copy of
its buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmill.cluster import new_scratch_dir
from seriesmill.jobs.crawl import crawl
from seriesmill.jobs.daily_chain import run_daily_chain
from seriesmill.jobs.ingest import ingest_feeds
from seriesmill.jobs.mirror import download, mirror_feeds, publish_manifest
from seriesmill.layout import OBJECT_KEY
from seriesmill.operators.links import (
    file_links,
    build_index_requests,
    find_key_collisions,
    manifest,
    make_link_extractor,
)
from seriesmill.operators.reports import union_reports
from seriesmill.plans.inputs import (
    get_request_policy,
    load_recorded_web,
    restore_buckets,
)
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.datasets import load
from seriesmill.sources.web import LiveWebClient, ReplayWebClient, Transport, http_get

BUCKET_ROOT_SETTING = "spark.seriesmill.bucketRoot"


def _set_up_replay(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ReplayWebClient, BucketStore, str]:
    store = restore_buckets(load(spark, data_dir, "bucket_objects"))
    feeds = load(spark, data_dir, "feeds")
    output_dir = new_scratch_dir(spark, "run")
    return feeds, load_recorded_web(spark, data_dir), store, output_dir


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from index and other pages, with its file name and absolute URL."""
    index_pages = load(spark, data_dir, "index_pages").selectExpr(
        "'index_pages' AS source", "url AS page", "url", "html"
    )
    other_pages = load(spark, data_dir, "pages").selectExpr(
        "'pages'", "string(page_id)", "url", "html"
    )
    return index_pages.union(other_pages).transform(
        make_link_extractor("source", "page")
    )


def link_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a manifest of the files on each feed's index page, with flattened object keys."""
    feeds = load(spark, data_dir, "feeds")
    output_dir = new_scratch_dir(spark, "manifest")
    return publish_manifest(feeds, load_recorded_web(spark, data_dir), output_dir)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files dropped from a flat mirror because a later link has the same file name."""
    pages = load_recorded_web(spark, data_dir).pages(
        build_index_requests(load(spark, data_dir, "feeds"))
    )
    return find_key_collisions(file_links(pages), load(spark, data_dir, "remote_files"))


def crawl_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's files recursively by following links to subdirectories."""
    return crawl(load(spark, data_dir, "feeds"), load_recorded_web(spark, data_dir))


def fetch_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every file in the manifest into a staging table and flag failed requests."""
    client = load_recorded_web(spark, data_dir)
    manifest_df = manifest(
        file_links(client.pages(build_index_requests(load(spark, data_dir, "feeds"))))
    )
    return download(manifest_df, client, new_scratch_dir(spark, "staging")).select(
        *OBJECT_KEY,
        "url",
        "status",
        col("error").isNull().alias("ok"),
        "size_bytes",
        "sha256"
    )


def mirror_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every feed and join each key's sync action to the resulting bucket inventory."""
    feeds, client, store, output_dir = _set_up_replay(spark, data_dir)
    actions = mirror_feeds(feeds, client, store, output_dir).actions
    return actions.join(store.inventory(feeds), OBJECT_KEY, "left")


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every feed, land its population document and return a run summary."""
    return ingest_feeds(*_set_up_replay(spark, data_dir)).drop("reason")


def ingest_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest, triggering strict reports on the new files for each arrival event."""
    return union_reports(
        run_daily_chain(*_set_up_replay(spark, data_dir)), by=["feed_id"]
    )


def live_ingest(
    spark: SparkSession, data_dir: str, transport: Transport = http_get
) -> DataFrame:
    """Run the daily ingest against the live upstream servers.

    Settings use the ``spark.seriesmill`` prefix: ``userAgent`` identifies the client,
    ``bucketRoot`` sets the object store location, and ``maxRequests`` and ``maxRequestsPerHost``
    limit concurrent requests. Unreachable feeds are reported as failed, with the reason.
    """
    bucket_root = spark.conf.get(BUCKET_ROOT_SETTING, None) or new_scratch_dir(
        spark, "buckets"
    )
    feeds = load(spark, data_dir, "feeds")
    output_dir = new_scratch_dir(spark, "run")
    client = LiveWebClient(get_request_policy(spark), transport)
    return ingest_feeds(feeds, client, BucketStore(spark, bucket_root), output_dir)
