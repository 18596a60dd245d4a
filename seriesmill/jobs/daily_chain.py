"""End-to-end daily pipeline, from source ingestion to report refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesmill.jobs.feed_reports import FeedReports
from seriesmill.jobs.ingest import ingest_feeds
from seriesmill.jobs.landing import NOTIFICATIONS_TABLE
from seriesmill.layout import InputKeys
from seriesmill.operators.cleaning import CleaningProfile
from seriesmill.operators.reports import DEFAULT_SETTINGS, Reports, ReportSettings
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.datasets import stream_files
from seriesmill.sources.tables import publish_tables
from seriesmill.sources.web import WebClient
from seriesmill.streaming.arrivals import refresh_on_arrival


def report_on_arrivals(
    store: BucketStore,
    output: str,
    profile: CleaningProfile = CleaningProfile.STRICT,
    settings: ReportSettings = DEFAULT_SETTINGS,
    trigger_interval: str | None = None,
    notifications_path: str | None = None,
    keys: InputKeys = InputKeys(),
) -> FeedReports:
    """Refresh and log the reports of every feed with an unprocessed arrival notification.

    ``notifications_path`` points to a Parquet table with the ``object_events`` schema, such as one
    populated by the object store. It defaults to the table that landing jobs append to under
    ``output``.
    """
    path = notifications_path or f"{output}/{NOTIFICATIONS_TABLE}.parquet"
    notifications = stream_files(store.spark, path, NOTIFICATIONS_TABLE)
    reports = FeedReports(store.spark, f"{output}/reports", profile, settings, keys)
    refresh_on_arrival(
        notifications, lambda: store, reports, f"{output}/reports", trigger_interval
    )
    return reports


def run_daily_chain(
    feeds: DataFrame,
    web: WebClient,
    store: BucketStore,
    output: str,
    profile: CleaningProfile = CleaningProfile.STRICT,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> Reports:
    """Ingest all feeds, then refresh the reports of each feed with an arrival notification.

    The two stages coordinate only through persisted notifications, so an interruption between them
    loses no data. The ``unreported_feeds`` table lists the feeds without fresh reports and why.
    """
    ingest_report = ingest_feeds(feeds, web, store, output)
    reports = report_on_arrivals(store, output, profile, settings)
    status_columns = ["feed_id", "status", "reason"]
    has_failed = col("reason").isNotNull()
    ingest_failures = ingest_report.filter(has_failed).select(status_columns)
    report_failures = (
        reports.summary()
        .filter(has_failed)
        .join(ingest_failures, "feed_id", "left_anti")
    )
    publish_tables(
        output,
        unreported_feeds=ingest_failures.union(report_failures.select(status_columns)),
    )
    return reports.reports()
