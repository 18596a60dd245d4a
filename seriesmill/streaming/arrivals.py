"""Streaming jobs that record population document arrivals and trigger report refreshes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from seriesmill.jobs.feed_reports import FeedReports
from seriesmill.operators.events import EVENT_ORDER, is_population_arrival
from seriesmill.sources.buckets import Buckets
from seriesmill.sources.partitions import by_day_and_feed
from seriesmill.sources.tables import Table
from seriesmill.streaming.runner import run_batches


def _get_arrival_stream_and_table(
    events: DataFrame, output: str
) -> tuple[DataFrame, Table]:
    columns = ["event_id", "feed_id", "object_key", "size_bytes", "event_time"]
    stream_df = events.filter(is_population_arrival()).select(columns)
    path = f"{output}/arrivals"
    partitioning = by_day_and_feed("event_time", buckets=1)
    table = Table(
        events.sparkSession,
        path,
        EVENT_ORDER,
        schema=stream_df.schema,
        partitioning=partitioning,
    )
    return stream_df, table


def _sum_trigger_counts(counts: DataFrame) -> DataFrame:
    agg_exprs = F.sum("triggers").alias("triggers"), F.max("latest").alias("latest")
    return counts.groupBy("feed_id").agg(*agg_exprs)


def _count_triggers(arrivals_df: DataFrame) -> DataFrame:
    trigger_columns = {"triggers": lit(1), "latest": struct(*EVENT_ORDER)}
    return _sum_trigger_counts(arrivals_df.withColumns(trigger_columns))


def record_arrivals(
    events: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append each arrival to the ``arrivals`` table exactly once and return the table."""
    stream_df, arrivals_table = _get_arrival_stream_and_table(events, output)
    run_batches(stream_df, arrivals_table.insert, output, every)
    return arrivals_table.read()


def refresh_on_arrival(
    events: DataFrame,
    load_buckets: Callable[[], Buckets],
    reports: FeedReports,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Refresh a feed's reports whenever a population document arrives in its bucket.

    Arrivals in the same micro-batch trigger a single refresh, which reloads its inputs with
    ``load_buckets()`` and writes one log. Returns the cumulative ``triggers`` count and the latest
    event ID for each feed.
    """
    stream_df, arrivals_table = _get_arrival_stream_and_table(events, output)
    schema = _count_triggers(stream_df).schema
    triggers_table = Table(
        events.sparkSession, f"{output}/triggers", ["feed_id"], schema=schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts_df = _count_triggers(arrivals_table.insert(batch_df, batch_id))
        triggered_df = triggers_table.merge(
            new_counts_df, _sum_trigger_counts, batch_id
        )
        if not triggered_df.isEmpty():
            reports.refresh(triggered_df, load_buckets(), log_as=f"{batch_id:06d}")

    run_batches(stream_df, process_batch, output, every)
    return triggers_table.read().selectExpr(
        "feed_id", "triggers", "latest.event_id AS last_event_id"
    )
