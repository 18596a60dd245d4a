"""Tables derived from the full notification stream.

A late notification can merge two closed sessions or match an old change, which Spark's session
windows and stream-stream joins support only within a watermark. Each job therefore stores its
deduplicated events in the ``events`` table and incrementally updates the results that new events
affect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from seriesmill.cluster import materialize
from seriesmill.functions.calendar import add_seconds
from seriesmill.operators.events import (
    EVENT_ORDER,
    TRIGGER_TIMEOUT_SECONDS,
    match_changes_to_triggers,
    daily_activity,
    is_population_arrival,
    is_series_change,
    sessionize_events,
)
from seriesmill.operators.joins import salted_join
from seriesmill.sources.partitions import by_day_and_feed
from seriesmill.sources.tables import Partitioning, Table
from seriesmill.streaming.runner import run_batches

_DAY_KEY = ["event_day", "feed_id"]
_SESSIONS_SCHEMA = (
    "feed_id bigint, started_at timestamp, ended_at timestamp, event_count bigint, "
    "key_count bigint, triggered boolean"
)
_CHANGES_SCHEMA = (
    "event_id bigint, feed_id bigint, event_time timestamp, trigger_event_id bigint, "
    "trigger_time timestamp"
)


def _get_event_log_table(events: DataFrame, output: str) -> Table:
    # Duplicate events have the same event time and feed, so they land in the same partition.
    partitioning = by_day_and_feed("event_time")
    return Table(
        events.sparkSession, f"{output}/events", EVENT_ORDER, partitioning=partitioning
    )


def _get_time_ranges(df: DataFrame, start_time: Column, end_time: Column) -> DataFrame:
    return df.groupBy("feed_id").agg(
        F.min(start_time).alias("since"), F.max(end_time).alias("until")
    )


def _get_padded_time_ranges(events: DataFrame, padding_seconds: int) -> DataFrame:
    event_time = col("event_time")
    return _get_time_ranges(
        events,
        add_seconds(event_time, -padding_seconds),
        add_seconds(event_time, padding_seconds),
    )


def _read_events_in_ranges(event_log: Table, time_ranges: DataFrame) -> DataFrame:
    recent_events = event_log.beside(
        time_ranges.withColumnRenamed("since", "event_time"), onwards=True
    )
    return salted_join(recent_events, time_ranges, ["feed_id"]).filter(
        "event_time BETWEEN since AND until"
    )


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(col_name).alias(col_name)
        for col_name in days.columns
        if col_name not in _DAY_KEY
    ]
    return days.groupBy(_DAY_KEY).agg(*sum_exprs).select(days.columns)


def track_daily_activity(
    events: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain and return the ``daily_activity`` table, with one row per feed and UTC day."""
    event_log = _get_event_log_table(events, output)
    schema = daily_activity(events).schema
    partitioning = Partitioning(unix_date("event_day"), "feed_id", buckets=1)
    path = f"{output}/daily_activity"
    table = Table(
        events.sparkSession, path, _DAY_KEY, schema=schema, partitioning=partitioning
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            daily_activity(event_log.insert(batch_df, batch_id)),
            _sum_daily_counts,
            batch_id,
        )

    run_batches(events.drop("object_key"), process_batch, output, every)
    return table.read()


def track_sessions(
    events: DataFrame,
    output: str,
    gap_seconds: int = TRIGGER_TIMEOUT_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return the ``sessions`` table, with one row per ingest run of a feed."""
    event_log = _get_event_log_table(events, output)
    key_cols = ["ended_at", "feed_id"]
    # Partition by end time: a session may have started at any time, but one that ended long before
    # a batch's events cannot be reopened.
    path = f"{output}/sessions"
    partitioning = by_day_and_feed("ended_at")
    table = Table(
        events.sparkSession,
        path,
        key_cols,
        schema=_SESSIONS_SCHEMA,
        partitioning=partitioning,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_events = event_log.insert(batch_df, batch_id)
        reopened_sessions = None
        if batch_id:
            time_ranges = _get_padded_time_ranges(affected_events, gap_seconds)
            min_end_times = time_ranges.withColumnRenamed("since", "ended_at")
            stored_sessions = table.beside(
                min_end_times, before=batch_id, onwards=True
            ).join(time_ranges, "feed_id")
            reopened_sessions = materialize(
                stored_sessions.filter("ended_at >= since AND started_at <= until")
            )
            combined_ranges = time_ranges.union(
                reopened_sessions.select("feed_id", "started_at", "ended_at")
            )
            affected_events = _read_events_in_ranges(
                event_log, _get_time_ranges(combined_ranges, col("since"), col("until"))
            )
        table.upsert(
            sessionize_events(affected_events, gap_seconds),
            batch_id,
            clearing=reopened_sessions,
        )

    run_batches(events.drop("size_bytes", "queued_at"), process_batch, output, every)
    return table.read()


def track_change_triggers(
    events: DataFrame,
    output: str,
    wait_seconds: int = TRIGGER_TIMEOUT_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return the ``changes`` table.

    Each series change is matched to the population arrival that followed it.
    """
    event_log = _get_event_log_table(events, output)
    table = Table(
        events.sparkSession, f"{output}/changes", EVENT_ORDER, schema=_CHANGES_SCHEMA
    )

    def recompute_affected_matches(new_events: DataFrame) -> DataFrame:
        time_ranges = materialize(_get_padded_time_ranges(new_events, wait_seconds))
        matches = match_changes_to_triggers(
            _read_events_in_ranges(event_log, time_ranges), wait_seconds
        )
        # Exclude changes after a feed's latest new event: they are unaffected, and their wait
        # window extends past the time range that was read.
        is_window_complete = add_seconds(col("event_time"), wait_seconds) <= col(
            "until"
        )
        return (
            salted_join(matches, time_ranges, ["feed_id"])
            .filter(is_window_complete)
            .select(matches.columns)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = event_log.insert(batch_df, batch_id)
        matches = (
            recompute_affected_matches(new_events)
            if batch_id
            else match_changes_to_triggers(new_events, wait_seconds)
        )
        table.upsert(matches, batch_id)

    relevant_events = events.filter(is_population_arrival() | is_series_change()).drop(
        "size_bytes", "queued_at"
    )
    run_batches(relevant_events, process_batch, output, every)
    return table.read()
