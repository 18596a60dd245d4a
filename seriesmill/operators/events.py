"""Analysis of bucket notification events: arrivals, ingest runs and stored objects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from seriesmill.cluster import materialize
from seriesmill.functions.calendar import add_seconds, time_bucket, utc_date
from seriesmill.layout import CURRENT_SERIES_KEY, OBJECT_KEY, POPULATION_KEY
from seriesmill.operators.joins import SALTS, salted_join
from seriesmill.operators.ordering import with_running_totals, with_preceding_value
from seriesmill.operators.ranking import last_per_key

CREATED, REMOVED = "created", "removed"
EVENT_ORDER = ["event_time", "event_id"]

# Maximum time allowed for an ingest run or for delivering a notification.
TRIGGER_TIMEOUT_SECONDS = 300


def is_population_arrival(suffix: str = POPULATION_KEY) -> Column:
    """Return whether an event is a write of a population document, which triggers the reports."""
    return (col("event_type") == CREATED) & col("object_key").endswith(suffix)


def is_series_change() -> Column:
    """Return whether an event is a write of a new version of the current series file."""
    return (col("event_type") == CREATED) & (col("object_key") == CURRENT_SERIES_KEY)


def daily_activity(
    events: DataFrame, delay_seconds: int = TRIGGER_TIMEOUT_SECONDS
) -> DataFrame:
    """Aggregate deduplicated events per feed and UTC day: writes, deletes, bytes, late events."""
    is_created = col("event_type") == CREATED
    is_delayed = col("queued_at") > add_seconds(col("event_time"), delay_seconds)
    return events.groupBy(
        "feed_id", utc_date(col("event_time")).alias("event_day")
    ).agg(
        count_if(is_created).alias("created"),
        count_if(col("event_type") == REMOVED).alias("removed"),
        coalesce(F.sum(when(is_created, col("size_bytes"))), lit(0)).alias(
            "bytes_written"
        ),
        count_if(is_delayed).alias("delayed"),
    )


def sessionize_events(
    events: DataFrame, gap_seconds: int = TRIGGER_TIMEOUT_SECONDS
) -> DataFrame:
    """Group each feed's deduplicated events into sessions with no gap over ``gap_seconds``.

    Events in the same time bucket of that length always share a session. Only the buckets are
    sorted, each salted in case it holds a burst, so a feed's window partition grows with its time
    range rather than its event count.
    """
    bucket_keys = ["feed_id", "slot", "lane"]
    bucketed_df = events.withColumn("slot", time_bucket(col("event_time"), gap_seconds))
    bucketed_df = bucketed_df.withColumn("lane", pmod(F.hash("event_id"), lit(SALTS)))
    feed_window = Window.partitionBy("feed_id").orderBy("opened", "lane")
    previous_end = F.max("closed").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("opened") <= add_seconds(previous_end, gap_seconds)
    session_starts = (
        bucketed_df.groupBy(bucket_keys)
        .agg(F.min("event_time").alias("opened"), F.max("event_time").alias("closed"))
        .withColumn("start", when(~is_same_session.eqNullSafe(True), col("opened")))
        .select(*bucket_keys, F.max("start").over(feed_window).alias("started_at"))
    )
    return (
        bucketed_df.join(session_starts, bucket_keys)
        .groupBy("feed_id", "started_at")
        .agg(
            F.max("event_time").alias("ended_at"),
            count("*").alias("event_count"),
            count_distinct("object_key").alias("key_count"),
            bool_or(is_population_arrival()).alias("triggered"),
        )
    )


def match_changes_to_triggers(
    events: DataFrame, wait_seconds: int = TRIGGER_TIMEOUT_SECONDS
) -> DataFrame:
    """Match each series change to the feed's next population arrival within ``wait_seconds``.

    Expects deduplicated events. In reverse time order, the match is the last arrival preceding the
    change, which avoids a range join.
    """
    relevant_events = events.filter(
        is_population_arrival() | is_series_change()
    ).select("event_id", "feed_id", "event_time", is_series_change().alias("is_change"))
    reverse_order = [-unix_micros("event_time"), "is_change", bitwise_not("event_id")]
    arrival = when(~col("is_change"), struct("event_id", "event_time"))
    is_within_timeout = col("next.event_time") <= add_seconds(
        col("event_time"), wait_seconds
    )
    return (
        with_preceding_value(
            relevant_events, ["feed_id"], reverse_order, arrival, "next"
        )
        .filter("is_change")
        .select(
            "event_id",
            "feed_id",
            "event_time",
            when(is_within_timeout, col("next.event_id")).alias("trigger_event_id"),
            when(is_within_timeout, col("next.event_time")).alias("trigger_time"),
        )
    )


def find_missed_runs(feeds: DataFrame, events: DataFrame) -> DataFrame:
    """Find each feed's date ranges with no population document, within the span of all events."""
    dated_events = events.withColumn("day", utc_date(col("event_time")))
    is_population_write = (col("event_type") == CREATED) & (
        col("object_key") == POPULATION_KEY
    )
    runs = dated_events.filter(is_population_write).select("feed_id", "day").distinct()
    # Sentinel runs just outside the date range make leading and trailing gaps detectable.
    sentinel_dates = dated_events.agg(
        array(date_sub(F.min("day"), 1), date_add(F.max("day"), 1))
    ).scalar()
    sentinel_runs = feeds.select("feed_id", sentinel_dates.alias("ends")).select(
        "feed_id", explode("ends")
    )
    next_run = lead("day").over(Window.partitionBy("feed_id").orderBy("day"))
    return (
        runs.join(feeds.select("feed_id"), "feed_id")
        .union(sentinel_runs)
        .select(
            "feed_id",
            date_add("day", 1).alias("first_day"),
            date_sub(next_run, 1).alias("last_day"),
            (datediff(next_run, "day") - 1).alias("days"),
        )
        .filter(col("days") > 0)
    )


def reconcile_events_with_listing(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the keys whose latest event disagrees with ``listing``, which needs ``size_bytes``."""
    changes = events.filter(col("event_type").isin(CREATED, REMOVED)).select(
        *OBJECT_KEY, *EVENT_ORDER, "event_type", col("size_bytes").alias("event_bytes")
    )
    is_created = col("event_type").eqNullSafe(CREATED)
    is_stored = col("stored_bytes").isNotNull()
    finding = (
        when(is_stored & ~is_created, "unannounced")
        .when(is_created & ~is_stored, "vanished")
        .when(is_created & (col("event_bytes") != col("stored_bytes")), "size differs")
    )
    return (
        last_per_key(changes, OBJECT_KEY, EVENT_ORDER)
        .join(
            listing.selectExpr(*OBJECT_KEY, "size_bytes AS stored_bytes"),
            OBJECT_KEY,
            "full",
        )
        .select(
            *OBJECT_KEY,
            finding.alias("finding"),
            col("event_id").alias("last_event_id"),
            "event_bytes",
            "stored_bytes",
        )
        .filter(col("finding").isNotNull())
    )


def find_noncurrent_versions(events: DataFrame) -> DataFrame:
    """Return the object versions replaced or removed by a later event for the same key.

    ``freed_bytes`` is the storage a feed reclaims by expiring all versions retired up to that time.
    """
    changes = (
        events.filter(col("event_type").isin(CREATED, REMOVED))
        .drop("queued_at")
        .distinct()
    )
    reverse_order = [-unix_micros("event_time"), bitwise_not("event_id")]
    successor = struct("event_type", "event_time")
    reason = when(col("next.event_type") == CREATED, "replaced").otherwise(REMOVED)
    versions = materialize(
        with_preceding_value(changes, OBJECT_KEY, reverse_order, successor, "next")
        .filter((col("event_type") == CREATED) & col("next").isNotNull())
        .select(
            "event_id",
            *OBJECT_KEY,
            "size_bytes",
            col("event_time").alias("written_at"),
            col("next.event_time").alias("retired_at"),
            reason.alias("reason"),
        )
    )
    join_keys = ["feed_id", "retired_at"]
    retired_bytes_df = versions.groupBy(join_keys).agg(
        F.sum(coalesce("size_bytes", lit(0))).alias("gain")
    )
    cumulative_df = with_running_totals(
        retired_bytes_df, ["retired_at"], {"freed_bytes": col("gain")}, keys=["feed_id"]
    )
    return salted_join(versions, cumulative_df, join_keys).select(
        *versions.columns, "freed_bytes"
    )
