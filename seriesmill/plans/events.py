"""Audits of bucket event notifications."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.cluster import new_scratch_dir
from seriesmill.jobs.housekeeping import publish_reclaimable
from seriesmill.operators.events import find_missed_runs, reconcile_events_with_listing
from seriesmill.operators.snapshots import with_fingerprint
from seriesmill.sources.datasets import load

EVENT_DAY_SQL = "make_timestamp(epoch_us(event_time))::DATE"


def missed_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which no population document was ingested for a feed."""
    return find_missed_runs(
        load(spark, data_dir, "feeds"), load(spark, data_dir, "object_events")
    )


MISSED_DAILY_RUNS_SQL = f"""
WITH dated AS (SELECT *, {EVENT_DAY_SQL} AS day FROM object_events),
missed AS (
    SELECT feed_id, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY)
                            FROM dated))::DATE AS day
    FROM feeds
    EXCEPT
    SELECT feed_id, day FROM dated WHERE event_type = 'created' AND object_key = 'population.json')
SELECT feed_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY feed_id ORDER BY day))::INTEGER AS stretch
      FROM missed)
GROUP BY feed_id, stretch
"""


def bucket_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose stored state does not match the event log, indicating lost events."""
    stored_objects = with_fingerprint(load(spark, data_dir, "bucket_objects"))
    return reconcile_events_with_listing(
        load(spark, data_dir, "object_events"), stored_objects
    )


BUCKET_EVENT_RECONCILIATION_SQL = """
SELECT feed_id, object_key,
       CASE WHEN event_type IS DISTINCT FROM 'created' AND content IS NOT NULL THEN 'unannounced'
            WHEN event_type = 'created' AND content IS NULL THEN 'vanished'
            WHEN size_bytes <> octet_length(content) THEN 'size differs' END AS finding,
       event_id AS last_event_id, size_bytes AS event_bytes, octet_length(content) AS stored_bytes
FROM (SELECT * FROM object_events WHERE event_type IN ('created', 'removed')
      QUALIFY row_number() OVER (PARTITION BY feed_id, object_key
                                 ORDER BY event_time DESC, event_id DESC) = 1)
FULL JOIN bucket_objects USING (feed_id, object_key)
WHERE finding IS NOT NULL
"""


def reclaimable_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the overwritten and deleted object versions whose storage can be reclaimed."""
    events = load(spark, data_dir, "object_events")
    return publish_reclaimable(events, new_scratch_dir(spark, "storage"))


RECLAIMABLE_STORAGE_SQL = """
SELECT event_id, feed_id, object_key, size_bytes, event_time AS written_at, retired_at,
       CASE next_type WHEN 'created' THEN 'replaced' ELSE 'removed' END AS reason,
       (sum(coalesce(size_bytes, 0)) OVER (PARTITION BY feed_id ORDER BY retired_at))::BIGINT
           AS freed_bytes
FROM (SELECT *, lead(event_time) OVER history AS retired_at,
             lead(event_type) OVER history AS next_type
      FROM (SELECT DISTINCT * FROM object_events WHERE event_type IN ('created', 'removed'))
      WINDOW history AS (PARTITION BY feed_id, object_key ORDER BY event_time, event_id))
WHERE event_type = 'created' AND retired_at IS NOT NULL
"""
