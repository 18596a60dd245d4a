"""Queries that inventory buckets and compare them with upstream servers."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators.snapshots import (
    audit_metadata_skips,
    find_duplicates,
    find_renames,
    join_snapshots,
    plan_sync,
)
from seriesmill.plans.inputs import restore_buckets
from seriesmill.sources.datasets import load

_PAIRS_SQL = """(
    SELECT feed_id, object_key, status, upstream.content AS offered, stored.content AS held,
           upstream.modified_at AS offered_at, stored.modified_at AS held_at
    FROM (SELECT feed_id, url[length(index_url) + 1:] AS object_key, remote_files.*
          FROM feeds JOIN remote_files ON starts_with(url, index_url)
          WHERE regexp_full_match(object_key, '[^/]+')) AS upstream
    FULL JOIN (SELECT * FROM bucket_objects SEMI JOIN feeds USING (feed_id)) AS stored
    USING (feed_id, object_key))"""


def _load_snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("feeds", "remote_files", "bucket_objects")
    return join_snapshots(*[load(spark, data_dir, name) for name in tables])


def bucket_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and read all objects in the bucket directories and return their sizes and checksums."""
    return restore_buckets(load(spark, data_dir, "bucket_objects")).inventory()


BUCKET_INVENTORY_SQL = """
SELECT feed_id, object_key, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM bucket_objects
"""


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the sync action for each key by comparing upstream and bucket snapshots."""
    return plan_sync(_load_snapshot_pairs(spark, data_dir))


SYNC_PLAN_SQL = f"""
SELECT feed_id, object_key,
       CASE WHEN status >= 400 THEN 'unavailable' WHEN held IS NULL THEN 'new'
            WHEN offered IS NULL THEN 'stale' WHEN offered = held THEN 'unchanged'
            ELSE 'updated' END AS action,
       CASE WHEN status < 400 THEN octet_length(offered) END AS upstream_bytes,
       octet_length(held) AS stored_bytes
FROM {_PAIRS_SQL}
"""


def renamed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new upstream files that could be moved from a stale key instead of being uploaded."""
    return find_renames(_load_snapshot_pairs(spark, data_dir))


RENAMED_OBJECTS_SQL = f"""
WITH pairs AS {_PAIRS_SQL}
SELECT fresh.feed_id, fresh.object_key AS new_key, min(stale.object_key) AS old_key,
       count(*) AS candidates, octet_length(fresh.offered) AS size_bytes
FROM pairs AS fresh JOIN pairs AS stale
  ON fresh.feed_id = stale.feed_id AND fresh.offered = stale.held
WHERE fresh.status < 400 AND fresh.held IS NULL AND stale.status IS NULL AND size_bytes > 0
GROUP BY ALL
"""


def sync_shortcut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downloads a size and mtime check would skip and the changes it would miss."""
    return audit_metadata_skips(
        load(spark, data_dir, "feeds"), _load_snapshot_pairs(spark, data_dir)
    )


SYNC_SHORTCUT_AUDIT_SQL = f"""
SELECT feed_id, count(object_key) AS compared, count(*) FILTER (skips) AS skipped,
       coalesce(sum(octet_length(held)) FILTER (skips), 0)::BIGINT AS saved_bytes,
       count(*) FILTER (skips AND offered <> held) AS missed_changes,
       count(*) FILTER (NOT skips AND offered = held) AS needless_downloads
FROM feeds LEFT JOIN (
    SELECT *, (octet_length(offered) = octet_length(held) AND offered_at <= held_at) IS TRUE
              AS skips
    FROM {_PAIRS_SQL} WHERE status < 400 AND held IS NOT NULL) USING (feed_id)
GROUP BY ALL
"""


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage used by duplicate objects across all buckets."""
    return find_duplicates(load(spark, data_dir, "bucket_objects"))


DUPLICATE_OBJECTS_SQL = """
SELECT sha256(content) AS sha256, octet_length(content) AS size_bytes, count(*) AS copies,
       count(DISTINCT feed_id) AS feed_count, size_bytes * (copies - 1) AS spare_bytes,
       first(feed_id ORDER BY modified_at, feed_id, object_key) AS first_feed_id,
       first(object_key ORDER BY modified_at, feed_id, object_key) AS first_key
FROM bucket_objects GROUP BY content HAVING count(*) > 1
"""
