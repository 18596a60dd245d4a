"""Compare upstream files with the objects stored in buckets.

Content is reduced to its size and SHA-256 at read time to avoid shuffling file bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    substr,
    when,
)

from seriesmill.cluster import materialize
from seriesmill.functions.urls import directory
from seriesmill.layout import OBJECT_KEY
from seriesmill.operators.joins import salted_join
from seriesmill.operators.responses import is_success

NEW = "new"
UPDATED = "updated"
UNCHANGED = "unchanged"
STALE = "stale"
UNAVAILABLE = "unavailable"


def with_fingerprint(objects: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``sha256`` columns computed from ``content``."""
    return objects.withColumns(
        {
            "size_bytes": octet_length("content").cast("bigint"),
            "sha256": sha2("content", 256),
        }
    )


def list_directory_files(feeds: DataFrame, remote_files: DataFrame) -> DataFrame:
    """List the remote files directly under each feed's ``index_url``, keyed by relative path."""
    url, index_url = col("url"), col("index_url")
    feed_directories = feeds.select(
        "feed_id", index_url, directory(index_url).alias("directory")
    )
    return (
        salted_join(
            remote_files.withColumn("directory", directory(url)),
            feed_directories,
            ["directory"],
        )
        .filter(url.startswith(index_url) & (url != index_url))
        .withColumn("object_key", substr(url, length(index_url) + 1))
        .drop("url", "index_url", "directory")
    )


def join_snapshots(
    feeds: DataFrame, remote_files: DataFrame, objects: DataFrame
) -> DataFrame:
    """Full outer join ``upstream`` and ``stored`` file metadata on feed and object key."""
    metadata_columns = ("size_bytes", "sha256", "modified_at")
    available = is_success(col("status")).alias("available")
    upstream = struct(available, *metadata_columns)
    stored = struct(*metadata_columns)
    upstream_files = with_fingerprint(remote_files).select(
        "url", upstream.alias("upstream")
    )
    stored_files = with_fingerprint(objects).select(*OBJECT_KEY, stored.alias("stored"))
    stored_files = salted_join(stored_files, feeds.select("feed_id"), ["feed_id"])
    return list_directory_files(feeds, upstream_files).join(
        stored_files, OBJECT_KEY, "full"
    )


def get_stored_and_upstream_versions(
    feeds: DataFrame, remote_files: DataFrame, objects: DataFrame, key: str
) -> DataFrame:
    """Return each feed's stored and upstream ``content`` for ``key``; ``is_new`` marks upstream."""
    urls = feeds.select("feed_id", concat("index_url", lit(key)).alias("url"))
    available_files = remote_files.filter(
        is_success(col("status")) & col("url").endswith(key)
    )
    upstream_files = available_files.join(urls, "url").select(
        "feed_id", lit(True).alias("is_new"), "content"
    )
    stored_files = objects.filter(col("object_key") == key).select(
        "feed_id", lit(False), "content"
    )
    return upstream_files.union(stored_files)


def sync_action(upstream_sha256: Column, stored_sha256: Column) -> Column:
    """Determine the sync action by comparing checksums; a null checksum means a missing copy."""
    return (
        when(stored_sha256.isNull(), NEW)
        .when(upstream_sha256.isNull(), STALE)
        .when(upstream_sha256 == stored_sha256, UNCHANGED)
        .otherwise(UPDATED)
    )


def _with_sync_action(joined_snapshots: DataFrame) -> DataFrame:
    upstream = col("upstream")
    action = sync_action(upstream["sha256"], col("stored.sha256"))
    return joined_snapshots.withColumn(
        "action", when(~upstream["available"], UNAVAILABLE).otherwise(action)
    )


def plan_sync(joined_snapshots: DataFrame) -> DataFrame:
    """Assign a sync action to each object key by checksum, ignoring modification times."""
    return _with_sync_action(joined_snapshots).select(
        *OBJECT_KEY,
        "action",
        when(col("upstream.available"), col("upstream.size_bytes")).alias(
            "upstream_bytes"
        ),
        col("stored.size_bytes").alias("stored_bytes"),
    )


def find_renames(joined_snapshots: DataFrame) -> DataFrame:
    """Find new, non-empty files whose checksum matches a stale object in the same bucket."""
    sync_plan = materialize(
        _with_sync_action(joined_snapshots).filter(col("action").isin(NEW, STALE))
    )
    stale_files = (
        sync_plan.filter(col("action") == STALE)
        .groupBy("feed_id", col("stored.sha256").alias("sha256"))
        .agg(F.min("object_key").alias("old_key"), count("*").alias("candidates"))
    )
    new_files = sync_plan.filter(
        (col("action") == NEW) & (col("upstream.size_bytes") > 0)
    )
    new_files = new_files.selectExpr("feed_id", "object_key AS new_key", "upstream.*")
    return salted_join(new_files, stale_files, ["feed_id", "sha256"]).select(
        "feed_id", "new_key", "old_key", "candidates", "size_bytes"
    )


def audit_metadata_skips(feeds: DataFrame, joined_snapshots: DataFrame) -> DataFrame:
    """Report per-feed savings and missed changes if downloads were skipped by size and mtime."""
    upstream = col("upstream")
    stored = col("stored")
    appears_unchanged = (upstream["size_bytes"] == stored["size_bytes"]) & (
        upstream["modified_at"] <= stored["modified_at"]
    )
    is_skipped = appears_unchanged.eqNullSafe(True)
    checksums_match = upstream["sha256"] == stored["sha256"]
    counts = (
        joined_snapshots.filter(upstream["available"] & stored.isNotNull())
        .groupBy("feed_id")
        .agg(
            count("*").alias("compared"),
            count_if(is_skipped).alias("skipped"),
            F.sum(when(is_skipped, stored["size_bytes"])).alias("saved_bytes"),
            count_if(is_skipped & ~checksums_match).alias("missed_changes"),
            count_if(~is_skipped & checksums_match).alias("needless_downloads"),
        )
    )
    return feeds.select("feed_id").join(counts, "feed_id", "left").fillna(0)


def find_duplicates(objects: DataFrame) -> DataFrame:
    """Return one row per group of objects with identical content, identifying the oldest copy."""
    return (
        with_fingerprint(objects)
        .groupBy("sha256", "size_bytes")
        .agg(
            count("*").alias("copies"),
            count_distinct("feed_id").alias("feed_count"),
            F.min(struct("modified_at", *OBJECT_KEY)).alias("oldest"),
        )
        .filter(col("copies") > 1)
        .withColumns(
            {
                "spare_bytes": col("size_bytes") * (col("copies") - 1),
                "first_feed_id": col("oldest.feed_id"),
                "first_key": col("oldest.object_key"),
            }
        )
        .drop("oldest")
    )
