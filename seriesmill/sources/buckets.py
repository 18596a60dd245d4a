"""DataFrame access to feed buckets, backed by directories or a snapshot table.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its writers
cannot set output file names, so executors list, read and write the objects directly.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from seriesmill.cluster import repartition_across_cores, qualify_path
from seriesmill.layout import OBJECT_KEY
from seriesmill.operators.joins import shuffled_if_long
from seriesmill.operators.text_files import (
    BLOCK_BYTES,
    TextFiles,
    from_ranges,
    materialize_blocks,
)
from seriesmill.sources.filesystems import compute_sha256
from seriesmill.sources.folders import BucketFolders
from seriesmill.sources.tasks import flat_map_rows, for_each_row


def build_object_refs(feeds: DataFrame, key: str) -> DataFrame:
    """Return a ``(feed_id, object_key)`` reference to ``key`` in each feed's bucket."""
    return feeds.select("feed_id", lit(key).alias("object_key"))


class Buckets(Protocol):
    """Read access to objects by ``feed_id`` and ``object_key``; missing objects yield no rows."""

    def read(self, object_refs: DataFrame) -> DataFrame:
        """Return the requested objects with their ``content``."""

    def open_text(self, object_refs: DataFrame) -> TextFiles:
        """Return the requested objects as text files."""


class BucketSnapshot:
    """Buckets backed by a snapshot table with one row per object."""

    def __init__(self, objects: DataFrame):
        self.objects = objects.select(*OBJECT_KEY, "content")

    def read(self, object_refs: DataFrame) -> DataFrame:
        """Return the requested objects with their ``content``."""
        return self.objects.join(shuffled_if_long(object_refs), OBJECT_KEY, "left_semi")

    def open_text(self, object_refs: DataFrame) -> TextFiles:
        """Return the requested objects as text files, scanning the table once."""
        return materialize_blocks(self.objects, shuffled_if_long(object_refs))


class BucketStore:
    """Buckets stored as one directory per feed under ``root`` on a shared disk, HDFS, S3 or GCS.

    The DataFrames are lazy and reflect the directory contents at the time an action runs.
    """

    def __init__(self, spark: SparkSession, root: str, block_bytes: int = BLOCK_BYTES):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.block_bytes = block_bytes

    def write(self, objects: DataFrame, content_type: str | None = None) -> None:
        """Create or replace one file per row from its ``content``. Each write is atomic."""
        folders = BucketFolders(self.root)

        def put_object(row: dict) -> None:
            folders.put(row["feed_id"], row["object_key"], row["content"], content_type)

        rows = repartition_across_cores(
            objects.select(*OBJECT_KEY, "content"), *OBJECT_KEY
        )
        for_each_row(rows, put_object, folders.close)

    def staging(self) -> AbstractContextManager[str]:
        """Provide a temporary staging directory for ``commit`` on the buckets' file system."""
        return BucketFolders(self.root).staging()

    def commit(self, objects: DataFrame) -> None:
        """Create or replace each object by renaming the file at its ``staged_path``."""
        folders = BucketFolders(self.root)
        for_each_row(
            repartition_across_cores(
                objects.select(*OBJECT_KEY, "staged_path"), *OBJECT_KEY
            ),
            lambda row: folders.commit(
                row["feed_id"], row["object_key"], row["staged_path"]
            ),
        )

    def retire(self, objects: DataFrame, run_id: str) -> None:
        """Soft-delete objects by moving them to ``<root>/_retired/<run_id>``.

        This prevents an incorrect upstream listing from causing data loss.
        """
        folders = BucketFolders(self.root)
        for_each_row(
            repartition_across_cores(objects.select(OBJECT_KEY), *OBJECT_KEY),
            lambda row: folders.retire(row["feed_id"], row["object_key"], run_id),
        )

    def list_objects(self, feeds: DataFrame | None = None) -> DataFrame:
        """List each object's key and ``size_bytes`` for ``feeds`` (default: all buckets)."""
        folders = BucketFolders(self.root)
        if feeds is None:
            seed_df = self.spark.range(1, numPartitions=1)
            feeds = flat_map_rows(
                seed_df, "feed_id bigint", lambda _: zip(folders.feed_ids())
            )
        return flat_map_rows(
            repartition_across_cores(feeds.select("feed_id"), "feed_id"),
            "object_key string, size_bytes bigint",
            lambda row: folders.objects(row["feed_id"]),
        )

    def inventory(
        self, feeds: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """List every object with ``size_bytes`` and ``sha256``, distributing reads across tasks.

        ``where`` filters the listing before hashing, so excluded objects are not read.
        """
        folders = BucketFolders(self.root)

        def hash_object(row: dict) -> Iterator[tuple]:
            if file := folders.open(row["feed_id"], row["object_key"]):
                with file:
                    yield (compute_sha256(file),)

        listing = self.list_objects(feeds)
        listing = listing if where is None else listing.filter(where)
        return flat_map_rows(
            repartition_across_cores(listing, *OBJECT_KEY), "sha256 string", hash_object
        )

    def read(self, object_refs: DataFrame) -> DataFrame:
        """Add ``content`` to ``object_refs``, dropping rows whose object does not exist."""
        folders = BucketFolders(self.root)

        def read_content(row: dict) -> Iterator[tuple]:
            if file := folders.open(row["feed_id"], row["object_key"]):
                with file:
                    yield (file.read(),)

        return flat_map_rows(
            repartition_across_cores(object_refs, *OBJECT_KEY),
            "content binary",
            read_content,
        )

    def open_text(self, object_refs: DataFrame) -> TextFiles:
        """Open the objects as text files, read in byte ranges so they need not fit in memory.

        The read fails if an object is replaced before all its ranges have been read.
        """
        folders = BucketFolders(self.root)

        def get_version(row: dict) -> Iterator[tuple]:
            if version := folders.version(row["feed_id"], row["object_key"]):
                yield version

        def read_range(row: dict) -> Iterator[tuple]:
            yield (folders.lines_in_range(row["feed_id"], row["object_key"], row),)

        objects = repartition_across_cores(object_refs.select(OBJECT_KEY), *OBJECT_KEY)
        return from_ranges(
            flat_map_rows(
                objects, "size_bytes bigint, modified_ns bigint", get_version
            ),
            lambda ranges: flat_map_rows(ranges, "content binary", read_range),
            self.block_bytes,
        )
