"""Report storage that can be reclaimed.

A run deletes only its own files, so leftovers from earlier runs are listed rather than deleted.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seriesmill.cluster import CHECKPOINT_DIR_CONF, glob, qualify_path
from seriesmill.operators.events import find_noncurrent_versions
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.folders import INCOMING_DIR, RETIRED_DIR
from seriesmill.sources.tables import VERSION_DIR_GLOB, Table, publish_tables

IDLE_FOR = timedelta(days=7)

# Jobs write tables to the output directory and its immediate subdirectories.
_TABLES = ("*", "*/*")
_SCRATCH_FOLDER = "*-" + "[0-9a-f]" * 32


def _find_superseded_versions(spark: SparkSession, output: str) -> Iterator[str]:
    for table_glob in _TABLES:
        version_dirs = glob(spark, f"{output}/{table_glob}/{VERSION_DIR_GLOB}")
        for table_path in sorted(
            {version_dir.rpartition("/")[0] for version_dir in version_dirs}
        ):
            yield from Table(spark, table_path).superseded_folders()


def publish_expirable(
    store: BucketStore, output: str, idle_for: timedelta = IDLE_FOR
) -> DataFrame:
    """Publish the ``expirable`` table: each ``folder`` that is safe to delete, and its ``kind``.

    Current objects and current table versions are never listed. Staging and scratch directories are
    listed only after being idle for ``idle_for``, which must exceed the longest job runtime.
    """
    spark = store.spark
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    folders_by_kind = {
        "retired objects": glob(spark, f"{store.root}/{RETIRED_DIR}/*"),
        "abandoned download": glob(spark, f"{store.root}/{INCOMING_DIR}/*", idle_for),
        "superseded version": _find_superseded_versions(spark, output),
        "scratch": (
            glob(spark, f"{checkpoint_dir}/{_SCRATCH_FOLDER}", idle_for)
            if checkpoint_dir
            else []
        ),
    }
    active_paths = [f"{qualify_path(spark, path)}/" for path in (store.root, output)]
    rows = [
        (folder, kind)
        for kind, folders in folders_by_kind.items()
        for folder in folders
        if not any(path.startswith(f"{folder}/") for path in active_paths)
    ]
    expirable = spark.createDataFrame(rows, "folder string, kind string")
    return publish_tables(output, expirable=expirable)["expirable"]


def publish_reclaimable(events: DataFrame, output: str) -> DataFrame:
    """Publish the ``reclaimable`` table of noncurrent object versions in a versioned store."""
    return publish_tables(output, reclaimable=find_noncurrent_versions(events))[
        "reclaimable"
    ]
