"""Utilities for shared scratch storage, DataFrame materialization and parallelism."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from datetime import timedelta
from urllib.parse import unquote, urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Set as a Spark local property, so a job's child threads inherit it.
_TEMP_DIR_CONF = "seriesmill.temporaryFolder"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path with Spark's default file system if it has no scheme."""
    if urlsplit(location).scheme:
        return location
    fs, path = _hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def glob(
    spark: SparkSession, pattern: str, min_age: timedelta | None = None
) -> list[str]:
    """List the paths matching ``pattern`` on any file system that Spark can read.

    If ``min_age`` is set, paths modified within that interval are excluded.
    """
    fs, path = _hadoop_path(spark, pattern)
    statuses = fs.globStatus(path) or []
    if min_age is not None:
        cutoff_ms = 1000 * (time.time() - min_age.total_seconds())
        statuses = [
            status
            for status in statuses
            if 0 < status.getModificationTime() <= cutoff_ms
        ]
    return [status.getPath().toString() for status in statuses]


def list_matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """List files matching ``pattern``, plus the non-hidden files in matching directories."""
    fs, path = _hadoop_path(spark, pattern)
    file_paths = []
    for status in fs.globStatus(path) or []:
        if status.isFile():
            file_paths.append(status.getPath().toString())
            continue
        children = [
            entry.getPath()
            for entry in fs.listStatus(status.getPath())
            if entry.isFile()
        ]
        file_paths += [
            child.toString()
            for child in children
            if not child.getName().startswith(("_", "."))
        ]
    return file_paths


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, path = _hadoop_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI as returned by ``DataFrame.inputFiles``."""
    fs, path = _hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(path).getLen()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that every executor can reach, below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = (
        sc.getLocalProperty(_TEMP_DIR_CONF)
        or spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or sc.getCheckpointDir()
    )
    if not base_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriesmill-"))
        base_dir = sc.getCheckpointDir()
    return f"{qualify_path(spark, base_dir).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch directories under a temporary directory that is deleted on exit."""
    sc = spark.sparkContext
    temp_dir = new_scratch_dir(spark, "temporary")
    previous_dir = sc.getLocalProperty(_TEMP_DIR_CONF)
    sc.setLocalProperty(_TEMP_DIR_CONF, temp_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMP_DIR_CONF, previous_dir)
        fs, path = _hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back.

    This truncates the lineage, so a later executor failure does not repeat HTTP requests or
    re-list a directory that has since changed.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_dir(spark, "stage")
    df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows. The count reads only the Parquet footers."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    On a cluster, which may still scale up, this is at least the shuffle partition count.
    """
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return num_cores if _is_local(spark) else max(num_cores, shuffle_partitions)


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores, for rows that are small but expensive to process.

    Spark sizes partitions by bytes, so it would assign a list of a million files to a single task.
    """
    return df.repartition(get_parallelism(df.sparkSession), *columns)


def repartition_if_few_files(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a file scan by ``columns`` if it would use at most half the cores.

    Documents compress so well that one small file can take minutes to parse.
    """
    has_few_partitions = (
        df.rdd.getNumPartitions() <= get_parallelism(df.sparkSession) // 2
    )
    return repartition_across_cores(df, *columns) if has_few_partitions else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
