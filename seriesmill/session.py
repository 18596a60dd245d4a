"""SparkSession builder with default configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect correctness; any Spark 4.1 session produces the same results.
DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this lets timestamp predicate pushdown skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily pipeline generates more classes than the default codegen cache holds, which would
    # force recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("seriesmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    ).getOrCreate()
