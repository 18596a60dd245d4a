"""Partitioning schemes for tables that serve per-batch lookups."""

from pyspark.sql.functions import col, lit

from seriesmill.functions.calendar import SECONDS_PER_DAY, time_bucket
from seriesmill.sources.tables import Partitioning


def by_year_and_series() -> Partitioning:
    """Partition observations by year and series hash, as a batch may revise a few of either."""
    return Partitioning(col("year"), "series_id", buckets=4)


def by_id(id_column: str) -> Partitioning:
    """Partition by ID hash, for tables that are looked up by ID only."""
    return Partitioning(lit(0), id_column, buckets=16)


def by_day_and_feed(time_column: str, buckets: int = 4) -> Partitioning:
    """Partition by day and feed hash, for logs where most new rows are recent."""
    return Partitioning(
        time_bucket(col(time_column), SECONDS_PER_DAY), "feed_id", buckets
    )
