"""Select the last or top N rows per group without shuffling the whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *extra_aggs: Column
) -> DataFrame:
    """Keep the last row per key by ``order_by``, which must have no ties, and add ``extra_aggs``.

    Unlike a window, partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        max_by(non_key_struct, struct(*order_by)).alias("_last"), *extra_aggs
    )
    return latest_df.select(*keys, "_last.*", *latest_df.columns[len(keys) + 1 :])


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank in ``place``.

    Spark applies the limit within each task first, so at most ``limit`` rows per task and group
    are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
