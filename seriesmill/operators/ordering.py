"""Order-dependent operators that scale to groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
rows evenly, compute within each partition, and carry one summary row per partition forward to later
ones. The partition count scales with the row count, so per-task memory stays bounded.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from seriesmill.cluster import materialize, get_parallelism
from seriesmill.operators.joins import prevent_broadcast

# Approximate maximum rows per range partition (slice), each of which is sorted by one task.
SLICE_ROWS = 500_000


def _range_partition(df: DataFrame, *order_by: str) -> tuple[DataFrame, int | None]:
    """Return ``df`` range-partitioned, with its partition count (None if small: Spark chooses)."""
    min_partitions = math.ceil(df.count() / SLICE_ROWS)
    if min_partitions <= 1:
        return df.repartitionByRange(*order_by), None
    num_partitions = max(min_partitions, get_parallelism(df.sparkSession))
    return df.repartitionByRange(num_partitions, *order_by), num_partitions


def sort_by_range_partition(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort like ``orderBy``, scaling the number of partitions with the row count."""
    partitioned_df, _ = _range_partition(df, *order_by)
    return partitioned_df.sortWithinPartitions(*order_by)


def _with_range_partition_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> tuple[DataFrame, int | None]:
    partitioned_df, num_partitions = _range_partition(
        df.withColumn("_order", struct(*order_by)), *keys, "_order"
    )
    # Range boundaries are sampled, so materialize to keep them stable when the rows are read twice.
    return (
        materialize(partitioned_df.withColumn("_slice", spark_partition_id())),
        num_partitions,
    )


def _repartition_by_slice(df: DataFrame, num_partitions: int | None) -> DataFrame:
    """Partition by ``_slice``, given a count, to avoid hash collisions in windows and joins."""
    return (
        prevent_broadcast(df.repartitionById(num_partitions, "_slice"))
        if num_partitions
        else df
    )


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the last non-null ``value`` in earlier rows with the same ``keys``."""
    partitioned_df, num_partitions = _with_range_partition_id(df, keys, order_by)
    partition_keys = [*keys, "_slice"]
    last_value = max_by(value, when(value.isNotNull(), col("_order")))
    carryover_value = last("_last", ignorenulls=True).over(
        _preceding_rows_window(keys, "_slice")
    )
    carryover_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(last_value.alias("_last"))
        .select(*partition_keys, carryover_value.alias("_inherited"))
        .filter(col("_inherited").isNotNull())
    )
    local_value = last(value, ignorenulls=True).over(
        _preceding_rows_window(partition_keys, "_order")
    )
    return (
        _repartition_by_slice(partitioned_df, num_partitions)
        .withColumn("_near", local_value)
        .join(
            _repartition_by_slice(carryover_df, num_partitions), partition_keys, "left"
        )
        .select(*df.columns, coalesce("_near", "_inherited").alias(output_column))
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column] = F.sum,
    merge_func: Callable[[Column, Column], Column] = operator.add,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative ``agg_func`` column for each named entry in ``values``, grouped by ``keys``.

    ``merge_func`` combines two partial aggregates.
    """
    partitioned_df, num_partitions = _with_range_partition_id(df, keys, order_by)
    partition_keys = [*keys, "_slice"]
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    local_window = Window.partitionBy(*partition_keys).orderBy("_order")
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_columns = {name: f"_before_{name}" for name in values}
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(
            *[
                agg_func(value).alias(offset_columns[name])
                for name, value in values.items()
            ]
        )
        .withColumns(
            {
                name: agg_func(col(name)).over(offset_window)
                for name in offset_columns.values()
            }
        )
        .withColumns(
            {name: lag(name).over(offset_window) for name in offset_columns.values()}
        )
    )
    local_totals = {
        name: agg_func(value).over(cumulative_window) for name, value in values.items()
    }
    global_totals = [
        coalesce(merge_func(col(offset_columns[name]), col(name)), name).alias(name)
        for name in local_totals
    ]
    return (
        _repartition_by_slice(partitioned_df, num_partitions)
        .withColumns(local_totals)
        .join(_repartition_by_slice(offsets_df, num_partitions), partition_keys)
        .select(*df.columns, *global_totals)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number by ``order_by``, per ``keys`` group or globally if there are none."""
    return with_running_totals(df, order_by, {output_column: lit(1)}, keys=keys)
