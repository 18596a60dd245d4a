"""Shape vectors: series values over a fixed range of quarters, standardized to z-scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    col,
    lit,
    sqrt,
    transform,
    try_divide,
)

from seriesmill.functions.evaluation import evaluate_once


def total(values: Column) -> Column:
    """Sum the elements of an array column."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def standardize_values(histories: DataFrame) -> DataFrame:
    """Standardize each ``values`` array to mean 0 and standard deviation 1, as ``shape``.

    Constant series cannot be standardized and are dropped.
    """
    size = array_size("values")
    squares = transform("centred", lambda value: value * value)
    shape = transform("centred", lambda value: try_divide(value, "spread"))
    return (
        histories.filter(array_min("values") < array_max("values"))
        .withColumn("mean", evaluate_once(total(col("values")) / size))
        .withColumn("centred", transform("values", lambda value: value - col("mean")))
        .withColumn("spread", evaluate_once(sqrt(total(squares) / size)))
        .filter(col("spread") > 0)
        .select("series_id", shape.alias("shape"))
    )
