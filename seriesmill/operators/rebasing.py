"""Rebase index levels and quarterly percent changes to an index with a common base year."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log1p, row_number, when

from seriesmill.functions.calendar import QUARTERS
from seriesmill.functions.cells import round_for_comparison
from seriesmill.operators.catalog import INDEX_LEVEL
from seriesmill.operators.cleaning import OBSERVATION_KEY
from seriesmill.operators.quarters import filter_quarterly

# Catalog duration code for quarter-over-quarter percent change.
QUARTERLY_CHANGE = "PQ"


def rebase_series(
    series: DataFrame, catalog: DataFrame, base_year: int = 2017
) -> DataFrame:
    """Add each quarter's ``index_level``, scaled to average 100 over the complete ``base_year``.

    Percent changes are chained only across the consecutive quarters around the base year. Chaining
    uses logarithms, so intermediate levels overflow only if the result does. The level is null on
    overflow or when the index's base is not positive.
    """
    value = col("value")
    is_index = col("duration_code") == INDEX_LEVEL
    is_change = (col("duration_code") == QUARTERLY_CHANGE) & (value > -100)
    series_window = Window.partitionBy("series_id")
    quarter_window = series_window.orderBy("quarter")

    def aggregate_base_year(agg_func, column: Column) -> Column:
        return agg_func(when(col("year") == base_year, column)).over(series_window)

    log_level = col("log_level")
    run_id = col("run")
    is_in_base_run = run_id == aggregate_base_year(F.max, run_id)
    chained_level = when(
        is_in_base_run, exp(log_level - aggregate_base_year(F.max, log_level))
    )
    index_level = when(
        round_for_comparison(col("base")) > 0, 100 * (col("level") / col("base"))
    )
    return (
        filter_quarterly(series)
        .join(catalog.select("series_id", "duration_code"), "series_id")
        .filter(is_index | is_change)
        .withColumn("run", col("quarter") - row_number().over(quarter_window))
        .withColumn(
            "log_level", F.sum(when(is_change, log1p(value / 100))).over(quarter_window)
        )
        .withColumn("level", when(is_index, value).otherwise(chained_level))
        .withColumn("base", aggregate_base_year(avg, col("level")))
        .withColumn("base_quarters", aggregate_base_year(count, value))
        .filter(col("base_quarters") == len(QUARTERS))
        .withColumn("index_level", when(F.abs(index_level) < math.inf, index_level))
        .select(*OBSERVATION_KEY, "value", "index_level")
    )
