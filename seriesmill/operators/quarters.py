"""Quarterly time series operators for cleaned series.

Cleaning leaves one row per quarter and years have four digits, so each series' window partition is
bounded regardless of how many raw lines it had.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
)

from seriesmill.functions.calendar import (
    ANNUAL_AVERAGE,
    QUARTERS,
    quarter_number,
    quarter_period,
    quarter_year,
)
from seriesmill.functions.cells import round_for_comparison
from seriesmill.operators.cleaning import OBSERVATION_KEY
from seriesmill.operators.reports import select_best_years, sum_by_year

# Weights of a centred one-year (2x4) moving average, keyed by offset in quarters.
CENTRED_YEAR_WEIGHTS = {-2: 1 / 8, -1: 1 / 4, 0: 1 / 4, 1: 1 / 4, 2: 1 / 8}


def filter_quarterly(series: DataFrame) -> DataFrame:
    """Filter to quarterly periods and add a sequential ``quarter`` number."""
    quarter = quarter_number(col("year"), col("period"))
    return series.filter(col("period").isin(*QUARTERS)).withColumn("quarter", quarter)


def collect_histories(series: DataFrame) -> DataFrame:
    """Return one row per series with arrays of its sorted ``quarters`` and their ``values``."""
    points = sort_array(collect_list(struct("quarter", "value")))
    return (
        filter_quarterly(series)
        .groupBy("series_id")
        .agg(points.alias("points"))
        .selectExpr("series_id", "points.quarter AS quarters", "points.value AS values")
    )


def collect_complete_histories(
    series: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the ``values`` of each series with no missing quarters in the given year range."""
    histories = collect_histories(
        series.filter(col("year").between(first_year, last_year))
    )
    is_complete = array_size("values") == len(QUARTERS) * (last_year - first_year + 1)
    return histories.filter(is_complete).drop("quarters")


def _quarter_window() -> WindowSpec:
    return Window.partitionBy("series_id").orderBy("quarter")


def value_at_offset(offset: int) -> Column:
    """Return the value ``offset`` quarters from each ``filter_quarterly`` row; null if missing."""
    if offset == 0:
        return col("value")
    step = 1 if offset > 0 else -1
    target_quarter = col("quarter") + offset
    # If intermediate quarters are missing, the target quarter is fewer rows away.
    candidates = [
        when(
            lead("quarter", row_offset).over(_quarter_window()) == target_quarter,
            lead("value", row_offset).over(_quarter_window()),
        )
        for row_offset in range(step, offset + step, step)
    ]
    return coalesce(*candidates)


def find_best_complete_years(series: DataFrame) -> DataFrame:
    """Find each series' best year among those with all four quarters, using only quarterly rows."""
    complete_years = sum_by_year(filter_quarterly(series)).filter(
        col("periods") == len(QUARTERS)
    )
    return select_best_years(complete_years, (), count("*").alias("complete_years"))


def pivot_quarters(series: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Pivot quarters into columns per series and year, and check the published annual average."""
    period_columns = dict(
        zip(
            (*QUARTERS, ANNUAL_AVERAGE), ("q1", "q2", "q3", "q4", "annual"), strict=True
        )
    )
    period = col("period")
    pivot_exprs = [
        F.max(when(period == code, col("value"))).alias(period_columns[code])
        for code in period_columns
    ]
    abs_diff = round_for_comparison(F.abs(col("annual") - col("quarter_mean")))
    return (
        series.filter(period.isin(*period_columns))
        .groupBy("series_id", "year")
        .agg(*pivot_exprs)
        .withColumn(
            "quarter_mean", round_for_comparison(expr("(q1 + q2 + q3 + q4) / 4"))
        )
        .withColumn("annual_agrees", abs_diff <= tolerance)
    )


def find_gaps(series: DataFrame) -> DataFrame:
    """Return the ranges of missing quarters between each series' observations."""
    gap_start = col("quarter") + 1
    gap_end = col("next_quarter") - 1
    return (
        filter_quarterly(series)
        .withColumn("next_quarter", lead("quarter").over(_quarter_window()))
        .filter(gap_start <= gap_end)
        .select(
            "series_id",
            quarter_year(gap_start).alias("first_year"),
            quarter_period(gap_start).alias("first_period"),
            quarter_year(gap_end).alias("last_year"),
            quarter_period(gap_end).alias("last_period"),
            (gap_end - gap_start + 1).alias("quarters"),
        )
    )


def compute_growth(series: DataFrame) -> DataFrame:
    """Compute QoQ and YoY percent growth and a four-quarter moving average; gaps yield null."""

    def percent_change(base: Column) -> Column:
        return try_divide(100 * (col("value") - base), F.abs(base))

    trailing_sum = (
        value_at_offset(-3)
        + value_at_offset(-2)
        + value_at_offset(-1)
        + value_at_offset(0)
    )
    return filter_quarterly(series).select(
        *OBSERVATION_KEY,
        "value",
        percent_change(value_at_offset(-1)).alias("quarter_growth"),
        percent_change(value_at_offset(-4)).alias("year_growth"),
        round_for_comparison(trailing_sum / 4).alias("moving_mean"),
    )


def remove_seasonality(series: DataFrame) -> DataFrame:
    """Seasonally adjust each series using classical additive decomposition.

    A period's effect is its mean deviation from the centred one-year moving average, shifted so
    that the four effects sum to zero. Series too short to estimate all four are dropped.
    """
    trend = sum(
        weight * value_at_offset(offset)
        for offset, weight in CENTRED_YEAR_WEIGHTS.items()
    )
    series_window = Window.partitionBy("series_id")
    period_means = [
        avg(when(col("period") == period, col("deviation"))).over(series_window)
        for period in QUARTERS
    ]
    period_mean = get(array(*period_means), pmod("quarter", lit(4)).cast("int"))
    return (
        filter_quarterly(series)
        .withColumn("deviation", col("value") - trend)
        .select(
            *OBSERVATION_KEY,
            "value",
            (period_mean - sum(period_means) / 4).alias("seasonal_effect"),
        )
        .filter(col("seasonal_effect").isNotNull())
        .withColumn("adjusted", col("value") - col("seasonal_effect"))
    )
