"""Year-ahead quarterly forecasts from median seasonal changes and damped momentum."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    first,
    get,
    inline,
    lit,
    median,
    pmod,
    struct,
    when,
)

from seriesmill.functions.calendar import QUARTERS
from seriesmill.operators.quarters import filter_quarterly, value_at_offset

# Years of gap-free history required immediately before the forecast year.
REQUIRED_YEARS = 3

# Momentum lookback window in quarters, and its decay factor per forecast quarter.
MOMENTUM_QUARTERS, DAMPING = 3, 0.7


def forecast_year(series: DataFrame, year: int) -> DataFrame:
    """Forecast each quarter of ``year`` using only data from earlier years.

    Each row has the ``forecast``, the ``actual`` value if published, and the last value before the
    year as ``baseline``. All estimates are medians, for robustness to misplaced decimal points.
    """
    series_window = Window.partitionBy("series_id")
    season = pmod("quarter", lit(4)).cast("int")
    quarters_before = year * 4 - col("quarter")
    seasonal_medians = [
        median(when(col("period") == period, col("step"))).over(series_window)
        for period in QUARTERS
    ]
    residual = col("step") - get("usual_steps", season)

    def get_quarter_value(quarter: int) -> Column:
        return F.max(when(col("quarter") == quarter, col("value")))

    fitted = (
        filter_quarterly(series.filter(col("year") <= year))
        .withColumn(
            "step", when(quarters_before > 0, col("value") - value_at_offset(-1))
        )
        .withColumn("usual_steps", array(*seasonal_medians))
        .groupBy("series_id")
        .agg(
            count_if(quarters_before.between(1, 4 * REQUIRED_YEARS)).alias(
                "recent_quarters"
            ),
            first("usual_steps").alias("usual_steps"),
            median(when(quarters_before <= MOMENTUM_QUARTERS, residual)).alias(
                "momentum"
            ),
            get_quarter_value(year * 4 - 1).alias("baseline"),
            array(*[get_quarter_value(year * 4 + offset) for offset in range(4)]).alias(
                "actuals"
            ),
        )
        .filter(col("recent_quarters") == 4 * REQUIRED_YEARS)
    )
    level, forecasts = col("baseline"), []
    for offset, period in enumerate(QUARTERS):
        level = (
            level
            + col("usual_steps")[offset]
            + col("momentum") * DAMPING ** (offset + 1)
        )
        actual = col("actuals")[offset].alias("actual")
        forecasts.append(
            struct(lit(period).alias("period"), level.alias("forecast"), actual)
        )
    return fitted.select(
        "series_id",
        lit(year).cast("bigint").alias("year"),
        inline(array(*forecasts)),
        "baseline",
    )
