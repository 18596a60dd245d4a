"""Quarterly time series queries."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators.catalog import filter_unadjusted_series
from seriesmill.operators.quarters import (
    find_best_complete_years,
    find_gaps,
    compute_growth,
    pivot_quarters,
    remove_seasonality,
)
from seriesmill.operators.rebasing import rebase_series
from seriesmill.plans.inputs import load_series
from seriesmill.plans.shared_sql import QUARTERLY_SERIES_SQL, STRICT_SERIES_SQL
from seriesmill.sources.datasets import load


def best_complete_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the highest Q01-Q04 total per series, ignoring incomplete years."""
    return find_best_complete_years(load_series(spark, data_dir))


BEST_COMPLETE_YEAR_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY series_id) AS complete_years
FROM (SELECT series_id, year, round(sum(value), 6) + 0.0 AS value
      FROM {QUARTERLY_SERIES_SQL} GROUP BY ALL HAVING count(*) = 4)
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value DESC, year) = 1
"""


def series_quarter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quarters into columns for each series and year, and validate the annual average."""
    return pivot_quarters(load_series(spark, data_dir))


SERIES_QUARTER_TABLE_SQL = f"""
SELECT *, round((q1 + q2 + q3 + q4) / 4, 6) + 0.0 AS quarter_mean,
       round(abs(annual - quarter_mean), 6) <= 0.1 AS annual_agrees
FROM (SELECT series_id, year,
             max(value) FILTER (period = 'Q01') AS q1, max(value) FILTER (period = 'Q02') AS q2,
             max(value) FILTER (period = 'Q03') AS q3, max(value) FILTER (period = 'Q04') AS q4,
             max(value) FILTER (period = 'Q05') AS annual
      FROM {STRICT_SERIES_SQL} WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05') GROUP BY ALL)
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing quarters between the first and last observation of each series."""
    return find_gaps(load_series(spark, data_dir))


SERIES_GAPS_SQL = f"""
SELECT series_id,
       floor(opens / 4)::BIGINT AS first_year, 'Q0' || (opens - first_year * 4 + 1) AS first_period,
       floor(closes / 4)::BIGINT AS last_year, 'Q0' || (closes - last_year * 4 + 1) AS last_period,
       closes - opens + 1 AS quarters
FROM (SELECT series_id, quarter + 1 AS opens,
             lead(quarter) OVER (PARTITION BY series_id ORDER BY quarter) - 1 AS closes
      FROM {QUARTERLY_SERIES_SQL})
WHERE opens <= closes
"""


def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year growth and the moving average per series."""
    return compute_growth(load_series(spark, data_dir))


SERIES_GROWTH_SQL = f"""
SELECT series_id, year, period, value,
       100 * (value - quarter_ago) / nullif(abs(quarter_ago), 0) AS quarter_growth,
       100 * (value - year_ago) / nullif(abs(year_ago), 0) AS year_growth,
       CASE WHEN len(recent) = 4 THEN round(list_avg(recent), 6) + 0.0 END AS moving_mean
FROM (SELECT *, max(value) OVER (in_order RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS quarter_ago,
             max(value) OVER (in_order RANGE BETWEEN 4 PRECEDING AND 4 PRECEDING) AS year_ago,
             list(value) OVER (in_order RANGE 3 PRECEDING) AS recent
      FROM {QUARTERLY_SERIES_SQL} WINDOW in_order AS (PARTITION BY series_id ORDER BY quarter))
"""


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and remove the seasonal component of every series that is published unadjusted."""
    catalog = load(spark, data_dir, "series_catalog")
    return remove_seasonality(
        filter_unadjusted_series(load_series(spark, data_dir), catalog)
    )


SEASONAL_ADJUSTMENT_SQL = f"""
WITH points AS (
    SELECT series_id, year, period, value,
           CASE WHEN count(*) OVER wide = 5
                THEN value - (sum(value) OVER wide + sum(value) OVER narrow) / 8 END AS deviation
    FROM {QUARTERLY_SERIES_SQL} JOIN series_catalog USING (series_id) WHERE seasonal = 'U'
    WINDOW in_order AS (PARTITION BY series_id ORDER BY quarter),
           wide AS (in_order RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING),
           narrow AS (in_order RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)),
effects AS (
    SELECT series_id, period, mean - avg(mean) OVER (PARTITION BY series_id) AS seasonal_effect
    FROM (SELECT series_id, period, avg(deviation) AS mean FROM points GROUP BY ALL)
    QUALIFY count(mean) OVER (PARTITION BY series_id) = 4)
SELECT series_id, year, period, value, seasonal_effect, value - seasonal_effect AS adjusted
FROM points JOIN effects USING (series_id, period)
"""


def series_common_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase index series and quarterly percentage changes to a common index (2017 = 100)."""
    return rebase_series(
        load_series(spark, data_dir), load(spark, data_dir, "series_catalog")
    )


SERIES_COMMON_BASE_SQL = f"""
WITH used AS (
    SELECT *, quarter - row_number() OVER (PARTITION BY series_id ORDER BY quarter) AS run
    FROM {QUARTERLY_SERIES_SQL} JOIN series_catalog USING (series_id)
    WHERE duration_code = 'IX' OR duration_code = 'PQ' AND value > -100),
levels AS (
    SELECT *, if(duration_code = 'IX', value,
                 product(1 + value / 100) OVER (PARTITION BY series_id, run ORDER BY quarter))
              AS level
    FROM used),
bases AS (
    SELECT series_id, avg(level) AS base, max(run) AS base_run
    FROM levels WHERE year = 2017 GROUP BY ALL HAVING count(*) = 4)
SELECT series_id, year, period, value,
       CASE WHEN if(duration_code = 'IX', round(base, 6) > 0, run = base_run)
            THEN 100 * level / base END AS index_level
FROM levels JOIN bases USING (series_id)
"""
