"""Queries on area populations and their relationship to each area's series."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators.areas import (
    correlate_with_population,
    interpolate_missing_years,
    compute_per_capita,
    forecast_population,
    get_yearly_population,
)
from seriesmill.plans.inputs import load_series
from seriesmill.plans.shared_sql import (
    STRICT_SERIES_SQL,
    YEARLY_SUMS_SQL,
    typed_population_sql,
)
from seriesmill.sources.datasets import load

_POPULATION_SQL = f"""(
    SELECT area_id, year, arg_max(population, record_id) AS population
    FROM {typed_population_sql("area_population")}
    WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL)"""


def _load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_yearly_population(load(spark, data_dir, "area_population"))


def population_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's yearly population, filling missing years by linear interpolation."""
    return interpolate_missing_years(_load_population(spark, data_dir))


POPULATION_GAP_FILL_SQL = f"""
WITH known AS {_POPULATION_SQL},
calendar AS (
    SELECT area_id, unnest(generate_series(min(year), max(year))) AS year
    FROM known GROUP BY area_id),
filled AS (
    SELECT calendar.area_id, calendar.year,
           earlier.population + (later.population - earlier.population)::DOUBLE
               * (calendar.year - earlier.year) / greatest(later.year - earlier.year, 1)
               AS population,
           earlier.year < later.year AS interpolated
    FROM calendar
    ASOF JOIN known AS earlier
      ON calendar.area_id = earlier.area_id AND calendar.year >= earlier.year
    ASOF JOIN known AS later
      ON calendar.area_id = later.area_id AND calendar.year <= later.year)
SELECT *, population / nullif(lag(population) OVER (PARTITION BY area_id ORDER BY year), 0)
          AS growth_factor
FROM filled
"""


def population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's population three years ahead using least-squares linear regression."""
    return forecast_population(_load_population(spark, data_dir))


POPULATION_FORECAST_SQL = f"""
SELECT area_id, year, intercept + slope * (year - last_year) AS forecast, slope, years_used
FROM (SELECT area_id, last_year, unnest(range(last_year + 1, last_year + 4)) AS year,
             regr_intercept(population, known_year - last_year) AS intercept,
             regr_slope(population, known_year) AS slope, count(*) AS years_used
      FROM (SELECT area_id, year AS known_year, population,
                   max(year) OVER (PARTITION BY area_id) AS last_year
            FROM {_POPULATION_SQL})
      GROUP BY area_id, last_year HAVING count(*) >= 3)
"""


def series_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly series totals per million people, using the area's population as of that year."""
    catalog = load(spark, data_dir, "series_catalog")
    return compute_per_capita(
        load_series(spark, data_dir), catalog, _load_population(spark, data_dir)
    )


SERIES_PER_CAPITA_SQL = f"""
SELECT series_id, totals.year, total_value, totals.area_id, known.year AS population_year,
       population, CASE WHEN population > 0 THEN total_value * 1e6 / population END AS per_million
FROM (SELECT * FROM {YEARLY_SUMS_SQL} LEFT JOIN series_catalog USING (series_id)) AS totals
ASOF LEFT JOIN {_POPULATION_SQL} AS known
  ON totals.area_id = known.area_id AND totals.year >= known.year
"""


def series_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' first-quarter values with the population of its area."""
    catalog = load(spark, data_dir, "series_catalog")
    first_quarters = load_series(spark, data_dir, period="Q01")
    return correlate_with_population(
        first_quarters, catalog, _load_population(spark, data_dir)
    )


SERIES_POPULATION_CORRELATION_SQL = f"""
SELECT series_id, count(*) AS pairs,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT population) > 1
            THEN corr(value, population) END AS correlation,
       CASE WHEN count(DISTINCT population) = 1 THEN NULL WHEN count(DISTINCT value) = 1 THEN 0
            ELSE regr_slope(value, population) END AS slope
FROM {STRICT_SERIES_SQL} JOIN series_catalog USING (series_id)
JOIN {_POPULATION_SQL} USING (area_id, year)
WHERE period = 'Q01' GROUP BY ALL HAVING count(*) >= 3
"""
