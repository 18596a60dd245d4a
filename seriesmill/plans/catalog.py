"""Reports that group or describe series by their catalog codes."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators.catalog import (
    rank_top_series,
    roll_up_sectors,
    estimate_value_quantiles,
    with_labels,
)
from seriesmill.plans.inputs import load_series
from seriesmill.plans.reports import BEST_YEAR_SQL, best_year
from seriesmill.plans.shared_sql import QUARTERLY_SERIES_SQL, YEARLY_SUMS_SQL
from seriesmill.sources.datasets import load


def best_year_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the best-year report with series titles and code labels."""
    catalog, codes = (
        load(spark, data_dir, name) for name in ("series_catalog", "code_lists")
    )
    return with_labels(best_year(spark, data_dir), catalog, codes)


BEST_YEAR_LABELLED_SQL = f"""
SELECT series_id, year, value, title,
       (SELECT label FROM code_lists WHERE code_type = 'sector' AND code = sector_code)
           AS sector_label,
       (SELECT label FROM code_lists WHERE code_type = 'measure' AND code = measure_code)
           AS measure_label,
       (SELECT label FROM code_lists WHERE code_type = 'duration' AND code = duration_code)
           AS duration_label
FROM ({BEST_YEAR_SQL}) LEFT JOIN series_catalog USING (series_id)
"""


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three series by total value per sector, measure, duration and year."""
    return rank_top_series(
        load_series(spark, data_dir), load(spark, data_dir, "series_catalog")
    )


SECTOR_LEADERS_SQL = f"""
SELECT sector_code, measure_code, duration_code, year,
       (row_number() OVER (PARTITION BY sector_code, measure_code, duration_code, year
                           ORDER BY total_value DESC, series_id))::INTEGER AS place,
       series_id, total_value
FROM {YEARLY_SUMS_SQL} JOIN series_catalog USING (series_id)
WHERE sector_code || measure_code || duration_code IS NOT NULL
QUALIFY place <= 3
"""


def sector_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly values up the sector hierarchy."""
    catalog, codes = (
        load(spark, data_dir, name) for name in ("series_catalog", "code_lists")
    )
    return roll_up_sectors(load_series(spark, data_dir), catalog, codes)


SECTOR_TREE_ROLLUP_SQL = f"""
WITH RECURSIVE sectors AS (SELECT * FROM code_lists WHERE code_type = 'sector'),
chain AS (
    SELECT code AS own_code, code, parent_code FROM sectors
    UNION
    SELECT own_code, sectors.code, sectors.parent_code
    FROM chain JOIN sectors ON sectors.code = chain.parent_code)
SELECT code AS sector_code, duration_code, year, count(DISTINCT series_id) AS series_count,
       count(*) AS value_count, round(fsum(value), 6) + 0.0 AS total_value,
       total_value / value_count AS mean_value
FROM {QUARTERLY_SERIES_SQL} JOIN series_catalog USING (series_id)
JOIN chain ON own_code = series_catalog.sector_code
WHERE duration_code IS NOT NULL GROUP BY code, duration_code, year
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of quarterly values per series category and year."""
    return estimate_value_quantiles(
        load_series(spark, data_dir), load(spark, data_dir, "series_catalog")
    )
