"""Statistical models over the dataset's series."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.models.clusters import cluster_shapes
from seriesmill.models.forecast import forecast_year
from seriesmill.models.outliers import find_outliers
from seriesmill.models.revision_risk import predict_revisions
from seriesmill.models.similarity import find_similar_series
from seriesmill.models.trend import hodrick_prescott
from seriesmill.operators.catalog import filter_index_series
from seriesmill.operators.cleaning import parse_valid_lines
from seriesmill.plans.inputs import load_series
from seriesmill.plans.revisions import NEW_RELEASES_FROM
from seriesmill.plans.shared_sql import QUARTERLY_SERIES_SQL
from seriesmill.sources.datasets import load


def _load_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_index_series(
        load_series(spark, data_dir), load(spark, data_dir, "series_catalog")
    )


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Hodrick-Prescott trend of each index series, including across gaps."""
    return hodrick_prescott(_load_index_series(spark, data_dir))


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers, such as misplaced decimal points, by z-score within each series."""
    return find_outliers(load_series(spark, data_dir))


SERIES_OUTLIERS_SQL = f"""
WITH RECURSIVE sweeps AS (
    SELECT series_id, year, period, value, 0 AS removed_in, 0::DOUBLE AS z_score, true AS goes_on
    FROM {QUARTERLY_SERIES_SQL}
    UNION ALL
    SELECT *, bool_or(abs(z_score) > 3) OVER (PARTITION BY series_id)
    FROM (SELECT series_id, year, period, value, removed_in + 1,
                 (value - avg(value) OVER series) / nullif(stddev_samp(value) OVER series, 0)
                 AS z_score
          FROM sweeps WHERE goes_on AND abs(sweeps.z_score) <= 3
          WINDOW series AS (PARTITION BY series_id)))
SELECT * EXCLUDE (goes_on) FROM sweeps WHERE abs(z_score) > 3
"""


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each series to a highly similar one to identify duplicates and proxies."""
    return find_similar_series(load_series(spark, data_dir))


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2024 for each index series from earlier years and include the published actuals."""
    return forecast_year(_load_index_series(spark, data_dir), 2024)


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster index series by their shape from 2013 to 2018, regardless of level."""
    return cluster_shapes(_load_index_series(spark, data_dir))


def revision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of the observations first published since 2024 will be revised."""
    lines = parse_valid_lines(load(spark, data_dir, "observations"))
    return predict_revisions(
        lines, load(spark, data_dir, "series_catalog"), NEW_RELEASES_FROM
    )
