"""Queries that build cleaned, typed tables from raw series lines and population records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seriesmill.cluster import new_scratch_dir
from seriesmill.jobs.curation import (
    export,
    publish_population,
    publish_series,
    publish_yearly_totals,
)
from seriesmill.operators.cleaning import clean_population_lenient, lenient_series
from seriesmill.plans.inputs import load_series
from seriesmill.plans.shared_sql import (
    LENIENT_LINES_SQL,
    STRICT_SERIES_SQL,
    YEARLY_SUMS_SQL,
    trim_sql,
    typed_population_sql,
)
from seriesmill.sources.datasets import load


def series_clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one typed observation per series, year and period, and quarantine invalid lines."""
    return publish_series(
        load(spark, data_dir, "observations"), new_scratch_dir(spark, "series")
    )


SERIES_CLEAN_STRICT_SQL = f"SELECT * FROM {STRICT_SERIES_SQL}"


def series_clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw series lines, keeping all rows and casting invalid values to null."""
    return lenient_series(load(spark, data_dir, "observations")).drop("released_at")


SERIES_CLEAN_LENIENT_SQL = f"""
SELECT line_id, series_id, year, period, value FROM {LENIENT_LINES_SQL}
"""


def population_clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, cast and publish complete population records, and quarantine invalid ones."""
    records = load(spark, data_dir, "area_population")
    return publish_population(records, new_scratch_dir(spark, "population"))


POPULATION_CLEAN_STRICT_SQL = f"""
SELECT * REPLACE ({trim_sql("area")} AS area) FROM {typed_population_sql("area_population")}
WHERE year IS NOT NULL AND population IS NOT NULL
"""


def population_clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse population records, keeping all rows and casting invalid values to null."""
    return clean_population_lenient(load(spark, data_dir, "area_population"))


POPULATION_CLEAN_LENIENT_SQL = (
    f"SELECT * FROM {typed_population_sql('area_population')}"
)


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly sum of every series, partitioned by year."""
    return publish_yearly_totals(
        load_series(spark, data_dir), new_scratch_dir(spark, "totals")
    )


YEARLY_TOTALS_SQL = f"SELECT * FROM {YEARLY_SUMS_SQL}"


def series_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export observations from 2013 to 2018 as Parquet and JSON, and read both back."""
    exports = export(
        load_series(spark, data_dir),
        new_scratch_dir(spark, "export"),
        file_formats=["parquet", "json"],
        where="year >= 2013 and year <= 2018",
        columns=["series_id", "year", "period", "value"],
        renames={"value": "observed_value"},
    )
    export_dfs = [
        exports[fmt].rows.select(lit(fmt).alias("format"), "*") for fmt in exports
    ]
    return reduce(DataFrame.union, export_dfs)


SERIES_EXTRACT_EXPORT_SQL = f"""
SELECT unnest(['parquet', 'json']) AS format, series_id, year, period, value AS observed_value
FROM {STRICT_SERIES_SQL} WHERE year BETWEEN 2013 AND 2018
"""
