"""Build the population statistics, best-year and series-population reports.

``by`` lists grouping columns, such as ``feed_id``; reports are computed independently per group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    when,
)

from seriesmill.functions.cells import round_for_comparison
from seriesmill.operators.columns import drop_null_rows
from seriesmill.operators.joins import join_on_few_keys, salted_null_safe_join
from seriesmill.operators.ranking import last_per_key

STATUS_COMPLETE = "analytics complete"

_STACKED_COLUMNS = (
    "report",
    "series_id",
    "year",
    "period",
    "value",
    "population",
    "mean_population",
    "std_population",
)


@dataclass(frozen=True)
class ReportSettings:
    """Inclusive year range for the statistics, and the series and period to report in full."""

    first_year: int = 2013
    last_year: int = 2018
    series_id: str = "PRS30006032"
    period: str = "Q01"


DEFAULT_SETTINGS = ReportSettings()


class Reports(NamedTuple):
    """The three report DataFrames. Field names are also used as output table names."""

    population_stats: DataFrame
    best_year: DataFrame
    series_population: DataFrame


def compute_population_statistics(
    population: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute count, mean and sample standard deviation per group over the configured years."""
    in_range = col("year").between(settings.first_year, settings.last_year)
    population_in_range = when(in_range, col("population"))
    return population.groupBy(*by).agg(
        count(population_in_range).alias("records"),
        avg(population_in_range).alias("mean_population"),
        stddev_samp(population_in_range).alias("std_population"),
    )


def sum_by_year(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum values per series and year across all periods; a year with only null values totals 0."""
    total = round_for_comparison(coalesce(F.sum("value"), lit(0.0)))
    return (
        drop_null_rows(series, ["series_id", "year"])
        .groupBy(*by, "series_id", "year")
        .agg(total.alias("total_value"), count("*").alias("periods"))
    )


def select_best_years(
    totals: DataFrame, by: Sequence[str] = (), *extra_columns: Column
) -> DataFrame:
    """Return each series' highest ``total_value`` as ``value``, with its year (earliest on ties)."""
    keys = [*by, "series_id"]
    yearly_values = totals.select(*keys, "year", col("total_value").alias("value"))
    return last_per_key(yearly_values, keys, ["value", -col("year")], *extra_columns)


def best_years(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the year with the highest total value for each series."""
    return select_best_years(sum_by_year(series, by), by)


def with_population(
    series: DataFrame, population: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join population on ``by`` and year; multiple matches produce multiple rows."""
    join_fn = salted_null_safe_join if by else join_on_few_keys
    return join_fn(series, population, [*by, "year"])


def select_series_with_population(
    series: DataFrame,
    population: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Filter to the configured series and period, and left join each year's population."""
    is_selected = (col("series_id") == settings.series_id) & (
        col("period") == settings.period
    )
    yearly_population = population.select(*by, "year", "population")
    return with_population(series.filter(is_selected), yearly_population, by)


def build_reports(
    series: DataFrame,
    population: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> Reports:
    """Build all three reports from cleaned inputs."""
    return Reports(
        compute_population_statistics(population, settings, by),
        best_years(series, by),
        select_series_with_population(series, population, settings, by),
    )


def union_reports(reports: Reports, by: Sequence[str] = ()) -> DataFrame:
    """Union the reports, adding a ``report`` column that identifies each row's source."""
    tagged_reports = [
        df.withColumn("report", lit(name)) for name, df in reports._asdict().items()
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, tagged_reports).select(*by, *_STACKED_COLUMNS)


def summarize_reports(reports: Reports, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with population statistics and the other two reports' row counts."""
    metrics = (
        union_reports(reports, by)
        .groupBy(*by)
        .agg(
            F.max("mean_population").alias("mean_population"),
            F.max("std_population").alias("std_population"),
            count_if(col("report") == "best_year").alias("best_years_count"),
            count_if(col("report") == "series_population").alias("report_rows"),
        )
    )
    return metrics.select(
        *by, lit(STATUS_COMPLETE).alias("status"), *metrics.columns[len(by) :]
    )
