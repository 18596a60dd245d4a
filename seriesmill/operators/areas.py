"""Yearly population by area, and metrics relating each series to its area's population."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from seriesmill.operators.cleaning import clean_population_strict
from seriesmill.operators.joins import hot_key_salts, salted_join
from seriesmill.operators.reports import sum_by_year


def get_yearly_population(records: DataFrame) -> DataFrame:
    """Return the population from the last valid raw record for each area and year."""
    valid_records = clean_population_strict(
        records.select("area_id", "year", "population", "record_id")
    )
    latest_population = max_by("population", "record_id").alias("population")
    return valid_records.groupBy("area_id", "year").agg(latest_population)


def interpolate_missing_years(population: DataFrame) -> DataFrame:
    """Linearly interpolate gaps between known years and add the year-over-year growth factor."""
    window = Window.partitionBy("area_id").orderBy("year")
    population_col = col("population")
    step = col("step")
    spans = population.withColumns(
        {
            "span": coalesce(lead("year").over(window) - col("year"), lit(1)),
            "rise": coalesce(
                lead(population_col).over(window) - population_col, lit(0)
            ).cast("double"),
        }
    )
    filled = spans.withColumn(
        "step", explode(sequence(lit(0), col("span") - 1))
    ).select(
        "area_id",
        (col("year") + step).alias("year"),
        (population_col + col("rise") * step / col("span")).alias("population"),
        (step > 0).alias("interpolated"),
    )
    return filled.withColumn(
        "growth_factor", try_divide(population_col, lag(population_col).over(window))
    )


def forecast_population(
    population: DataFrame, years_ahead: int = 3, min_years: int = 3
) -> DataFrame:
    """Extrapolate each area's least-squares linear trend beyond its last known year."""
    fitted = population.groupBy("area_id").agg(
        count("*").alias("years_used"),
        F.max("year").alias("last_year"),
        avg("year").alias("mean_year"),
        avg("population").alias("mean_population"),
        try_divide(covar_pop("population", "year"), var_pop("year")).alias("slope"),
    )
    years = sequence(col("last_year") + 1, col("last_year") + years_ahead)
    forecast = col("mean_population") + col("slope") * (col("year") - col("mean_year"))
    return (
        fitted.filter(col("years_used") >= min_years)
        .withColumn("year", explode(years))
        .select("area_id", "year", forecast.alias("forecast"), "slope", "years_used")
    )


def _collect_population_by_series(
    catalog: DataFrame, population: DataFrame
) -> DataFrame:
    """Join each catalog series to its area's population ``figures``, at most one per calendar year.

    Collecting them into an array joins a hot area key once per series, not once per observation.
    """
    population_history = collect_list(struct("year", "population")).alias("figures")
    series_areas = catalog.select("series_id", "area_id")
    by_area = population.groupBy("area_id")
    salts = hot_key_salts(series_areas, "area_id")
    # Sort-merge join: Spark badly underestimates the array sizes, and lookups need the parallelism.
    return salted_join(
        series_areas, by_area.agg(population_history), ["area_id"], "left", salts
    ).hint("merge")


def compute_per_capita(
    series: DataFrame, catalog: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute yearly totals per million people, using the area's population as of that year."""
    latest = array_max(F.filter("figures", lambda entry: entry["year"] <= col("year")))
    latest_population = col("latest.population")
    return (
        sum_by_year(series)
        .join(_collect_population_by_series(catalog, population), "series_id", "left")
        .withColumn("latest", latest)
        .select(
            "series_id",
            "year",
            "total_value",
            "area_id",
            col("latest.year").alias("population_year"),
            latest_population,
            when(
                latest_population > 0,
                col("total_value") * 1_000_000 / latest_population,
            ).alias("per_million"),
        )
    )


def correlate_with_population(
    series: DataFrame, catalog: DataFrame, population: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope of values on same-year population."""
    same_year = F.filter("figures", lambda entry: entry["year"] == col("year"))
    pairs = series.join(
        _collect_population_by_series(catalog, population), "series_id"
    ).withColumn("population", explode(same_year["population"]))
    # Detect constants with min/max, since floating-point error can leave the variance above zero.
    value_varies = F.min("value") < F.max("value")
    population_varies = F.min("population") < F.max("population")
    covariance = when(value_varies, covar_pop("value", "population")).otherwise(0.0)
    correlation = try_divide(covariance, stddev_pop("value") * stddev_pop("population"))
    slope = try_divide(covariance, var_pop("population"))
    return (
        pairs.groupBy("series_id")
        .agg(
            count("*").alias("pairs"),
            when(value_varies & population_varies, correlation).alias("correlation"),
            when(population_varies, slope).alias("slope"),
        )
        .filter(col("pairs") >= min_pairs)
    )
