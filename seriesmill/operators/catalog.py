"""Filter, enrich and aggregate clean series using the publisher's catalog and code lists."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, percentile_approx, when

from seriesmill.functions.cells import round_for_comparison
from seriesmill.operators.hierarchy import find_ancestors
from seriesmill.operators.joins import salted_join
from seriesmill.operators.quarters import filter_quarterly
from seriesmill.operators.ranking import top_per_group
from seriesmill.operators.reports import sum_by_year

CODE_TYPES = ("sector", "measure", "duration")
CODE_COLUMNS = [f"{code_type}_code" for code_type in CODE_TYPES]

# Catalog codes for index levels (as opposed to percent changes) and series not seasonally adjusted.
INDEX_LEVEL, UNADJUSTED = "IX", "U"

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _filter_by_catalog(
    series: DataFrame, catalog: DataFrame, condition: Column
) -> DataFrame:
    return series.join(catalog.filter(condition), "series_id", "left_semi")


def filter_index_series(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep series that the catalog lists as index levels."""
    return _filter_by_catalog(series, catalog, col("duration_code") == INDEX_LEVEL)


def filter_unadjusted_series(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep series that the catalog lists as not seasonally adjusted."""
    return _filter_by_catalog(series, catalog, col("seasonal") == UNADJUSTED)


def with_labels(df: DataFrame, catalog: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add each series' title and code labels, with nulls for unmatched series or codes."""
    labelled = df.join(
        catalog.select("series_id", "title", *CODE_COLUMNS), "series_id", "left"
    )
    for code_type in CODE_TYPES:
        labels = code_lists.filter(col("code_type") == code_type).select(
            "code", "label"
        )
        join_key = f"{code_type}_code"
        labels = labels.toDF(join_key, f"{code_type}_label")
        labelled = salted_join(labelled, labels, [join_key], "left", is_short=True)
    return labelled.select(
        *df.columns, "title", *[f"{name}_label" for name in CODE_TYPES]
    )


def reconcile_year_ranges(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each series' actual year range with the range declared in the catalog."""
    actual_ranges = series.groupBy("series_id").agg(
        count("*").alias("clean_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    expected_ranges = catalog.select(
        "series_id", "begin_year", "end_year", lit(True).alias("listed")
    )
    finding = (
        when(col("listed").isNull(), "unlisted")
        .when(col("clean_rows") == 0, "no data")
        .when(expr("begin_year = first_year AND end_year = last_year"), "ok")
        .otherwise("span differs")
    )
    joined = actual_ranges.join(expected_ranges, "series_id", "full").fillna(
        0, ["clean_rows"]
    )
    return joined.withColumn("finding", finding).drop("listed")


def rank_top_series(series: DataFrame, catalog: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` series by total value for each sector, measure, duration and year."""
    group_keys = [*CODE_COLUMNS, "year"]
    totals = sum_by_year(series).join(catalog.dropna(subset=CODE_COLUMNS), "series_id")
    ranked = top_per_group(
        totals, group_keys, [desc("total_value"), "series_id"], top_n
    )
    return ranked.select(*group_keys, "place", "series_id", "total_value")


def roll_up_sectors(
    series: DataFrame, catalog: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Aggregate quarterly values per sector, duration and year, including descendant sectors.

    Rows are pre-aggregated by sector, so only subtotals are joined to the hierarchy. Each series
    belongs to one sector, so series counts are also additive.
    """
    series_codes = catalog.selectExpr(
        "series_id", "sector_code AS node", "duration_code"
    ).dropna()
    subtotals = (
        filter_quarterly(series)
        .groupBy("series_id", "year")
        # Cast to decimal so the large downstream sums do not depend on summation order.
        .agg(
            count("*").alias("rows"),
            F.sum("value").cast("decimal(28, 10)").alias("total"),
        )
        .join(series_codes, "series_id")
        .groupBy("node", "duration_code", "year")
        .agg(
            count("*").alias("series"),
            *[F.sum(name).alias(name) for name in ("rows", "total")],
        )
    )
    sectors = code_lists.filter(col("code_type") == "sector")
    return (
        subtotals.join(
            find_ancestors(sectors.selectExpr("code AS node", "parent_code AS parent")),
            "node",
        )
        .groupBy(col("ancestor").alias("sector_code"), "duration_code", "year")
        .agg(
            F.sum("series").alias("series_count"),
            F.sum("rows").alias("value_count"),
            round_for_comparison(F.sum("total")).cast("double").alias("total_value"),
        )
        .withColumn("mean_value", col("total_value") / col("value_count"))
    )


def estimate_value_quantiles(
    series: DataFrame,
    catalog: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate quarterly value quantiles per duration and year, with rank error 1/``accuracy``."""
    estimates = percentile_approx("value", list(quantiles.values()), accuracy)
    return (
        filter_quarterly(series)
        .join(catalog.select("series_id", "duration_code").dropna(), "series_id")
        .groupBy("duration_code", "year")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )
