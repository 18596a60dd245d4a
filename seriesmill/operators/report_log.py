"""Format reports as log text. Each section has one ``line`` per row and a ``position`` sort key."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    isnull,
    lit,
    struct,
    when,
)

from seriesmill.operators.ranking import top_per_group
from seriesmill.operators.reports import Reports

MAX_LOGGED_SERIES = 5
SUMMARY_METRICS = ["mean_population", "std_population", "best_years_count"]


def _format_three_decimals(name: str) -> Column:
    return col(name).cast("decimal(38, 3)").cast("string")


def _format_line(template: str, *fields: Column | str) -> Column:
    return format_string(f"   • {template}", *fields).alias("line")


def _format_statistics_line() -> Column:
    formatted_stats = map(_format_three_decimals, ("mean_population", "std_population"))
    return _format_line("Population: mean=%s, standard deviation=%s", *formatted_stats)


def _format_best_year_line() -> Column:
    return _format_line(
        "%s: %s → %s", "series_id", "year", _format_three_decimals("value")
    )


def _format_joined_line() -> Column:
    return _format_line(
        "Year %s: value=%s, population=%s",
        "year",
        _format_three_decimals("value"),
        "population",
    )


def _joined_sort_key() -> Column:
    """Build a sort key on year, population and value, each with nulls last."""
    sort_columns = ("year", "population", "value")
    return struct(
        *[
            struct(isnull(name).alias("lacks"), name).alias(name)
            for name in sort_columns
        ]
    )


def build_statistics_log(statistics: DataFrame) -> DataFrame:
    """Format the population statistics as a log line."""
    return statistics.select(lit(0).alias("position"), _format_statistics_line())


def build_best_year_log(
    best_years: DataFrame, max_series: int = MAX_LOGGED_SERIES
) -> DataFrame:
    """Format a best-year log line for the first ``max_series`` series, ordered by ID."""
    logged_series = best_years.orderBy("series_id").limit(max_series)
    return logged_series.select(
        col("series_id").alias("position"), _format_best_year_line()
    )


def build_series_population_log(series_population: DataFrame) -> DataFrame:
    """Format each row of the series-population report as a log line."""
    return series_population.select(
        _joined_sort_key().alias("position"), _format_joined_line()
    )


def build_feed_logs(
    reports: Reports, summary: DataFrame, max_series: int = MAX_LOGGED_SERIES
) -> DataFrame:
    """Build each feed's log by ``section``. Its single ``summary`` row also holds the run metrics."""
    logged_series = top_per_group(
        reports.best_year, ["feed_id"], ["series_id"], max_series
    )
    sections = {
        "summary": summary.withColumnRenamed("status", "line"),
        "best_year": logged_series.select("*", _format_best_year_line()),
        "series_population": reports.series_population.select(
            "*", _format_joined_line()
        ),
    }
    tagged_sections = [
        df.withColumns({"section": lit(name), "section_no": lit(section_no)})
        for section_no, (name, df) in enumerate(sections.items())
    ]
    sort_key = struct("section_no", "series_id", _joined_sort_key().alias("row"))
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_sections
    ).select(
        "feed_id",
        "section",
        sort_key.alias("position"),
        "line",
        *SUMMARY_METRICS,
        "reason",
    )


def format_logs_as_text(logs: DataFrame) -> DataFrame:
    """Render ``build_feed_logs`` output as a sorted ``value`` text column with a heading per feed."""
    heading = format_string("Feed %d: %s", "feed_id", concat_ws(", ", "line", "reason"))
    count_line = _format_line("Series with a best year: %s", "best_years_count")
    metric_lines = when(
        col("reason").isNull(), array(_format_statistics_line(), count_line)
    )
    summary_text = when(
        col("section") == "summary", concat_ws("\n", heading, metric_lines)
    )
    return logs.orderBy("feed_id", "position").select(
        coalesce(summary_text, "line").alias("value")
    )
