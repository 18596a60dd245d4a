"""Population statistics, best-year and series-population reports, standalone or end to end."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seriesmill.cluster import run_concurrently, materialize, new_scratch_dir
from seriesmill.jobs.analytics import analyse_files, analyse_folder, write_log
from seriesmill.layout import CURRENT_SERIES_KEY, POPULATION_KEY
from seriesmill.operators.cleaning import (
    clean_population_lenient,
    lenient_series,
    clean_population_strict,
)
from seriesmill.operators.ordering import with_row_number
from seriesmill.operators.report_log import (
    build_best_year_log,
    build_series_population_log,
)
from seriesmill.operators.reports import (
    DEFAULT_SETTINGS,
    ReportSettings,
    best_years,
    select_series_with_population,
    compute_population_statistics,
    union_reports,
    with_population,
)
from seriesmill.plans.inputs import load_series
from seriesmill.plans.shared_sql import (
    LENIENT_LINES_SQL,
    STRICT_SERIES_SQL,
    YEARLY_SUMS_SQL,
    typed_population_sql,
)
from seriesmill.sources.datasets import load
from seriesmill.sources.files import write_population_document, write_series_file

_NATION_SQL = typed_population_sql("national_population")
_NATION_STATISTICS_SQL = f"""
SELECT avg(population) AS mean_population, stddev_samp(population) AS std_population
FROM {_NATION_SQL} WHERE year BETWEEN 2013 AND 2018
"""


def population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each area's population for 2013-2018."""
    records = clean_population_lenient(load(spark, data_dir, "area_population"))
    return compute_population_statistics(records, by=["area_id"])


POPULATION_STATS_SQL = f"""
SELECT area_id, count(figure) AS records, avg(figure) AS mean_population,
       stddev_samp(figure) AS std_population
FROM (SELECT area_id, CASE WHEN year BETWEEN 2013 AND 2018 THEN population END AS figure
      FROM {typed_population_sql("area_population")})
GROUP BY ALL
"""


def best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the highest total value for each strictly cleaned series."""
    return best_years(load_series(spark, data_dir))


BEST_YEAR_SQL = f"""
SELECT series_id, year, total_value AS value FROM {YEARLY_SUMS_SQL}
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total_value DESC, year) = 1
"""


def best_year_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best year for each series, without deduplicating lines or trimming IDs."""
    return best_years(lenient_series(load(spark, data_dir, "observations")))


BEST_YEAR_LENIENT_SQL = f"""
SELECT * FROM (
    SELECT series_id, year, round(coalesce(fsum(value), 0), 6) + 0.0 AS value
    FROM {LENIENT_LINES_SQL} WHERE series_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY value DESC, year) = 1
"""


def series_with_population(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left join the observations for one series and period to the national population by year."""
    population = clean_population_strict(load(spark, data_dir, "national_population"))
    series = load_series(
        spark, data_dir, series_id=settings.series_id, period=settings.period
    )
    return select_series_with_population(series, population, settings)


SERIES_WITH_POPULATION_SQL = f"""
SELECT series_id, year, period, value, population
FROM {STRICT_SERIES_SQL}
LEFT JOIN (SELECT * FROM {_NATION_SQL} WHERE population IS NOT NULL) USING (year)
WHERE series_id = 'PRS30006032' AND period = 'Q01'
"""


def all_series_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all leniently parsed series lines to the national population records by year."""
    lines = lenient_series(load(spark, data_dir, "observations")).drop("released_at")
    population = clean_population_lenient(load(spark, data_dir, "national_population"))
    joined = with_population(
        lines, population.select("record_id", "year", "population")
    )
    return joined.select("line_id", "record_id", *lines.columns[1:], "population")


ALL_SERIES_WITH_POPULATION_SQL = f"""
SELECT line_id, record_id, series_id, line.year, period, value, population
FROM {LENIENT_LINES_SQL} AS line
LEFT JOIN {_NATION_SQL} AS record ON line.year IS NOT DISTINCT FROM record.year
"""


def report_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text log of the first five best-year rows and the series-population report."""
    output_dir = new_scratch_dir(spark, "log")

    def write_section(name: str, lines: DataFrame) -> DataFrame:
        lines = materialize(lines)
        write_log(output_dir, **{name: lines})
        numbered_lines = with_row_number(lines, ["position"], "line_no")
        return numbered_lines.select(lit(name).alias("section"), "line_no", "line")

    best_year_df = best_year(spark, data_dir)
    joined_df = series_with_population(spark, data_dir)
    best_year_log, series_population_log = run_concurrently(
        spark,
        partial(write_section, "best_year", build_best_year_log(best_year_df)),
        partial(
            write_section, "series_population", build_series_population_log(joined_df)
        ),
    )
    return best_year_log.union(series_population_log)


REPORT_LOG_LINES_SQL = f"""
SELECT 'best_year' AS section, row_number() OVER (ORDER BY series_id) AS line_no,
       '   • ' || series_id || ': ' || year || ' → ' || value::VARCHAR::DECIMAL(38, 3) AS line
FROM ({BEST_YEAR_SQL}) QUALIFY line_no <= 5
UNION ALL
SELECT 'series_population', row_number() OVER (ORDER BY year, population NULLS LAST),
       '   • Year ' || year || ': value=' || value::VARCHAR::DECIMAL(38, 3)
       || ', population=' || coalesce(population::VARCHAR, 'null')
FROM ({SERIES_WITH_POPULATION_SQL})
"""


def _publish_inputs(spark: SparkSession, data_dir: str) -> str:
    """Write the series file and national population document to a new bucket directory."""
    input_dir = new_scratch_dir(spark, "inputs")
    lines = load(spark, data_dir, "observations")
    records = load(spark, data_dir, "national_population")
    run_concurrently(
        spark,
        partial(write_series_file, lines, f"{input_dir}/{CURRENT_SERIES_KEY}"),
        partial(write_population_document, records, f"{input_dir}/{POPULATION_KEY}"),
    )
    return input_dir


def analytics_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three reports on a strictly cleaned series file and population document."""
    input_dir = _publish_inputs(spark, data_dir)
    input_paths = f"{input_dir}/{CURRENT_SERIES_KEY}", f"{input_dir}/{POPULATION_KEY}"
    output_dir = new_scratch_dir(spark, "reports")
    return union_reports(analyse_files(spark, *input_paths, output_dir, escaped=True))


ANALYTICS_STRICT_SQL = f"""
SELECT report, series_id, year, period, value, population, mean_population, std_population FROM (
    SELECT 'population_stats' AS report, * FROM ({_NATION_STATISTICS_SQL})
    UNION ALL BY NAME SELECT 'best_year' AS report, * FROM ({BEST_YEAR_SQL})
    UNION ALL BY NAME SELECT 'series_population' AS report, * FROM ({SERIES_WITH_POPULATION_SQL}))
"""


def analytics_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log all three reports on leniently parsed files, and return the run summary."""
    input_dir = _publish_inputs(spark, data_dir)
    output_dir = new_scratch_dir(spark, "reports")
    return analyse_folder(spark, input_dir, output_dir, escaped=True)


ANALYTICS_LENIENT_SQL = f"""
SELECT 'analytics complete' AS status, *,
       (SELECT count(*) FROM ({BEST_YEAR_LENIENT_SQL})) AS best_years_count,
       (SELECT count(*) FROM ({ALL_SERIES_WITH_POPULATION_SQL})
        WHERE series_id = 'PRS30006032' AND period = 'Q01') AS report_rows
FROM ({_NATION_STATISTICS_SQL})
"""
