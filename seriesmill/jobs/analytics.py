"""Build the three reports from a series file and a population document."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesmill.cluster import run_concurrently, materialize
from seriesmill.jobs.quarantine import InvalidDataPolicy, check_invalid_rows
from seriesmill.layout import CURRENT_SERIES_KEY, POPULATION_KEY
from seriesmill.operators.cleaning import (
    CleaningProfile,
    clean_population,
    junk_records,
    clean_parsed_lines,
    parse_lines,
)
from seriesmill.operators.report_log import (
    build_best_year_log,
    build_series_population_log,
    build_statistics_log,
)
from seriesmill.operators.reports import (
    DEFAULT_SETTINGS,
    Reports,
    ReportSettings,
    build_reports,
    summarize_reports,
)
from seriesmill.sources.files import read_population_document, read_series_file
from seriesmill.sources.tables import Table, publish_tables


def analyse_files(
    spark: SparkSession,
    series_path: str,
    population_path: str,
    output: str,
    profile: CleaningProfile = CleaningProfile.STRICT,
    settings: ReportSettings = DEFAULT_SETTINGS,
    on_junk: InvalidDataPolicy = InvalidDataPolicy.QUARANTINE,
    escaped: bool = False,
) -> Reports:
    """Clean both inputs and publish each report as a table under ``output``.

    The strict profile quarantines invalid rows in ``junk_lines`` and ``junk_records``, or fails,
    depending on ``on_junk``. Set ``escaped`` for a series file written by ``write_series_file``.
    """
    # Materialize so that cells are parsed once and all reports see the same snapshot of the file.
    lines_df, records_df = run_concurrently(
        spark,
        lambda: materialize(
            parse_lines(read_series_file(spark, series_path, escaped), profile)
        ),
        lambda: read_population_document(spark, population_path),
    )
    quarantine_tables = {}
    if CleaningProfile(profile) is CleaningProfile.STRICT:
        quarantine_tables["junk_lines"] = check_invalid_rows(
            lines_df.filter("junk IS NOT NULL").select("junk.*"), on_junk
        )
        quarantine_tables["junk_records"] = check_invalid_rows(
            junk_records(records_df), on_junk
        )
    series_df = clean_parsed_lines(lines_df, profile)
    population_df = clean_population(records_df, profile)
    published = publish_tables(
        output,
        **build_reports(series_df, population_df, settings)._asdict(),
        **quarantine_tables,
    )
    return Reports(*[published[name] for name in Reports._fields])


def write_log(output: str, **sections: DataFrame) -> None:
    """Overwrite each ``<output>/<section>`` with numbered UTF-8 text files, in line order."""
    spark = next(iter(sections.values())).sparkSession

    def write_section(name: str) -> None:
        lines_df = sections[name].orderBy("position").select("line").toDF("value")
        Table(spark, f"{output}/{name}", file_format="text").replace(lines_df)

    run_concurrently(spark, *[partial(write_section, name) for name in sections])


def log_reports(reports: Reports, output: str) -> None:
    """Write the statistics, the first best-year rows and the joined rows to ``<output>/log``."""
    write_log(
        f"{output}/log",
        population_stats=build_statistics_log(reports.population_stats),
        best_year=build_best_year_log(reports.best_year),
        series_population=build_series_population_log(reports.series_population),
    )


def analyse_folder(
    spark: SparkSession,
    input_dir: str,
    output: str,
    series_key: str = CURRENT_SERIES_KEY,
    population_key: str = POPULATION_KEY,
    profile: CleaningProfile = CleaningProfile.LENIENT,
    settings: ReportSettings = DEFAULT_SETTINGS,
    escaped: bool = False,
) -> DataFrame:
    """Publish one bucket's reports and log, and return the summary. Used for unattended runs."""
    input_paths = f"{input_dir}/{series_key}", f"{input_dir}/{population_key}"
    reports = analyse_files(
        spark, *input_paths, output, profile, settings, escaped=escaped
    )
    log_reports(reports, output)
    return summarize_reports(reports)
