"""Jobs that publish curated tables and export extracts of them."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from seriesmill.cluster import run_concurrently, materialize
from seriesmill.jobs.quarantine import InvalidDataPolicy, check_invalid_rows
from seriesmill.layout import LOOKUP_FILES, OBJECT_KEY
from seriesmill.operators.cleaning import (
    junk_lines,
    junk_records,
    clean_population_strict,
    strict_series,
)
from seriesmill.operators.columns import filter_and_select
from seriesmill.operators.records import (
    NO_RECORDS_REASON,
    RECORD_COLUMNS,
    parse_records,
)
from seriesmill.operators.reports import sum_by_year
from seriesmill.operators.responses import parse_responses
from seriesmill.operators.series_files import (
    extract_code_labels,
    combine_files,
    parse_file_lines,
    unreadable_files,
)
from seriesmill.operators.text_files import TextFiles, from_contents
from seriesmill.sources.tables import Table, publish_tables


def publish_series(
    lines: DataFrame,
    output: str,
    on_invalid: InvalidDataPolicy = InvalidDataPolicy.QUARANTINE,
) -> DataFrame:
    """Publish ``series`` and ``junk_lines`` under ``output`` and return ``series``."""
    invalid_rows = check_invalid_rows(junk_lines(lines), on_invalid)
    return publish_tables(output, series=strict_series(lines), junk_lines=invalid_rows)[
        "series"
    ]


def publish_population(
    records: DataFrame,
    output: str,
    on_invalid: InvalidDataPolicy = InvalidDataPolicy.QUARANTINE,
) -> DataFrame:
    """Publish ``population`` and ``junk_records`` under ``output`` and return ``population``."""
    invalid_rows = check_invalid_rows(junk_records(records), on_invalid)
    return publish_tables(
        output, population=clean_population_strict(records), junk_records=invalid_rows
    )["population"]


def publish_records(responses: DataFrame, output: str) -> DataFrame:
    """Publish ``records`` and ``unusable_responses`` under ``output`` and return ``records``."""
    has_no_records = col("document.records").isNull()
    parsed = parse_responses(responses, RECORD_COLUMNS)
    parsed = materialize(parsed.withColumn("body", when(has_no_records, col("body"))))
    invalid_responses = (
        parsed.filter(has_no_records)
        .drop("document")
        .fillna(NO_RECORDS_REASON, ["rejection"])
    )
    return publish_tables(
        output, records=parse_records(parsed), unusable_responses=invalid_responses
    )["records"]


def publish_combined_files(files: TextFiles, output: str) -> DataFrame:
    """Publish ``series``, ``unreadable_files`` and ``junk_lines``, and return ``series``."""
    lines = materialize(parse_file_lines(files))
    return publish_tables(
        output,
        series=combine_files(lines),
        unreadable_files=unreadable_files(files),
        junk_lines=junk_lines(lines),
    )["series"]


def publish_lookups(
    objects: DataFrame, output: str, files: Mapping[str, tuple[str, str]] = LOOKUP_FILES
) -> DataFrame:
    """Publish ``lookups`` and ``unreadable_files``, and return ``lookups``.

    ``files`` maps each object key to the names of its code and label columns.
    """
    lookups, unreadable = [], []
    for columns in dict.fromkeys(files.values()):
        uses_columns = col("object_key").isin(
            [key for key in files if files[key] == columns]
        )
        text_files = from_contents(
            objects.filter(uses_columns).select(*OBJECT_KEY, "content")
        )
        lookups.append(extract_code_labels(text_files, list(columns)))
        unreadable.append(unreadable_files(text_files, list(columns)))
    lookups, unreadable = (
        reduce(DataFrame.union, dfs) for dfs in (lookups, unreadable)
    )
    return publish_tables(output, lookups=lookups, unreadable_files=unreadable)[
        "lookups"
    ]


def publish_yearly_totals(series: DataFrame, path: str) -> DataFrame:
    """Write yearly totals partitioned by year to allow partition pruning."""
    # Rebalancing coalesces a small year into one file and still splits a large one across tasks.
    totals = sum_by_year(series).hint("rebalance", "year")
    return Table(series.sparkSession, path).replace(totals, partition_by=["year"])


class Export(NamedTuple):
    """An exported ``folder`` of plain data files and the ``rows`` read back from it."""

    folder: str
    rows: DataFrame


def export(
    rows: DataFrame,
    output: str,
    file_formats: Sequence[str] = ("parquet",),
    where: str | None = None,
    columns: Sequence[str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> dict[str, Export]:
    """Write an extract of ``rows`` in each format to a new directory under ``<output>/<format>``.

    The ``_CURRENT`` pointer file is then updated to reference the new directory. The previous
    export is left intact for in-flight readers.
    """
    selected = filter_and_select(rows, where, columns, renames)
    if len(file_formats) > 1:
        selected = materialize(selected)
    spark = rows.sparkSession
    tables = [Table(spark, f"{output}/{fmt}", file_format=fmt) for fmt in file_formats]
    exported = run_concurrently(
        spark, *[partial(table.replace, selected) for table in tables]
    )
    folders = [folder for table in tables for folder in table.folders()]
    return dict(zip(file_formats, map(Export, folders, exported), strict=True))
