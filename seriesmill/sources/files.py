"""Path-based readers and writers for series files and population documents."""

import itertools
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

from seriesmill.cluster import list_matching_files, materialize
from seriesmill.functions.documents import RECORDS_MEMBER, parse_document
from seriesmill.operators.cleaning import OBSERVATION_KEY, SERIES_COLUMNS
from seriesmill.operators.ordering import sort_by_range_partition
from seriesmill.operators.records import (
    FIGURE_COLUMNS,
    document_error_reason,
    extract_record_fields,
)
from seriesmill.operators.series_files import parse_file_lines, unreadable_files
from seriesmill.operators.text_files import BLOCK_BYTES, TextFiles, from_ranges
from seriesmill.sources.filesystems import connect, lines_in_range
from seriesmill.sources.tasks import flat_map_rows

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Percent-encoding for line breaks, which fields cannot contain, and the escape character itself.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}

# Column headers and JSON field names as they appear in publishers' files.
PUBLISHED_HEADER = {"series_id": "series_id        ", "value": "       value"}
PUBLISHED_FIELD_NAMES = {
    "nation_id": "Nation ID",
    "nation": "Nation",
    "year": "Year",
    "population": "Population",
}


def open_text_files(
    spark: SparkSession, pattern: str, block_bytes: int = BLOCK_BYTES
) -> TextFiles:
    """Open a file, directory or glob as text files read in byte ranges, like bucket objects.

    Each file is identified by its ``path`` and ``bytes_before``, the total size of the preceding
    files. Shorter paths sort first to keep numbered part files in numeric order.
    """
    paths = sorted(
        list_matching_files(spark, pattern), key=lambda path: (len(path), path)
    )
    if not paths:
        raise FileNotFoundError(f"no file at {pattern}")
    file_system, first_path = connect(paths[0])
    prefix_length = len(paths[0]) - len(first_path)
    file_infos = file_system.get_file_info([path[prefix_length:] for path in paths])
    sizes = [info.size for info in file_infos]
    listing = {
        "path": paths,
        "bytes_before": list(itertools.accumulate(sizes[:-1], initial=0)),
        "size_bytes": sizes,
        "modified_ns": [info.mtime_ns for info in file_infos],
    }

    def read_range(row: dict) -> Iterator[tuple]:
        yield (lines_in_range(file_system, row["path"][prefix_length:], row),)

    return from_ranges(
        spark.createDataFrame(pa.table(listing)),
        lambda ranges: flat_map_rows(ranges, "content binary", read_range),
        block_bytes,
    )


def _apply_replacements(
    column: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        column = replace(column, lit(old), lit(new))
    return column


def read_series_file(
    spark: SparkSession,
    path: str,
    escaped: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read series lines as string columns, with a ``line_id`` increasing in file and line order.

    Each file is parsed with its own header, and large files are split across tasks. Raises
    ``ValueError`` if any file is unreadable. Set ``escaped`` to decode the percent-encoding
    applied by ``write_series_file``.
    """
    files = open_text_files(spark, path, block_bytes)
    if error := unreadable_files(files).first():
        raise ValueError(f"cannot read {error.path}: {error.reason}")
    replacements = [
        (code, char) for char, code in reversed(_ESCAPES.items()) if escaped
    ]
    columns = [
        _apply_replacements(col(name), replacements).alias(name)
        for name in SERIES_COLUMNS
    ]
    line_id = (col("bytes_before") + col("line_no")).alias("line_id")
    return parse_file_lines(files).select(line_id, *columns)


def write_series_file(lines: DataFrame, path: str) -> None:
    """Write raw series lines to a new directory in the publishers' TSV format.

    Lines are sorted by ``line_id``. Fields cannot contain line breaks, so line breaks and percent
    signs are percent-encoded.
    """
    columns = [
        _apply_replacements(col(name), list(_ESCAPES.items())).alias(
            PUBLISHED_HEADER.get(name, name)
        )
        for name in SERIES_COLUMNS
    ]
    # Empty strings are written quoted, so an all-null row is not mistaken for a blank line.
    filled_lines = lines.fillna("", [*OBSERVATION_KEY, "value"])
    sort_by_range_partition(filled_lines, "line_id").select(*columns).write.csv(
        path, **_TSV_OPTIONS
    )


def read_json_records(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read records from a JSON document, or a directory of its pages, as string columns.

    ``columns`` are normalized names, with dot notation for nested fields. Fails if the JSON is
    invalid, the ``data`` array is missing, or a column is missing from every record.
    """
    raw_pages = spark.read.text(path, wholetext=True)
    document = parse_document(col("value"), columns, flatten=True)
    pages = materialize(
        raw_pages.select("_metadata.file_name", document.alias("document"))
    )
    is_empty_page = array_size("document.records").eqNullSafe(0)
    error_reason = when(~is_empty_page, document_error_reason(col("document"), columns))
    page_count, error = pages.agg(count("*"), F.min(error_reason)).first()
    if error or not page_count:
        raise ValueError(f"cannot read records from {path}: {error or 'empty file'}")
    records = pages.select("file_name", explode("document.records").alias("record"))
    return records.select(
        "file_name", "record.pos", *extract_record_fields(col("record"), columns)
    )


def read_population_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``year`` and ``population`` fields of a document's records."""
    return read_json_records(spark, path, FIGURE_COLUMNS)


def write_population_document(
    records: DataFrame,
    path: str,
    members: Mapping[str, str] = PUBLISHED_FIELD_NAMES,
    records_per_page: int = 100_000,
) -> None:
    """Write records to a new directory as JSON documents, paginated by ``record_id`` range."""
    record = struct(*[col(column).alias(name) for column, name in members.items()])
    entries = records.select(
        floor(col("record_id") / records_per_page).alias("page_no"),
        struct("record_id", record.alias("record")).alias("entry"),
    )
    # Always write page 0 so that empty input still produces a document.
    first_page = records.sparkSession.range(1, numPartitions=1).toDF("page_no")
    pages = (
        entries.unionByName(first_page, allowMissingColumns=True)
        .groupBy("page_no")
        .agg(sort_array(collect_list("entry")).alias("page"))
    )
    document = struct(col("page.record").alias(RECORDS_MEMBER))
    json_pages = pages.select(to_json(document, {"ignoreNullFields": "false"}))
    json_pages.write.option("maxRecordsPerFile", 1).text(path)
