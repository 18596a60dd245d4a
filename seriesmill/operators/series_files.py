"""Parse and validate series files with varying headers, column order, quoting and line endings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    max_by,
    nullif,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    translate,
    when,
)

from seriesmill.functions.cells import trimmed
from seriesmill.functions.delimited import split_raw_cells, split_cells, unquoted
from seriesmill.functions.evaluation import evaluate_once
from seriesmill.layout import CURRENT_SERIES_KEY, OBJECT_KEY
from seriesmill.operators.cleaning import (
    OBSERVATION_KEY,
    SERIES_COLUMNS,
    strict_series,
    parse_valid_lines,
)
from seriesmill.operators.joins import salted_join
from seriesmill.operators.text_files import TextFiles


def _with_header_names(df: DataFrame) -> DataFrame:
    """Add the header's normalized column ``names``, or an empty array if there is no header."""
    header = col("header")
    # Expected names are ASCII, so avoid ``lower``: loading its Unicode tables takes seconds per executor.
    names = transform(
        split_cells(translate(header, ascii_uppercase, ascii_lowercase)), trimmed
    )
    return df.withColumn(
        "names", evaluate_once(when(header != "", names).otherwise(array()))
    )


def _missing_columns(columns: list[str]) -> Column:
    return array_join(array_except(lit(columns), "names"), ",")


def _count_known_columns(columns: list[str]) -> Column:
    return array_size(F.filter("names", lambda name: name.isin(columns)))


def _header_error_reason(columns: list[str]) -> Column:
    missing = _missing_columns(columns)
    return (
        when(col("header").isNull(), "not UTF-8")
        .when(col("header") == "", "no header")
        .when(missing != "", concat(lit("absent columns: "), missing))
        .when(_count_known_columns(columns) > len(columns), "repeated columns")
    )


def validate_files(files: TextFiles, columns: list[str] = SERIES_COLUMNS) -> DataFrame:
    """Return one row per file with an error ``reason``, null if its ``columns`` can be read."""
    return _with_header_names(files.headers).select(
        *files.keys, _header_error_reason(columns).alias("reason")
    )


def unreadable_files(
    files: TextFiles, columns: list[str] = SERIES_COLUMNS
) -> DataFrame:
    """Return the files that fail validation, with the error ``reason``."""
    return validate_files(files, columns).filter(col("reason").isNotNull())


def parse_file_lines(
    files: TextFiles, columns: list[str] = SERIES_COLUMNS
) -> DataFrame:
    """Parse the data lines of readable files into raw string columns with a per-file ``line_no``."""
    column_indexes = struct(
        *[
            (array_position("names", name) - 1).cast("int").alias(name)
            for name in columns
        ]
    )
    cells = [get("cells", col("places")[name]).alias(name) for name in columns]
    # An inner explode makes Spark split each block twice more for its null and empty checks. With
    # an outer explode, such blocks get a null ``line_no`` and are filtered out with the header.
    lines = posexplode_outer("lines").alias("pos", "line")
    return (
        _with_header_names(files.blocks)
        .filter(_header_error_reason(columns).isNull())
        .withColumn("places", column_indexes)
        .select(*files.keys, "places", "lines_before", lines)
        .withColumn("line_no", col("lines_before") + col("pos"))
        .filter(col("line_no") > 0)
        .withColumn("cells", evaluate_once(split_raw_cells(col("line"))))
        .select(*files.keys, "line_no", *cells)
        .withColumns({name: unquoted(col(name)) for name in columns})
    )


def profile_file_structure(files: TextFiles) -> DataFrame:
    """Profile each file's header and count the lines with too few or too many cells."""
    header_width = array_size("names")
    line_width = col("line_width")
    headers = _with_header_names(files.headers).select(
        *files.keys,
        _header_error_reason(SERIES_COLUMNS).isNull().alias("readable"),
        _missing_columns(SERIES_COLUMNS).alias("absent_columns"),
        (header_width - _count_known_columns(SERIES_COLUMNS))
        .cast("bigint")
        .alias("extra_columns"),
    )
    counts = (
        _with_header_names(files.blocks)
        .withColumn("width", header_width)
        .select(
            *files.keys,
            "width",
            "lines_before",
            posexplode("lines").alias("pos", "line"),
        )
        .filter(col("lines_before") + col("pos") > 0)
        .withColumn("line_width", array_size(split_raw_cells(col("line"))))
        .groupBy(*files.keys)
        .agg(
            count("*").alias("data_lines"),
            count_if(line_width < col("width")).alias("short_lines"),
            count_if(line_width > col("width")).alias("long_lines"),
        )
    )
    return headers.join(counts, files.keys, "left").fillna(
        0, counts.columns[len(files.keys) :]
    )


def extract_code_labels(files: TextFiles, code_label_columns: list[str]) -> DataFrame:
    """Return each file's trimmed codes with their last ``label`` and line count (``lines``)."""
    code, label = (nullif(trimmed(col(name)), lit("")) for name in code_label_columns)
    return (
        parse_file_lines(files, code_label_columns)
        .groupBy(*files.keys, code.alias("code"))
        .agg(max_by(label, "line_no").alias("label"), count("*").alias("lines"))
        .filter(col("code").isNotNull())
    )


def combine_files(
    lines: DataFrame, preferred_key: str = CURRENT_SERIES_KEY
) -> DataFrame:
    """Clean and deduplicate observations across each feed's files.

    ``preferred_key`` takes precedence, followed by the other object keys in ascending order.
    """
    candidate = struct(col("object_key") != preferred_key, "object_key", "value")
    return (
        strict_series(lines, "line_no", by=OBJECT_KEY)
        .groupBy("feed_id", *OBSERVATION_KEY)
        .agg(F.min(candidate).alias("winner"), count("*").alias("files"))
        .select(
            "feed_id", *OBSERVATION_KEY, "winner.value", "winner.object_key", "files"
        )
    )


def diff_observations(versions: TextFiles) -> DataFrame:
    """Return the observations added, revised or withdrawn between each feed's old and new file.

    Files are keyed by ``feed_id`` and ``is_new``. Feeds without two readable versions are skipped.
    """
    comparable_feeds = (
        validate_files(versions)
        .groupBy("feed_id")
        .agg(count_if(col("reason").isNull()).alias("readable"))
        .filter(col("readable") == 2)
    )
    is_new = col("is_new")
    old_value = col("old_value")
    new_value = col("new_value")
    change_type = (
        when(old_value.isNull(), "added")
        .when(new_value.isNull(), "withdrawn")
        .otherwise("revised")
    )
    differences = (
        parse_valid_lines(parse_file_lines(versions))
        .groupBy("feed_id", *OBSERVATION_KEY)
        .agg(
            max_by("value", when(~is_new, col("line_no"))).alias("old_value"),
            max_by("value", when(is_new, col("line_no"))).alias("new_value"),
        )
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            "feed_id",
            *OBSERVATION_KEY,
            change_type.alias("change"),
            old_value,
            new_value,
        )
    )
    return salted_join(differences, comparable_feeds.select("feed_id"), ["feed_id"])
