"""Split text files, each with its own header, into blocks of lines.

Blocks are the unit of parallelism, so large files are parsed by many tasks to avoid data skew.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    explode,
    first,
    greatest,
    inline,
    lit,
    nullif,
    sequence,
    struct,
    transform,
    when,
)

from seriesmill.cluster import (
    repartition_across_cores,
    materialize,
    repartition_if_few_files,
)
from seriesmill.functions.delimited import (
    first_line,
    split_lines,
    decode_utf8,
    strip_bom,
)
from seriesmill.functions.evaluation import evaluate_once

BLOCK_LINES = 20_000
BLOCK_BYTES = 1 << 20

# Columns that identify a specific version of a stored file.
_VERSION_COLUMNS = ["size_bytes", "modified_ns"]


@dataclass(frozen=True)
class TextFiles:
    """A collection of text files identified by the ``keys`` columns.

    ``headers`` has one row per file. Its ``header`` is the first non-empty line, an empty string
    if there is none, or null if the file is not UTF-8. ``blocks`` adds chunks of the file's
    non-empty ``lines``, including the header, with each chunk's line offset in ``lines_before``.
    """

    keys: list[str]
    headers: DataFrame
    blocks: DataFrame


def _split_into_blocks(files: DataFrame, block_lines: int) -> TextFiles:
    keys = [name for name in files.columns if name != "content"]
    text = decode_utf8(strip_bom(col("content")))
    decoded = files.select(*keys, evaluate_once(text).alias("text")).select(
        *keys,
        first_line(col("text")).alias("header"),
        split_lines(col("text")).alias("lines"),
    )
    last_line_index = greatest(array_size("lines") - 1, lit(0))
    blocks = transform(
        sequence(lit(0), last_line_index, lit(block_lines)),
        lambda start: struct(
            start.cast("bigint").alias("lines_before"),
            F.slice("lines", start + 1, block_lines).alias("lines"),
        ),
    )
    return TextFiles(
        keys, decoded.drop("lines"), decoded.select(*keys, "header", inline(blocks))
    )


def from_contents(files: DataFrame, block_lines: int = BLOCK_LINES) -> TextFiles:
    """Build ``TextFiles`` from a binary ``content`` column, using all other columns as keys."""
    text_files = _split_into_blocks(files, block_lines)
    return replace(
        text_files,
        blocks=repartition_across_cores(
            text_files.blocks, *text_files.keys, "lines_before"
        ),
    )


def materialize_blocks(
    files: DataFrame, selected_keys: DataFrame, block_lines: int = BLOCK_LINES
) -> TextFiles:
    """Like ``from_contents``, but filter to ``selected_keys`` and read the files once, eagerly."""
    text_files = _split_into_blocks(
        files.join(selected_keys, selected_keys.columns, "left_semi"), block_lines
    )
    blocks = materialize(text_files.blocks)
    headers = blocks.filter(col("lines_before") == 0).select(*text_files.keys, "header")
    return TextFiles(
        text_files.keys,
        headers,
        repartition_if_few_files(blocks, *text_files.keys, "lines_before"),
    )


def from_ranges(
    files: DataFrame,
    read_ranges: Callable[[DataFrame], DataFrame],
    block_bytes: int = BLOCK_BYTES,
) -> TextFiles:
    """Read stored files of any size by byte range, given their ``size_bytes`` and ``modified_ns``.

    ``read_ranges`` adds a ``content`` column with the lines that begin from ``start`` up to
    ``end``, and must fail if the file has changed since it was listed. The first pass validates
    the encoding and counts the lines in each range. This gives each range its line offset, so the
    second pass does not need to shuffle the text.
    """
    keys = [name for name in files.columns if name not in _VERSION_COLUMNS]
    last_byte_offset = greatest(col("size_bytes") - 1, lit(0))
    start_offsets = sequence(lit(0), last_byte_offset, lit(block_bytes))
    ranges = files.select(
        *keys, *_VERSION_COLUMNS, explode(start_offsets).alias("start")
    )

    def with_text(byte_ranges: DataFrame) -> DataFrame:
        byte_ranges = byte_ranges.withColumn("end", col("start") + block_bytes)
        content = col("content")
        content = when(col("start") == 0, strip_bom(content)).otherwise(content)
        range_contents = read_ranges(repartition_across_cores(byte_ranges))
        return range_contents.withColumn("text", decode_utf8(content))

    range_summaries = with_text(ranges).select(
        *keys,
        *_VERSION_COLUMNS,
        "start",
        first_line(col("text")).alias("first_line"),
        array_size(split_lines(col("text"))).alias("line_count"),
    )
    running_window = Window.partitionBy(*keys).orderBy("start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_utf8 = bool_and(col("first_line").isNotNull()).over(file_window)
    header = first(nullif("first_line", lit("")), ignorenulls=True).over(file_window)
    indexed_ranges = materialize(
        range_summaries.select(
            *keys,
            *_VERSION_COLUMNS,
            "start",
            when(is_utf8, coalesce(header, lit(""))).alias("header"),
            (F.sum("line_count").over(running_window) - col("line_count")).alias(
                "lines_before"
            ),
        )
    )
    blocks = with_text(indexed_ranges.filter(col("header") != "")).select(
        *keys, "header", "lines_before", split_lines(col("text")).alias("lines")
    )
    return TextFiles(
        keys, indexed_ranges.filter(col("start") == 0).select(*keys, "header"), blocks
    )
