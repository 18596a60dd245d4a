"""Column expressions for splitting tab-separated text into lines and cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    substr,
    transform,
    try_validate_utf8,
    when,
)

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_LINE_END = r"\r?\n"
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'


def strip_bom(content: Column) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM) from binary content."""
    has_bom = startswith(content, lit(BYTE_ORDER_MARK))
    return when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def first_line(text: Column) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return regexp_extract(text, rf"\A(?:{_LINE_END})*+([^\n]*?)(?:{_LINE_END}|\z)", 1)


def split_raw_cells(line: Column) -> Column:
    """Split a line into cells, keeping quotes. Quoted cells may contain tabs and doubled quotes."""
    cell_pattern = lit(rf"({_QUOTED_CELL}|[^\t]*+)\t")
    cells = regexp_extract_all(concat(line, lit("\t")), cell_pattern, 1)
    return when(line.contains('"'), cells).otherwise(split(line, "\t"))


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes if the cell is quoted."""
    is_quoted = cell.startswith('"') & cell.rlike(rf"\A{_QUOTED_CELL}\z")
    return when(is_quoted, regexp_replace(cell, r'\A"|"\z|"(")', "$1")).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cell values."""
    return transform(split_raw_cells(line), unquoted)
