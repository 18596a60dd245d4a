"""Whitespace trimming, missing-value detection and numeric parsing for raw text cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    octet_length,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    when,
)

# Unicode separators, plus the control characters that count as whitespace.
_SPACE = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Tokens that represent a missing value. They must match exactly, with no surrounding whitespace.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Maximum digits before the decimal point for numbers and years, respectively.
NUMBER_DIGITS, YEAR_DIGITS = 15, 4


def trimmed(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    The regex is several times slower than ``F.trim``, so it runs only on cells that do not start
    and end with visible ASCII characters after spaces are trimmed.
    """
    stripped = trim(cell)
    last_byte = substring(stripped.cast("binary"), -1, 1)
    is_trimmed = stripped.between("!", "~") & last_byte.between(b"!", b"~")
    padding_pattern = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
    return when(is_trimmed, stripped).otherwise(
        regexp_replace(cell, padding_pattern, "")
    )


def is_missing(cell: Column) -> Column:
    """Check whether a cell is null, empty or a missing-value token."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def null_if_missing(cell: Column) -> Column:
    """Replace missing values with null, leaving other values and their whitespace unchanged."""
    return when(~is_missing(cell), cell)


def _parse_number(cell: Column, max_digits: int) -> Column:
    """Parse a double, rejecting formats a plain cast would accept, such as ``1d`` and ``0x1p3``."""
    pattern = rf"\A{_SPACE}*+({_NUMBER}){_SPACE}*+\z"
    number = regexp_extract(cell, pattern, 1).try_cast("double")
    return when(cell.rlike(pattern) & (F.abs(number) < 10**max_digits), number)


def to_number(cell: Column) -> Column:
    """Parse a decimal number with optional padding, sign and exponent; return null if invalid."""
    # Fast path: nearly all cells are short right-aligned decimals that need no trim or range check.
    is_simple = cell.rlike(rf"\A *+-?[0-9]{{1,{NUMBER_DIGITS - 1}}}+(?:\.[0-9]*+)?+\z")
    number = when(is_simple, cell.try_cast("double")).otherwise(
        _parse_number(cell, NUMBER_DIGITS)
    )
    # Adding zero normalises -0.0 to 0.0.
    return number + 0.0


def to_integer(cell: Column) -> Column:
    """Parse a number and truncate it towards zero."""
    return to_number(cell).cast("bigint")


def to_year(cell: Column) -> Column:
    """Parse a year of at most four digits, which bounds every per-series and per-area calendar."""
    year = cell.try_cast("bigint")
    is_simple = (octet_length(cell) == YEAR_DIGITS) & (cell <= "9999") & (year >= 1000)
    return when(is_simple, year).otherwise(
        _parse_number(cell, YEAR_DIGITS).cast("bigint")
    )


def round_for_comparison(value: Column) -> Column:
    """Round to six decimal places so that floating-point summation order cannot affect ties."""
    return F.round(value, 6)


def column_name(name: str) -> str:
    """Normalise a header or field name: trim, lowercase and replace spaces with underscores."""
    return name.strip().lower().replace(" ", "_")
