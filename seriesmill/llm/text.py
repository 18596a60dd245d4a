"""Word splitting and UTF-8 helpers shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8, as found in crawl data, with U+FFFD so that Python can decode it."""
    return make_valid_utf8(text)


def words(text: Column | str) -> Column:
    """Split text into words, in order. Null text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def byte_count(text: Column | str) -> Column:
    return octet_length(null_to_empty(text)).cast("long")
