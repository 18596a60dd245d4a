"""URL helpers that preserve case and percent-encoding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
)

from seriesmill.functions.evaluation import bound

# Leading URL components, per RFC 3986 section 3. Each includes its delimiter.
_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_AUTHORITY = r"//[^/?#]*+"
_ORIGIN = rf"(?:{_SCHEME})?+(?:{_AUTHORITY})?+"
_PATH = r"[^?#]*+"


def _extract_at_start(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract(text, rf"(?s)\A{pattern}", group)


def file_name(url: Column) -> Column:
    """Return the substring after the last slash, including any query and fragment."""
    return substring_index(url, "/", -1)


def directory(url: Column) -> Column:
    """Return the URL prefix up to and including the last slash."""
    return left(url, length(url) - length(file_name(url)))


def strip_fragment(url: Column) -> Column:
    """Remove the URL fragment, which is not sent to the server."""
    return substring_index(url, "#", 1)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of a path, per RFC 3986 section 5.2.4."""
    path = regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    # A trailing dot segment refers to a directory, so the result must end in a slash.
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_replace(acc, r"(?:\A|/)[^/]*+\z", ""))
            .otherwise(concat(acc, segment))
        )

    return aggregate(segments, lit(""), apply_segment)


def _normalize_path(url: Column) -> Column:
    origin, path, suffix = (
        _extract_at_start(url, f"({_ORIGIN})({_PATH})(.*)", group)
        for group in (1, 2, 3)
    )
    normalized = concat(origin, _remove_dot_segments(path), suffix)
    return when(url.rlike(r"[:/]\.\.?(?:[/?#]|\z)"), normalized).otherwise(url)


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url``, per RFC 3986 section 5.2.

    The link's prefix determines which components it inherits from the base URL. Returns null if
    ``base_url`` has no scheme.
    """
    document_url = _extract_at_start(base_url, _PATH)
    is_origin_only = document_url.rlike(rf"\A{_SCHEME}{_AUTHORITY}\z")
    base_prefix = (
        when(link.rlike(rf"\A{_SCHEME}"), lit(""))
        .when(link.startswith("//"), _extract_at_start(base_url, _SCHEME))
        .when(link.startswith("/"), _extract_at_start(base_url, _ORIGIN))
        .when(is_origin_only, concat(document_url, lit("/")))
        .otherwise(_extract_at_start(document_url, rf"{_SCHEME}(?:.*/)?"))
    )
    resolved = (
        when(strip_fragment(link) == "", concat(strip_fragment(base_url), link))
        .when(link.startswith("?"), concat(document_url, link))
        .otherwise(bound(concat(base_prefix, link), _normalize_path))
    )
    return when(base_url.rlike(rf"\A{_SCHEME}"), resolved)
