"""Parse records from JSON documents whose schema is not known in advance.

Spark's JSON functions require a fixed schema or sort members by name, and accept trailing garbage.
Documents are therefore parsed with Python's ``json`` in Arrow batches; the rest runs in Spark.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from types import NoneType

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, regexp_replace, try_element_at

from seriesmill.functions.cells import column_name

RECORDS_MEMBER = "data"

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_MEMBER_FIELDS = ("name", "column", "type", "text")
_SPARK_MEMBER = ", ".join(f"{field}: string" for field in _MEMBER_FIELDS)
_SPARK_RECORD = f"pos: int, members: array<struct<{_SPARK_MEMBER}>>"
_SPARK_DOCUMENT = f"struct<valid: boolean, records: array<struct<{_SPARK_RECORD}>>>"
_ARROW_MEMBER = pa.struct([(field, pa.string()) for field in _MEMBER_FIELDS])
_ARROW_RECORD = pa.struct([("pos", pa.int32()), ("members", pa.list_(_ARROW_MEMBER))])
_ARROW_DOCUMENT = pa.struct(
    [("valid", pa.bool_()), ("records", pa.list_(_ARROW_RECORD))]
)


class _NumberText(str):
    """A JSON number kept as its source text, so that Spark parses it like any other cell."""


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _build_decoder() -> json.JSONDecoder:
    """Build a strict decoder that returns objects as ordered pairs, keeping duplicate keys."""
    return json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=_NumberText,
        parse_float=_NumberText,
        parse_constant=_reject_constant,
    )


def _decode_without_recursion(text: str, decoder: json.JSONDecoder):
    """Decode arrays and objects with an explicit stack, using ``decoder`` only for scalars."""
    stack, pos = [], 0

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        if matched := text.startswith(token, pos):
            pos = _WHITESPACE.match(text, pos + 1).end()
        return matched

    while True:
        if stack and stack[-1][0] == "}":
            name, pos = decoder.raw_decode(text, pos)
            if type(name) is not str or not consume(":"):
                raise ValueError("expected a member name")
            stack[-1][1].append(name)
        if end_token := "]" if consume("[") else "}" if consume("{") else None:
            if not consume(end_token):
                stack.append((end_token, []))
                continue
            value = [] if end_token == "]" else ()
        else:
            value, pos = decoder.raw_decode(text, pos)
        while stack and consume(stack[-1][0]):
            end_token, items = stack.pop()
            items.append(value)
            value = (
                items
                if end_token == "]"
                else tuple(zip(items[::2], items[1::2], strict=True))
            )
        if not stack and _WHITESPACE.fullmatch(text, pos):
            return value
        if not stack or not consume(","):
            raise ValueError("unexpected text after a value")
        stack[-1][1].append(value)


def _decode(text: str | None, decoder: json.JSONDecoder):
    """Decode a JSON string of arbitrary nesting depth."""
    try:
        return decoder.decode(text or "")
    except RecursionError:
        return _decode_without_recursion(text, decoder)


def _replace_unpaired_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


_JSON_TYPES = {
    _NumberText: "number",
    str: "string",
    bool: "boolean",
    NoneType: "null",
    list: "array",
    tuple: "object",
}


def _scalar_text(value) -> str | None:
    if isinstance(value, str):
        return _replace_unpaired_surrogates(value)
    return json.dumps(value) if isinstance(value, bool) else None


def _deduplicate_members(pairs: tuple) -> Iterable[tuple[str, object]]:
    """Return an object's members in order, keeping the last occurrence of each name."""
    if len(dict(pairs)) == len(pairs):
        return pairs
    last_index_by_name = {name: index for index, (name, _) in enumerate(pairs)}
    return [pairs[index] for index in sorted(last_index_by_name.values())]


def _flatten_members(pairs: tuple) -> Iterator[tuple[str, object]]:
    path = []
    stack = [iter(_deduplicate_members(pairs))]
    while stack:
        for name, value in stack[-1]:
            if isinstance(value, tuple):
                path.append(name)
                stack.append(iter(_deduplicate_members(value)))
                break
            yield ".".join([*path, name]), value
        else:
            stack.pop()
            del path[-1:]


def _map_distinct_texts(
    bodies: pa.Array, func: Callable, result_type: pa.DataType
) -> pa.Array:
    # API responses are mostly duplicates, so parse each distinct body only once.
    decoder = _build_decoder()
    encoded = bodies.dictionary_encode(null_encoding="encode")
    results = [func(text, decoder) for text in encoded.dictionary.to_pylist()]
    return pa.array(results, result_type).take(encoded.indices)


def is_valid_json(body: Column) -> Column:
    """Check whether the entire body is a single JSON value, without validating its records."""

    def is_valid(text: str | None, decoder: json.JSONDecoder) -> bool:
        try:
            _decode(text, decoder)
        except ValueError:
            return False
        return True

    @arrow_udf("boolean")
    def check(bodies: pa.Array) -> pa.Array:
        return _map_distinct_texts(bodies, is_valid, pa.bool_())

    return check(body)


def parse_document(
    body: Column, columns: Collection[str] | None = None, flatten: bool = False
) -> Column:
    """Parse a JSON string into ``struct<valid, records>``.

    ``valid`` is true if the entire body is a single JSON value. ``records`` contains the objects in
    the top-level ``data`` array, or null if there is no such array. Each record has its array index
    ``pos`` and its ``members``: the original ``name``, ``column`` (the normalised name), the JSON
    ``type`` and, for scalars, ``text``.

    ``columns`` selects members by normalised name. ``flatten`` replaces nested objects with their
    leaf values, using dot-separated names.
    """

    def extract_members(record: tuple) -> list[tuple]:
        return [
            (
                _replace_unpaired_surrogates(name),
                _replace_unpaired_surrogates(column),
                _JSON_TYPES[type(value)],
                _scalar_text(value),
            )
            for name, value in (
                _flatten_members(record) if flatten else _deduplicate_members(record)
            )
            for column in [column_name(name)]
            if columns is None or column in columns
        ]

    def parse_body(
        text: str | None, decoder: json.JSONDecoder
    ) -> tuple[bool, list | None]:
        try:
            document = _decode(text, decoder)
        except ValueError:
            return False, None
        data = (
            dict(document).get(RECORDS_MEMBER) if isinstance(document, tuple) else None
        )
        if not isinstance(data, list):
            return True, None
        objects = (
            (pos, item) for pos, item in enumerate(data) if isinstance(item, tuple)
        )
        return True, [(pos, extract_members(item)) for pos, item in objects]

    @arrow_udf(_SPARK_DOCUMENT)
    def parse(bodies: pa.Array) -> pa.Array:
        return _map_distinct_texts(bodies, parse_body, _ARROW_DOCUMENT)

    return parse(body)


def member(record: Column, column: str) -> Column:
    """Return a parsed record's last member with the given normalised name, or null if absent."""
    matches = F.filter(
        record["members"], lambda candidate: candidate["column"] == column
    )
    return try_element_at(matches, lit(-1))


def compact_json(body: Column) -> Column:
    """Minify valid JSON, preserving the exact text of strings and numbers."""
    return regexp_replace(body, r'("(?:[^"\\]++|\\.)*+")|[ \t\r\n]++', "$1")
