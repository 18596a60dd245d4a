"""Column expressions for extracting links from HTML pages."""

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    try_element_at,
    when,
)

_SPACE = r" \t\n\f\r"
_NAME_END = rf"(?=[{_SPACE}/>])"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?:"[^"]*+"|'[^']*+'|[^{_SPACE}>]*+)"""
_ATTRIBUTE = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+"
_ATTRIBUTES = rf"(?:[{_SPACE}/]++|{_ATTRIBUTE})*+"

# Match all markup so that anchor-like text inside comments, scripts or other tags is skipped.
# Group 2 captures the attributes of real anchors only.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style){_NAME_END}{_ATTRIBUTES}>.*?(?:</\1{_NAME_END}|\z)",
        rf"<a{_NAME_END}({_ATTRIBUTES})>",
        rf"<[a-z][^{_SPACE}/>]*+{_ATTRIBUTES}",
        r"<[!?/][^>]*+",
    ]
)
_HREF = rf"""(?is)\Ahref(?:{_EQUALS}(["']?)(.*)\1)?\z"""

_ENTITY = re.compile(r"&(#0*([0-9]+);?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*[;=]?)")


def anchor_hrefs(page: Column) -> Column:
    """Extract anchor ``href`` values in document order, without decoding HTML entities.

    Anchors without an ``href`` are skipped. If a tag has several, the last one is used.
    """

    def extract_href(attributes: Column) -> Column:
        tokens = regexp_extract_all(attributes, lit(_ATTRIBUTE), 0)
        last_href = try_element_at(
            F.filter(tokens, lambda token: token.rlike(_HREF)), lit(-1)
        )
        return regexp_extract(last_href, _HREF, 2)

    anchors = array_remove(regexp_extract_all(page, lit(_MARKUP), 2), "")
    return array_compact(transform(anchors, extract_href))


def _decode_entity(match: re.Match) -> str:
    name, digits = match.groups()
    if digits:
        # Python rejects very long integer strings; eight digits already exceed the max code point.
        return html.unescape(f"&#{digits[:8]};")
    return (
        html.unescape(match.group())
        if name[0] == "#" or name in html5
        else match.group()
    )


def decode_entities(attribute: Column) -> Column:
    """Decode HTML entities in an attribute as browsers do, leaving ``?a=1&copy=2`` unchanged."""

    @arrow_udf("string")
    def decode(texts: pa.Array) -> pa.Array:
        decoded = [
            text and _ENTITY.sub(_decode_entity, text) for text in texts.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    return coalesce(decode(when(attribute.contains("&"), attribute)), attribute)
