"""Parse a web page into a sequence of text blocks, each with its DOM tag path."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements that always start a new block. Most others append their text to the current block.
BLOCK_TAGS = (
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre "
    "section select summary table td th tr ul"
).split()

# Common keywords in class, id and role attributes, grouped by the page region they indicate.
HINTS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination topbar",
    "header": "head header masthead top",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "advert": "ad ads advert advertisement adverts banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion replies reply respond responses thread",
    "extras": "author byline meta share sharing social tags",
}
PATH_NAMES = [*BLOCK_TAGS, *(f"{region} hint" for region in HINTS)]
PATH_NAMES += [f"nearest {region} hint" for region in HINTS]
PATH_BITS = {name: 1 << index for index, name in enumerate(PATH_NAMES)}

_HINT_BIT_BY_WORD = {
    word: PATH_BITS[f"{region} hint"]
    for region, words in HINTS.items()
    for word in words.split()
}
_NEAREST_HINTS = sum(PATH_BITS[f"nearest {region} hint"] for region in HINTS)

# Inline elements also used as containers, and media elements whose text is only fallback content.
_INLINE_CONTAINER_TAGS = {"ins", "small", "span"}
_FALLBACK_CONTENT_TAGS = {"audio", "canvas", "noembed", "object", "video"}
_AD_OR_NOTICE_MASK = PATH_BITS["advert hint"] | PATH_BITS["notice hint"]

# Open elements that each start tag implicitly closes when their end tag is omitted.
_CLOSES = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_CLOSED_BY = {tag: {"p", "option", *_CLOSES.get(tag, "").split()} for tag in BLOCK_TAGS}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|noscript|style|title|textarea|template|iframe|svg)(?=[\s/>]){_ATTRIBUTES}"
    r"(?:(?<=/)>|>.*?(?:</\1(?=[\s/>])[^>]*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier and taxonomy names (e.g. "has-sidebar"), which do not describe the element's own role.
_MODIFIER = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[-_][\w-]*", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Element:
    """A block element; ``path`` is the ``PATH_BITS`` mask of tags and hints from the root to it.

    ``parent`` and ``depth`` skip wrappers that contain no additional ``blocks``. ``chars`` counts
    the non-link characters in the whole subtree, and ``near_chars`` only those in blocks that
    belong directly to this element or its children.
    """

    tag: str
    parent: "Element | None"
    path: int = 0
    depth: int = 0
    blocks: int = 0
    chars: int = 0
    near_chars: int = 0


@dataclass(slots=True)
class Block:
    """A text block; ``shared`` is its lowest common ancestor with the previous block."""

    text: str
    element: Element
    link_chars: int
    shared: Element


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}


def _get_hint_bits(tag: str, attributes: str) -> int:
    """Return the bitmask of an element's region hints; hidden elements count as notices."""
    if not attributes and tag in PATH_BITS:
        return 0
    attrs = _parse_attributes(attributes)
    names = [attrs.get(name, "") for name in ("class", "id", "role")]
    if "-" in tag:
        names.append(tag)
    if (
        tag in _FALLBACK_CONTENT_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        names.append("notice")
    words = _NAME_WORD.findall(_MODIFIER.sub("", " ".join(names)))
    return sum({_HINT_BIT_BY_WORD.get(word.lower(), 0) for word in words})


def _needs_own_block(tag: str, attributes: str) -> bool:
    """Return whether a custom or inline element should be classified as a separate block."""
    if tag in _INLINE_CONTAINER_TAGS:
        return bool(attributes and _get_hint_bits(tag, attributes) & _AD_OR_NOTICE_MASK)
    is_container = tag in _FALLBACK_CONTENT_TAGS or "-" in tag
    return (
        is_container
        and not attributes.endswith("/")
        and bool(_get_hint_bits(tag, attributes))
    )


def _is_link(attributes: str) -> bool:
    """Return whether an ``a`` element is a hyperlink rather than just a named anchor."""
    return "href" in attributes.lower() or not _parse_attributes(attributes).keys() & {
        "id",
        "name",
    }


def _create_child(parent: Element, tag: str, attributes: str) -> Element:
    path = parent.path | PATH_BITS.get(tag, PATH_BITS["div"])
    if hints := _get_hint_bits(tag, attributes):
        path = path & ~_NEAREST_HINTS | hints | hints << len(HINTS)
    return Element(tag, parent, path)


def _populate_element_counts(elements: list[Element], blocks: list[Block]) -> None:
    """Populate counts in place; ``elements`` must exclude the root and be in document order."""
    for block in blocks:
        block.element.blocks += 1
        block.element.chars += len(block.text) - block.link_chars
    for element in reversed(elements):
        element.parent.blocks += element.blocks
        element.parent.chars += element.chars
    for element in elements:
        parent = element.parent
        if parent.blocks == element.blocks:
            element.parent, element.depth = parent.parent, parent.depth
        else:
            element.depth = parent.depth + 1
    for block in blocks:
        for container in filter(None, (block.element, block.element.parent)):
            container.near_chars += len(block.text) - block.link_chars


def split_blocks(page: str | None) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is accepted: unmatched end tags are ignored, an unclosed link ends with its
    enclosing element, and unclosed elements end with the page.
    """
    blocks, elements, text_buffer, open_tags = [], [], [], Counter()
    current = common_ancestor = Element("", None)
    link_chars, link_parent = 0, None

    def flush_block() -> None:
        nonlocal link_chars, common_ancestor
        if text := " ".join("".join(text_buffer).split()):
            blocks.append(
                Block(text, current, min(link_chars, len(text)), common_ancestor)
            )
            common_ancestor = current
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current, common_ancestor, link_parent
        closed, current = current, current.parent
        if closed is link_parent:
            link_parent = None
        if closed is common_ancestor:
            common_ancestor = current
        open_tags[closed.tag] -= 1
        return closed.tag

    parts = iter([*_MARKUP.split(page or ""), *[None] * _MARKUP.groups])
    for text, _, is_end_tag, tag, attributes in zip(*[parts] * (_MARKUP.groups + 1)):
        if text:
            text_buffer.append(_decode_entities(text) if "&" in text else text)
            link_chars += len(text_buffer[-1]) if link_parent else 0
        tag = tag and tag.lower()
        if tag == "a":
            link_parent = current if not is_end_tag and _is_link(attributes) else None
        elif tag == "br":
            text_buffer.append(" ")
        elif tag and (
            tag in _CLOSED_BY or open_tags[tag] or _needs_own_block(tag, attributes)
        ):
            if text_buffer:
                flush_block()
            if is_end_tag:
                while open_tags[tag] and close_element() != tag:
                    pass
                continue
            while current.tag in _CLOSED_BY.get(tag, ()):
                close_element()
            if tag != "hr":
                current = _create_child(current, tag, attributes)
                elements.append(current)
                open_tags[tag] += 1
    flush_block()
    _populate_element_counts(elements, blocks)
    return blocks


def _decode_entities(text: str) -> str:
    # Python refuses to parse very long integers, and no code point has more than seven digits.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
