"""Generate training labels for the block labeller without manual annotation.

Weak labels come from pages whose markup identifies the article. To help the labeller generalise to
other pages, the text is also placed in random synthetic layouts. Their semantic tags and class
names are often missing or misleading, so a block can only be classified from its context.
"""

import math
import random
from collections.abc import Sequence

from seriesmill.llm.page_blocks import PATH_BITS, HINTS, Block, split_blocks

_ARTICLE_MASK = PATH_BITS["article"] | PATH_BITS["main"]
_BOILERPLATE_MASK = sum(
    PATH_BITS[name] for name in ("nav", "aside", "footer", "comments hint")
) | sum(
    PATH_BITS[f"nearest {region} hint"]
    for region in ("menu", "advert", "notice", "form")
)

# Semantic HTML tags and typical boilerplate phrases, by page region.
_TAG_BY_PART = dict(
    menu="nav", header="header", footer="footer", sidebar="aside", form="form"
)
_PHRASES = {
    "footer": [
        "© All rights reserved.",
        "Copyright ©",
        "Privacy Policy | Terms | Contact",
    ],
    "sidebar": [
        "Related articles",
        "Most read",
        "You may also like",
        "Read more",
        "About us",
    ],
    "notice": [
        "We use cookies to improve your experience.",
        "This site uses cookies.",
        "Accept",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now!"],
    "form": [
        "Subscribe to our newsletter",
        "Sign up",
        "Log in",
        "Search",
        "Your email",
        "Submit",
    ],
    "comments": ["Comments", "Leave a reply", "Reply", "says:", "wrote:", "2 days ago"],
    "extras": ["Share this", "Posted by", "Tags:", "Published on", "Follow us"],
}
_MISLEADING_WRAPPERS = [
    '<div class="sidebar-left">{}</div>',
    '<div class="fixed-header">{}</div>',
    "<form>{}</form>",
]

# Sentinel that marks article text in a synthetic page; removed once the blocks are labelled.
_MARK = "\ue000"


def infer_labels_from_markup(blocks: Sequence[Block]) -> list[float]:
    """Label each block from its markup: 1 for article, 0 for boilerplate, NaN if ambiguous."""
    containers = [block.element.parent or block.element for block in blocks]
    body = max(containers, key=lambda element: element.near_chars, default=None)

    def infer_label(block: Block, container) -> float:
        if block.element.path & _BOILERPLATE_MASK & ~body.path:
            return 0.0
        inherits_path = block.element.path == container.path | PATH_BITS.get(
            block.element.tag, 0
        )
        is_prose = block.element.tag in ("p", "h1", "h2", "h3") and not block.link_chars
        in_article = (
            container.path & _ARTICLE_MASK and not container.path & _BOILERPLATE_MASK
        )
        return (
            1.0
            if container is body and in_article and inherits_path and is_prose
            else math.nan
        )

    return [
        infer_label(block, container) for block, container in zip(blocks, containers)
    ]


class SyntheticLayout:
    """A randomly generated article page, filled with spans sampled from the given words."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._use_of_tags = self._random.choice([0, 0, 0.6, 1])
        self._use_of_names = self._random.choice([0, 0.5, 0.9, 1])
        self._paragraph = self._random.choice(["p"] * 6 + ["div"])

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self._count(min_count, max_count)))

    def _count(self, min_count: int, max_count: int) -> int:
        return int(
            math.exp(self._random.uniform(math.log(min_count), math.log(max_count + 1)))
        )

    def _text(self, min_words: int, max_words: int, region: str = "") -> str:
        start = self._random.randrange(len(self._words))
        count = self._count(min_words, max_words)
        text = " ".join(self._words[start : start + count])
        if region in _PHRASES and self._maybe(0.3):
            return f"{self._random.choice(_PHRASES[region])} {text if self._maybe(0.5) else ''}"
        return _MARK + text if region == "content" else text

    def _tagged(
        self, tags: str, min_words: int, max_words: int, region: str = ""
    ) -> str:
        tag = self._random.choice(tags.split())
        return f"<{tag}>{self._text(min_words, max_words, region)}</{tag}>"

    def _box(self, region: str, inner_html: str, tag: str | None = None) -> str:
        if not (
            self._maybe(self._use_of_tags) and (tag := tag or _TAG_BY_PART.get(region))
        ):
            tag = self._random.choice(["div"] * 7 + ["section"])
        if (
            inner_html.startswith("<span>")
            and inner_html.count("<") == 2
            and self._maybe(0.4)
        ):
            tag = "p"
        classes = HINTS[region].split() if self._maybe(self._use_of_names) else [""]
        # Occasionally add a conflicting hint, as in "post author-42" or "comment-body".
        extra_class = self._maybe(0.06) * (
            "author" if region == "content" else "content"
        )
        return f'<{tag} class="{self._random.choice(classes)} {extra_class}">{inner_html}</{tag}>'

    def _links(self, max_words: int) -> str:
        item, wrapper = self._random.choice(
            [("<li>{}</li>", "<ul>{}</ul>")] * 2 + [("{} | ", "{}")]
        )
        links = self._several(
            2, 9, lambda: item.format(self._tagged("a", 1, max_words))
        )
        return wrapper.format(links)

    def _comments(self) -> str:
        tag = self._random.choice(["div", "li", "article"])
        author_tag = self._random.choice(["b", "div"])
        has_author = self._maybe(0.75)
        has_link = self._maybe(0.4)
        is_inline = self._maybe(0.2)

        def build_comment() -> str:
            body = self._several(
                1, 2, lambda: self._tagged("span" if is_inline else "p", 4, 110)
            )
            author = self._tagged(author_tag, 1, 5, "comments") * has_author
            reply = f"<div>{self._tagged('a', 1, 2, 'comments')}</div>" * has_link
            return self._box("comments", author + self._nested(body, 0.15) + reply, tag)

        heading = self._tagged("h2 h3 h4", 1, 3, "comments") * self._maybe(0.6)
        return self._box(
            "comments", heading + self._several(1, 10, build_comment), "section"
        )

    def _part(self, region: str) -> str:
        def build_teaser() -> str:
            return f"<div><h4>{self._tagged('a', 3, 10)}</h4>{self._tagged('p', 8, 50)}</div>"

        if region == "comments":
            return self._comments()
        heading = self._tagged("h2 h3 h4 div", 1, 4, region) * self._maybe(0.5)
        prose = self._several(1, 2, lambda: self._tagged("p p span div", 4, 70, region))
        button = self._tagged("button button a a label option", 1, 3, region)
        choices = {
            "menu": lambda: [self._links(3)],
            "header": lambda: [
                self._tagged("h1 div p a", 1, 9) + x for x in ("", self._links(2))
            ],
            "footer": lambda: [prose, prose + self._links(3), self._links(3) + prose],
            "sidebar": lambda: [
                heading + x
                for x in (self._links(10), prose, build_teaser() + build_teaser())
            ],
            "notice": lambda: [prose, prose + button],
            "advert": lambda: [prose, prose + button, self._tagged("a", 3, 25, region)],
            "form": lambda: [heading + prose + button, heading + button + button],
            "extras": lambda: [
                heading + self._links(2),
                self._text(1, 5, region) + " " + button,
            ],
        }
        return self._box(region, self._random.choice(choices[region]()))

    def _parts(self, **probabilities: float) -> str:
        fragments = [
            self._part(region) for region, p in probabilities.items() if self._maybe(p)
        ]
        if self._maybe(0.3):
            self._random.shuffle(fragments)
        return "".join(fragments)

    def _interruption(self) -> str:
        """Generate in-article boilerplate that is identifiable by its tag, class name or links."""
        region = self._random.choice(
            ["advert", "advert", "sidebar", "form", "extras", "notice"]
        )
        if self._maybe(0.25):
            return self._box(region, self._links(8))
        if region in _TAG_BY_PART and self._maybe(0.5):
            return f"<{_TAG_BY_PART[region]}>{self._tagged('p span', 4, 70, region)}</{_TAG_BY_PART[region]}>"
        saved_probability, self._use_of_names = self._use_of_names, 1
        boilerplate, self._use_of_names = self._part(region), saved_probability
        return boilerplate

    def _intrusion(self) -> str:
        """Generate an inline advert or notice to insert within a paragraph."""
        region = self._random.choice(["advert", "notice"])
        class_name = self._random.choice(HINTS[region].split())
        return f'<span class="{class_name}">{self._text(1, 40, region)}</span>'

    def _passage(self) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return self._several(
                2, 5, lambda: self._tagged(tag, 1, max_words, "content")
            )

        def build_definition(term_tag: str, description_tag: str) -> str:
            return self._tagged(term_tag, 1, 12, "content") + self._tagged(
                description_tag, 4, 90, "content"
            )

        if self._maybe(0.8):
            link_html = f" {self._tagged('a', 1, 6)} {self._text(3, 40)}" * self._maybe(
                0.2
            )
            text = self._text(1 if self._maybe(0.2) else 12, 160, "content") + link_html
            if self._maybe(0.04):
                text += self._intrusion() + self._text(1, 60, "content") * self._maybe(
                    0.7
                )
            return f"<{self._paragraph}>{text}</{self._paragraph}>"
        factories = [
            lambda: self._tagged("h2 h2 h3 h4", 1, 12, "content") + self._passage(),
            lambda: self._tagged("blockquote pre figcaption", 4, 70, "content"),
            lambda: f"<blockquote>{self._tagged('p', 4, 70, 'content')}</blockquote>",
            lambda: "<{0}>{1}</{0}>".format(
                self._random.choice(["ul", "ol"]), build_items("li", 40)
            ),
            lambda: f"<table><tr>{build_items('td', 12)}<tr>{build_items('td', 12)}</table>",
            lambda: f"<dl>{self._several(1, 4, lambda: build_definition('dt', 'dd'))}</dl>",
            self._interruption,
            self._interruption,
        ]
        return self._random.choice(factories)()

    def _nested(self, inner_html: str, probability: float) -> str:
        while self._maybe(probability):
            inner_html = self._box("content", inner_html)
        return inner_html

    def _article(self) -> str:
        def build_paragraphs() -> str:
            if self._maybe(0.06):
                return self._several(
                    1, 12, lambda: self._text(12, 120, "content") + "<br><br>"
                )
            opening = self._tagged(
                self._paragraph, 1 if self._maybe(0.2) else 12, 120, "content"
            )
            return opening + self._several(1, 14, self._passage) * self._maybe(0.9)

        def build_section() -> str:
            heading = self._tagged("h2 h3", 1, 12, "content") * self._maybe(0.4)
            return self._box(
                "content", heading + build_paragraphs()
            ) + self._interruption() * self._maybe(0.3)

        title = self._tagged("h1 h1 h1 h2", 1, 16, "content") * self._maybe(0.88)
        title += self._parts(extras=0.2)
        if self._maybe(0.15 + 0.3 * self._use_of_tags):
            title = self._box("header", title)
        body = (
            self._several(2, 4, build_section)
            if self._maybe(0.25)
            else build_paragraphs()
        )
        ending = self._parts(extras=0.2, sidebar=0.08, comments=0.1)
        return self._box("content", title + self._nested(body, 0.3) + ending, "article")

    def _grid(self) -> str:
        """Generate a table-based layout; the article may be one cell of text with line breaks."""
        lines = self._several(2, 9, lambda: self._text(8, 120, "content") + "<br>")
        cells = [
            self._random.choice([lines, self._article()]),
            self._parts(menu=0.7, sidebar=0.3),
        ]
        self._random.shuffle(cells)
        rows = [[self._parts(header=0.5, menu=0.7)], cells, [self._parts(footer=0.9)]]
        return (
            f"<table>{''.join('<tr><td>' + '<td>'.join(row) for row in rows)}</table>"
        )

    def _page(self) -> str:
        before = self._parts(menu=0.2, advert=0.15, notice=0.05)
        after = self._parts(
            extras=0.15, advert=0.15, sidebar=0.2, comments=0.45, form=0.2
        )
        main = before + self._article() + after
        if self._maybe(0.5):
            main = self._box("content", main, "main")
        columns = [
            self._parts(sidebar=0.2, menu=0.1),
            main,
            self._parts(sidebar=0.5, advert=0.2),
        ]
        if self._maybe(0.08):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        top = self._parts(notice=0.25, header=0.6, menu=0.7, advert=0.3, form=0.1)
        bottom = self._parts(form=0.15, footer=0.9, notice=0.2)
        page = top + self._nested("".join(columns), 0.3) + bottom
        if self._maybe(0.12):
            page = self._random.choice(_MISLEADING_WRAPPERS).format(page)
        return self._nested(page, 0.2)

    def labelled_blocks(self) -> tuple[list[Block], list[float]]:
        """Generate a page and return its blocks and labels (1 for article, 0 for boilerplate)."""
        # A small fraction of pages are article-only or boilerplate-only.
        layout_draw = self._random.random()
        if layout_draw < 0.04:
            page = self._random.choice([self._text(1, 200, "content"), self._article()])
        elif layout_draw < 0.07:
            page = self._several(
                1, 6, lambda: self._tagged(self._paragraph, 1, 90, "content")
            )
        elif layout_draw < 0.1:
            self._use_of_names = 1
            page = self._parts(menu=1, advert=0.5, sidebar=0.4, form=0.3, footer=0.8)
        elif layout_draw < 0.15:
            page = self._grid()
        else:
            page = self._page()
        blocks = split_blocks(page)
        labels = [float(_MARK in block.text) for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_MARK, "")
        return blocks, labels
