"""Tests for block splitting, LSTM gradients and main text extraction from unseen layouts."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from seriesmill.llm import recurrent
from seriesmill.llm.extraction import (
    extract_main_text,
    fit_labeller_on_markup,
    predict_main_texts,
)
from seriesmill.llm.page_blocks import split_blocks
from tests.llm.corpus import collect_multiset, generate_text, with_clashes

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic page templates. Placeholders: T is a headline, A an article paragraph, x a few words of
# boilerplate and X a boilerplate paragraph.
LAYOUTS = [
    "<header><h1>{x}</h1><nav><a>{x}</a><a>{x}</a></nav></header><main><article><h1>{T}</h1>"
    "<p>{A}<p>{A}<div class='ad-slot'>{X}</div><p>{A}</article><section id=comments><h2>{x}</h2>"
    "<article><p>{X}</p></article><article><p>{X}</p><p>{X}</p></article></section></main>"
    "<aside><p>{X}</aside><footer>{X}</footer>",
    "<div id=cookieNotice>{X}<button>{x}</button></div><div class=menu><a>{x}</a></div>"
    "<div class=post><h2>{T}</h2><div class=entry><p>{A}</p><ul><li>{A}<li>{A}</ul><p>{A}</p></div>"
    "</div><div class=sidebar><h3>{x}</h3><p>{X}</p></div>"
    "<form><p>{X}</p><button>{x}</button></form>",
    "<div class=q1><ul><li><a>{x}</a><li><a>{x}</a></ul></div><div class=q2><h1>{T}</h1><p>{A}</p>"
    "<p>{A}</p><p>{A}</p><p>{A}</p></div><div class=q3><h3>{x}</h3><div><b>{x}</b><p>{X}</p></div>"
    "<div><b>{x}</b><p>{X}</p></div></div><div class=q4>{x} <a>{x}</a></div>",
    "<table><tr><td><a>{x}</a><br><a>{x}</a></td><td><h1>{T}</h1><p>{A}<p>{A}<p>{A}</td></tr>"
    "</table><div>© {x}</div>",
    "<div class='has-sidebar'><nav><a>{x}</a></nav><article><header><h1>{T}</h1></header><p>{A}</p>"
    "<h2>{T}</h2><p>{A}</p><blockquote>{A}</blockquote></article><aside>{X}</aside></div>",
    "<p>{A}</p>",
    "<nav><a>{x}</a></nav><div role=main><h1>{T}</h1>{A}<br><br>{A}<br><br>{A}</div>"
    "<noscript>{X}</noscript><div class=footer>{X}</div>",
    "<div><ul><li><a>{x}</a><li><a>{x}</a></ul></div><div><p>{X}</p></div><div><h1>{T}</h1><p>{A}"
    "<p>{A}<p>{A}<p>{A}</div><div><h3>{x}</h3><p>{X}</p><p>{X}</p></div><div><p>{X}</p></div>",
    "<a name=top><div><a href=/>{x}</a> <a href=/b>{x}</div><div><h1>{T}</h1><p>{A}<p>{A}<p>{A}"
    "</div><div>© {x}</div>",
    "<cookie-banner>{X}</cookie-banner><article><h1>{T}</h1><p title='the hidden truth'>{A}</p>"
    "<p>{A} <span class=sponsored><span>{x}</span> {x}</span> {A}</p><video>{x}</video><p>{A}</p>"
    "</article><site-footer>{X}</site-footer>",
    "<div><a>{x}</a> <a>{x}</a></div><div><div><h2>{T}</h2></div><div><p>{A}</p></div>"
    "<div><p>{A}</p></div><div><p>{A}</p></div></div><div><a>{x}</a> © {x}</div>",
    "<table><tr><td><a>{x}</a> | <a>{x}</a><tr><td><b>{T}</b><br>{A}<br>{A}<td><a>{x}</a><br>"
    "<a>{x}</a><tr><td>© {x}</table>",
]


def render_layout(layout: str, seed: int) -> tuple[str, str]:
    word_counts = {"T": 7, "A": 45, "x": 2, "X": 35}
    expected_parts = []

    def fill_placeholder(match: re.Match) -> str:
        text = " ".join(
            generate_text(1_000 * seed + match.start(), word_counts[match[1]]).split()
        )
        expected_parts.extend([text] * (match[1] in "TA"))
        return text

    return re.sub(r"\{(.)\}", fill_placeholder, layout), " ".join(expected_parts)


@pytest.fixture(scope="module")
def weights(spark, data_root):
    return fit_labeller_on_markup(
        spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>t</title><script>a='</p>'</SCRIPT><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("<p>a<b>b</b> c<br>d<p>e\n\tf", ["ab c d", "e f"]),
        ("&amp;lt;&nbsp;&#x41;&eacute; 1 < 2", ["&lt; Aé 1 < 2"]),
        (
            "<div title='a>b'>a</span></p><svg/>b<svg>c</svg></div></div>d",
            ["a", "b", "d"],
        ),
        ("a<p class='never closed", ["a"]),
        ("&#" + "0" * 5_000 + "65;&#" + "9" * 5_000 + ";", ["A\ufffd"]),
        (
            "a<span hidden>b<span>c</span>d</span>e<span>f</span><x-y>g</x-y>",
            [*"abcd", "efg"],
        ),
    ],
    ids=[
        "hidden",
        "inline",
        "references",
        "stray",
        "cut",
        "long references",
        "inline boxes",
    ],
)
def test_split_blocks_extracts_visible_text(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_link_chars_counts_only_anchors_with_href():
    page = "<a name=top>one<nav><a href=/>two</nav>three<a id=x HREF=y><h2>four</h2>five</a>"
    assert [block.link_chars for block in split_blocks(page)] == [0, 3, 0, 4, 4]


@pytest.mark.parametrize(
    "attributes",
    ["title='a hidden class=ad, display:none'", "class='has-comments tag-cookies'"],
)
def test_incidental_attribute_keywords_do_not_affect_element_path(attributes):
    plain_block, block_with_attrs = split_blocks(f"<p>a<p {attributes}>b")
    assert block_with_attrs.element.path == plain_block.element.path


def test_wrapper_elements_do_not_affect_position_features():
    def get_position_features(page: str) -> list[tuple]:
        blocks = split_blocks(page)
        return [
            (b.element.depth, b.shared.depth, b.element.parent.near_chars)
            for b in blocks
        ]

    wrapped = "<div><p>a</p><div><div><div><p>bb</div><div><div><p>ccc"
    assert (
        get_position_features(wrapped)
        == get_position_features("<p>a<div><p>bb<p>ccc")
        == [(1, 0, 1), (2, 0, 5), (2, 1, 5)]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float)
        for name, w in recurrent.initialize_weights(5, rng).items()
    }
    inputs = rng.normal(size=(9, 5))
    lengths = np.array([2, 0, 4, 3])
    labels = np.array([1, 0, 0, np.nan, 1, 1, 0, 1, 0])

    def compute_loss(perturbed_weights: dict) -> float:
        logits = recurrent.compute_logits(
            perturbed_weights, recurrent.embed(perturbed_weights, inputs), lengths
        )
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in recurrent.compute_gradients(
        weights, (inputs, lengths, labels)
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights | {name: weights[name] + step})
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


@pytest.mark.parametrize("number", range(len(LAYOUTS)))
def test_extracts_main_text_from_unseen_layouts(weights, number):
    pages, expected = zip(*(render_layout(LAYOUTS[number], seed) for seed in range(20)))
    assert (
        sum(a == b for a, b in zip(predict_main_texts(weights, pages), expected)) >= 19
    )


def test_extracts_main_text_from_unseen_dataset_pages(spark, data_root, weights):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages_df = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    expected = Counter(
        (row.page_id, row.url, extract_article_text(row.html))
        for row in pages_df.collect()
    )
    assert (
        collect_multiset(extract_main_text(pages_df, weights)) & expected
    ).total() >= 0.995 * expected.total()


def test_handles_edge_case_pages(spark, weights):
    long_page, long_text = render_layout(
        "<nav><a>{x}</a></nav><article><h1>{T}</h1>" + "<p>{A}" * 6_000, 1
    )
    nested_page, nested_text = render_layout(
        "<div>" * 5_000 + "<h1>{T}</h1><p>{A}<p>{A}", 2
    )
    rows = [(1, None, None), (None, "u", ""), (2, "u", "<br><p> "), (4, "u", long_page)]
    rows += [(3, "u", nested_page)] * 2
    result_df = extract_main_text(
        with_clashes(spark.createDataFrame(rows, PAGES_SCHEMA)), weights
    )
    expected_texts = ["", "", "", long_text, nested_text, nested_text]
    assert collect_multiset(result_df) == Counter(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert extract_main_text(
        pages_df, fit_labeller_on_markup(pages_df, layouts=5)
    ).isEmpty()
