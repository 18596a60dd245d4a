"""Main text extraction from web pages with a recurrent block labeller (Leonhardt et al., 2020).

Each text block is encoded as a vector of its tag path, hashed words and DOM position. A
bidirectional LSTM reads the vectors in page order, so each prediction uses the whole page as
context: the same paragraph is article text after the headline but a comment after the share links.
"""

import itertools
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from seriesmill.llm import recurrent
from seriesmill.llm.batches import slice_by_bytes
from seriesmill.llm.frames import hash_uniform
from seriesmill.llm.page_blocks import PATH_NAMES, Block, split_blocks
from seriesmill.llm.page_layouts import SyntheticLayout, infer_labels_from_markup
from seriesmill.llm.text import sanitize_utf8

_WORD_BUCKETS = 256
_PATH_BYTES = (len(PATH_NAMES) + 7) // 8
_SHAPES = 14
_SLICE_BYTES, _BLOCKS_AT_ONCE = 2 << 20, 4_096
_PAGES_PER_UPDATE = 24

BlockFeatures = tuple[Block, tuple[float, ...]]


def _headline_distances(blocks: Sequence[Block]) -> Iterator[float]:
    """Yield the number of levels from the last headline to its common ancestor with each block."""
    headline_tag = "h1" if any(block.element.tag == "h1" for block in blocks) else "h2"
    headline_depth, ancestor_depth = math.inf, 0
    for block in blocks:
        ancestor_depth = min(ancestor_depth, block.shared.depth)
        if block.element.tag == headline_tag:
            headline_depth = ancestor_depth = block.element.depth
            headline_tag = "h1"
        yield headline_depth - ancestor_depth


def _extract_block_features(blocks: Sequence[Block]) -> Iterator[BlockFeatures]:
    """Yield each block of a page with its length, link density and DOM context features."""
    total_chars = sum(len(block.text) - block.link_chars for block in blocks) or 1
    parents = [block.element.parent or block.element for block in blocks]
    max_near_chars = max((parent.near_chars for parent in parents), default=0) or 1
    next_ancestor_depths = [block.shared.depth for block in blocks[1:]] + [0]
    contexts = zip(blocks, parents, next_ancestor_depths, _headline_distances(blocks))
    for block, parent, next_ancestor_depth, headline_distance in contexts:
        element = block.element
        grandparent = parent.parent or parent
        descent = element.depth - block.shared.depth
        ascent = element.depth - next_ancestor_depth
        features = (
            min(len(block.text).bit_length(), 10) / 5,
            2 * block.link_chars / max(len(block.text), 1),
            block.text.endswith((".", "!", "?")),
            element.chars / total_chars,
            parent.chars / total_chars,
            grandparent.chars / total_chars,
            parent.near_chars / max_near_chars,
            min(grandparent.near_chars / max_near_chars, 1),
            min(descent, 4) / 2,
            min(ascent, 4) / 2,
            descent <= 1,
            ascent <= 1,
            headline_distance <= 1,
            headline_distance <= 2,
        )
        yield block, features


def _build_feature_matrix(block_features: Sequence[BlockFeatures]) -> np.ndarray:
    blocks, layout_features = zip(*block_features)
    paths = b"".join(block.element.path.to_bytes(_PATH_BYTES) for block in blocks)
    path_bits = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(len(blocks), -1)
    words = [block.text.encode().lower().split() for block in blocks]
    counts = np.array([len(block_words) for block_words in words])
    hashes = np.fromiter(
        map(zlib.crc32, itertools.chain.from_iterable(words)), np.int64
    )
    indices = (
        np.arange(len(blocks)).repeat(counts) * _WORD_BUCKETS + hashes % _WORD_BUCKETS
    )
    word_bags = np.bincount(indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    term_frequencies = np.divide(
        word_bags, np.maximum(counts, 1)[:, None], dtype=np.float32
    )
    return np.concatenate(
        [path_bits, term_frequencies, layout_features], axis=1, dtype=np.float32
    )


def fit_labeller(
    examples: Iterable[tuple[Sequence[Block], Sequence[float]]], updates: int = 800
) -> recurrent.Weights:
    """Train on per-page (blocks, labels) pairs: 1 for main text, 0 for other, NaN for unknown."""
    pages = [
        (_build_feature_matrix(list(_extract_block_features(blocks))), labels)
        for blocks, labels in examples
        if blocks
    ]
    pages.sort(key=lambda page: len(page[1]))
    rng = np.random.default_rng(0)

    def sample_batch() -> recurrent.Batch:
        # Batch pages of similar length to make the best use of each time step.
        positions = rng.normal(
            rng.uniform(0, len(pages)), len(pages) / 8, _PAGES_PER_UPDATE
        )
        reflected_indices = (
            len(pages) - 1 - np.abs(len(pages) - 1 - np.abs(positions.astype(int)))
        )
        vectors, labels = zip(*(pages[index] for index in reflected_indices))
        return (
            np.concatenate(vectors),
            np.array([*map(len, labels)]),
            np.concatenate(labels),
        )

    num_features = 8 * _PATH_BYTES + _WORD_BUCKETS + _SHAPES
    return recurrent.train(
        recurrent.initialize_weights(num_features, rng), sample_batch, updates
    )


def fit_labeller_on_markup(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 100_000,
    layouts: int = 2_500,
) -> recurrent.Weights:
    """Train without manual labels, on sampled ``html`` and synthetic ``layouts`` of its words.

    The sample contains at most ``max_pages`` pages of at most ``max_page_bytes`` each. Sampling
    is based on a hash of the page, so the weights do not depend on partitioning.
    """
    sample_key = hash_uniform("html")
    is_small = octet_length("html") <= max_page_bytes
    sampled = pages.select("html").filter(
        is_small & (sample_key * pages.count() < 2 * max_pages)
    )
    parsed_pages = [
        split_blocks(row.html)
        for row in sampled.distinct().orderBy(sample_key).take(max_pages)
    ]
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
    ]
    words = words if len(words) > 1_000 else [f"w{index}" for index in range(1_000)]
    markup_examples = (
        (blocks, infer_labels_from_markup(blocks)) for blocks in parsed_pages
    )
    synthetic_examples = (
        SyntheticLayout(words, seed).labelled_blocks() for seed in range(layouts)
    )
    return fit_labeller(itertools.chain(markup_examples, synthetic_examples))


def predict_main_texts(
    weights: recurrent.Weights, pages: Sequence[str | None]
) -> list[str]:
    """Return the blocks classified as main text for each page, joined by spaces."""
    blocks = [split_blocks(page) for page in pages]
    chunks = itertools.batched(
        itertools.chain.from_iterable(map(_extract_block_features, blocks)),
        _BLOCKS_AT_ONCE,
    )
    embeddings = [
        recurrent.embed(weights, _build_feature_matrix(chunk)) for chunk in chunks
    ]
    if not embeddings:
        return [""] * len(pages)
    lengths = np.array([len(page) for page in blocks])
    is_main = iter(
        recurrent.compute_logits(weights, np.concatenate(embeddings), lengths) > 0
    )
    return [
        " ".join([block.text for block in page if next(is_main)]) for page in blocks
    ]


def extract_main_text(pages: DataFrame, weights: recurrent.Weights) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` from ``html``, without a shuffle.

    The article includes its headline. Character references are decoded, whitespace is collapsed,
    and invalid UTF-8 is replaced with U+FFFD. Pages are never truncated by length or depth. Null
    or empty pages and pages with no main text blocks produce an empty string, and blocks with a
    probability of exactly 0.5 are excluded. Duplicate rows and rows with null ids or urls are
    preserved, other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        batches = (
            html[row_slice].to_pylist()
            for row_slice in slice_by_bytes(html, _SLICE_BYTES)
        )
        texts = [
            pa.array(predict_main_texts(weights, batch), pa.string())
            for batch in batches
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return pages.select(
        "page_id", "url", main_text_udf(sanitize_utf8("html")).alias("text")
    )
