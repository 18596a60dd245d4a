"""Test chunked, batched encoding against full-text encoding by the tokenizer libraries."""

import os
import random
from collections import Counter
from dataclasses import replace
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from seriesmill.llm.tokens import Vocabulary, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    collect_multiset,
    documents,
    get_physical_plan,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def load_reference_encoder(filename: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    if filename.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    encoded = [[] for _ in texts]
    for row_idx, ids in vocabulary.open()(pa.array(texts)):
        encoded[row_idx] += ids
    return encoded


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_at_safe_boundaries_preserves_tokens(spark, name):
    # Generate synthetic texts that put each edge-case fragment next to a space.
    fragments = [*" " * 8, *"aZé9東_▁'.\n\r\t\x85\xa0\x1c\u3000😀", "the", "'s"]
    fragments += ["<s>", "<|endoftext|>"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(3_000)
    ]
    vocabulary = Vocabulary.load(spark, name)
    assert vocabulary.separators == " \n\t"
    expected = [*map(load_reference_encoder(name), texts)]
    for part_chars in (1, 40):
        chunked_vocabulary = replace(vocabulary, part_chars=part_chars, batch_bytes=500)
        assert encode_texts(chunked_vocabulary, texts) == expected


def test_rank_based_bpe_matches_reference_across_code_points(spark):
    chars = [chr(code) for code in [*range(0xD800), *range(0xE000, 0x34000)]]
    texts = [
        "".join(f"a{c}'s 1{c}'t  {c}." for c in batch) for batch in batched(chars, 64)
    ]
    expected = map(load_reference_encoder(TOKENIZER_FILES[1]), texts)
    actual = encode_texts(Vocabulary.load(spark, TOKENIZER_FILES[1]), texts)
    assert [
        hex(ord(text[1])) for text, a, b in zip(texts, actual, expected) if a != b
    ] == []


def test_counts_tokens_for_edge_case_rows(spark):
    encode = load_reference_encoder(TOKENIZER_FILES[0])
    vocabulary = Vocabulary.load(spark, TOKENIZER_FILES[0])
    texts = [(doc_id, text or "") for doc_id, text, _, _ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    )
    with simulate_cluster(spark):
        counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), vocabulary)
        assert collect_multiset(counts_df) == expected
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()
