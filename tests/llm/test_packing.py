"""Test histogram packing against per-chunk best-fit, and packed sequences against source tokens."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmill.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
)
from seriesmill.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    collect_multiset,
    documents,
    with_clashes,
)
from tests.llm.test_tokens import load_reference_encoder


def reference_bin_fills(lengths, capacity) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        if candidates := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_slot_plan_matches_best_fit_decreasing(histogram):
    fills = Counter()
    for slots in plan_slots(histogram, 24):
        for slot_idx in range(slots.end_rank - slots.first_rank):
            sequence = slots.first_sequence + slot_idx % slots.sequences
            assert (
                fills[sequence]
                == slots.first_offset + slot_idx // slots.sequences * slots.length
            )
            fills[sequence] += slots.length
    assert sorted(fills.values()) == reference_bin_fills(
        Counter(histogram).elements(), 24
    )


def test_packs_each_chunk_once_without_gaps(spark):
    rng = random.Random(2)
    rows = [(i, 0, rng.randint(1, 100)) for i in range(1_000)] + [(None, 0, 7)] * 500
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    with simulate_cluster(spark):
        packed = pack_chunks(
            with_clashes(chunks_df).selectExpr("*", "'old' AS offset"), 100
        ).collect()
    fills = Counter()
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id] and row.key == {"k": "key"}
        fills[row.sequence_id] += row.length
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert sorted(fills.values()) == reference_bin_fills(
        [length for _, _, length in rows], 100
    )


def test_sequences_preserve_document_tokens(spark):
    encode = load_reference_encoder("byte_bpe_50k.json")
    capacity = 128
    rows = EDGE_CASE_ROWS + [
        (size, " a" * size, None, None) for size in (126, 127, 128, 255)
    ]
    expected = Counter()
    for doc_id, text, _, _ in rows:
        ids = np.array([*encode(text or ""), 2], "<u4")
        for chunk_idx, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            expected[
                doc_id, chunk_idx, start, end - start, ids[start:end].tobytes()
            ] += 1
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json")
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), vocabulary, capacity, 2), capacity
    )
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == expected

    unpacked = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(ids) <= capacity
        unpacked.update(
            zip(sequence.doc_ids, map(bytes, np.split(ids, sequence.offsets[1:])))
        )
    assert unpacked == Counter((chunk[0], chunk[-1]) for chunk in expected.elements())


def test_accepts_empty_input_and_rejects_oversized_chunks(spark):
    schema = "doc_id long, piece int, length long"
    assert pack_chunks(spark.createDataFrame([], schema), 8).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(spark.createDataFrame([(1, 0, 9)], schema), 8)
