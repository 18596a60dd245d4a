"""Test SimHash fingerprints, anchor edges and connected components against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from seriesmill.llm import anchors
from seriesmill.llm.components import EDGE_SCHEMA, connected_components
from seriesmill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    collect_multiset,
    documents,
    get_physical_plan,
    generate_text,
    words,
)


def reference_fingerprint(text):
    tokens = words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def generate_clustered_fingerprints(max_distance: int) -> list[int]:
    """Generate pairs at and just above the Hamming distance threshold, plus one dense cluster."""
    rng = random.Random(max_distance)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = centres + [
        flip_bits(centre, max_distance + i % 2) for i, centre in enumerate(centres)
    ]
    fingerprints += [flip_bits(centres[0], rng.randint(1, 5)) for _ in range(900)]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 9])
def test_anchor_components_match_brute_force(spark, distance):
    fingerprints = generate_clustered_fingerprints(distance)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    with simulate_cluster(spark):
        edges = anchors.build_hamming_edges(df, distance, tile_rows=40).collect()
    expected = find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )
    assert find_connected_components(fingerprints, edges) == expected


def test_skewed_anchor_is_split_into_tiles(spark):
    rng = random.Random(0)
    same_first_section = [(rng.getrandbits(39) << 24,) for _ in range(3_000)]
    df = spark.createDataFrame(same_first_section, "fingerprint long")
    tile_sizes = collect_multiset(
        anchors._assign_tiles(df, anchors.plan_sections(4), 200), "anchor", "tile"
    )
    assert max(tile_sizes.values()) < 500


@pytest.mark.parametrize("distance", [3, 4, 9])
def test_skewed_anchor_preserves_connectivity(spark, distance):
    # All base fingerprints share the last section. Their near-duplicates differ by too many bits
    # to match on any other section.
    *other_sections, last_section = anchors.plan_sections(distance)
    rng = random.Random(distance)

    def make_near_duplicate(value: int) -> int:
        bit_positions = [
            rng.sample(range(section.shift, section.shift + section.bits), 2)
            for section in other_sections
        ]
        bit_positions.append(
            rng.sample(range(last_section.shift, 63), last_section.threshold)
        )
        return value ^ sum(1 << bit for bit in itertools.chain(*bit_positions))

    base_fingerprints = {rng.getrandbits(last_section.shift) for _ in range(500)}
    fingerprints = sorted(
        base_fingerprints | set(map(make_near_duplicate, base_fingerprints))
    )
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = anchors.build_hamming_edges(df, distance).collect()
    expected = find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )
    assert find_connected_components(fingerprints, edges) == expected


def test_skewed_anchor_prunes_most_candidate_pairs():
    fingerprints = np.random.default_rng(0).integers(1 << 48, size=4_000)
    zeros = np.zeros_like(fingerprints)
    table = pa.table(
        {
            "anchor": zeros,
            "tile": zeros,
            "is_resident": zeros == 0,
            "fingerprint": fingerprints,
        }
    )
    num_comparisons = sum(
        len(members) for members, _ in anchors._iter_candidate_pairs(table, 4)
    )
    assert num_comparisons < len(fingerprints) ** 2 / 2 / 100


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(-300, 300), 600)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(chain)]
    edges += [(5_000, leaf) for leaf in range(1_000, 1_400)] * 2
    with simulate_cluster(spark):
        actual = collect_multiset(
            connected_components(
                spark.createDataFrame(edges, EDGE_SCHEMA), batch_edges=50
            )
        )
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert actual == Counter(pair for pair in expected.items() if pair[0] != pair[1])


def build_corpus_with_duplicates():
    base = generate_text(1, 3_000)
    texts = [
        base,
        base.upper(),
        base + " end",
        "start " + base,
        generate_text(2, 3_000),
        "a b",
        "A\tb\n",
    ]
    return EDGE_CASE_ROWS + [(10 - i, text, "en", "a") for i, text in enumerate(texts)]


def reference_duplicate_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = find_connected_components(
        fingerprints, find_near_pairs(set(fingerprints), 4)
    )
    groups = {root: [] for root in roots.values()}
    for row, fingerprint in zip(rows, fingerprints):
        groups[roots[fingerprint]].append((row, fingerprint))
    return groups.values()


def test_duplicate_groups_match_python_reference(spark):
    rows = build_corpus_with_duplicates()
    expected = Counter(
        (row[0], f"{fingerprint:016x}", group[0][0][0])
        for group in reference_duplicate_groups(rows)
        for row, fingerprint in group
    )
    assert (
        collect_multiset(find_near_duplicate_groups(documents(spark, rows))) == expected
    )
    assert {
        component for doc_id, _, component in expected if doc_id in (7, 8, 9, 10)
    } == {7}


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = build_corpus_with_duplicates()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, *docs.columns[:4]) == Counter(
        group[0][0] for group in reference_duplicate_groups(rows)
    )


def test_deduplication_shuffles_text_once(spark):
    with simulate_cluster(spark):
        plan = get_physical_plan(
            drop_near_duplicates(documents(spark, EDGE_CASE_ROWS[:3]))
        )
    assert plan[: plan.index("partial_first(row")].count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
