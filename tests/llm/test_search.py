"""Test pruned top-k inner product search against a brute-force reference."""

import math
from collections import Counter

import duckdb
import numpy as np
import pytest

from seriesmill.llm import search
from seriesmill.llm.queries import TOP_NEIGHBOURS_SQL, top_neighbours
from tests.llm.corpus import simulate_cluster, collect_multiset, with_clashes

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(
    queries: dict, candidates: dict, k: int, exclude_self: bool = True
) -> Counter:
    results = Counter()
    for query_id, query in queries.items():
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id or not exclude_self
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            results[query_id, rank, vec_id, -neg_score] += 1
    return results


def run_search(spark, queries, candidates, k, **options) -> Counter:
    dfs = [
        spark.createDataFrame(list(rows), VECTORS_SCHEMA)
        for rows in (queries, candidates)
    ]
    return collect_multiset(
        search.top_inner_products(*map(with_clashes, dfs), k, **options)
    )


@pytest.mark.parametrize(
    ("width", "length_spread", "scale"),
    [(3, 0, 500), (16, 1.5, 50), (4, 0.3, 1), (2, 0.1, 5e8)],
)
def test_top_k_matches_brute_force(spark, width, length_spread, scale):
    rng = np.random.default_rng(width)
    directions = rng.normal(size=(4_000, width))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    matrix = (directions * scale * rng.lognormal(0, length_spread, (4_000, 1))).round()
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(int).tolist(), -1_000))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    with simulate_cluster(spark):
        actual = run_search(
            spark, queries.items(), vectors.items(), 5, part_numbers=700 * width
        )
    assert actual == reference_top_k(queries, vectors, 5)


def test_angle_filter_prunes_most_candidates_without_false_negatives():
    directions = np.random.default_rng(0).normal(size=(600, 4))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    candidate_mask = search._within_angle(
        directions[:50], directions, np.full(50, 0.95)
    )
    assert (
        candidate_mask[directions[:50] @ directions.T >= 0.95].all()
        and candidate_mask.mean() < 0.1
    )


@pytest.mark.parametrize("exclude_own", [True, False])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, exclude_own):
    valid_vectors = {1: [1, 2], 2: [0, 0], 3: [], 4: [-3, 1, 7], 5: [2, 0], 6: [-1]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (5, [1, 9]),
        (None, [9, 9]),
        (7, None),
        (8, [9, None]),
    ]
    actual = run_search(spark, rows, rows, 20, part_numbers=6, exclude_own=exclude_own)
    assert actual == reference_top_k(valid_vectors, valid_vectors, 20, exclude_own)


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert not run_search(spark, [], [(1, [1])], 3) and not run_search(
        spark, [(1, [1])], [], 3
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [1.0, math.nan], [-math.inf], [1.0, None], None, []]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in df.select(search.quantize("v", 64)).collect()]
    assert actual == [[32, -1], None, None, None, None, []]


def test_top_neighbours_matches_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW embeddings AS FROM '{data_root}/sf0.01/embeddings.parquet'"
    )
    expected = Counter(connection.sql(TOP_NEIGHBOURS_SQL).fetchall())
    assert collect_multiset(top_neighbours(spark, f"{data_root}/sf0.01")) == expected
