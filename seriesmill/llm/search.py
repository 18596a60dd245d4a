"""Exact top-k inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

A query's current k-th best score, divided by its norm and a bucket's maximum norm, gives the cosine
threshold for that bucket. If the threshold exceeds 1, the bucket is skipped. If it is high,
candidates are pruned by bounds on the query's largest coordinates; otherwise they are pruned by
norm. Exact inner products are computed for the remaining candidates.

Spark partitions the candidates into slabs by norm and the queries into blocks. Every block searches
the highest-norm slab first, and a query is shuffled to another slab only if that slab could still
improve its result.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    greatest,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seriesmill.cluster import materialize, materialize_and_count
from seriesmill.llm.frames import integer_divide
from seriesmill.operators.ordering import with_row_number

_BUCKET_ROWS, _QUERIES_AT_ONCE = 512, 1_024
_FOCUS_COORDINATES = 3

# Bounds are relaxed by this much so that floating-point rounding never prunes a valid candidate.
_TOLERANCE = 1e-7
_NO_SCORE = np.iinfo(np.int64).min
_SCORE_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(``scale`` * x) for each component, or null if any is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _within_angle(
    queries: np.ndarray, bucket: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of the bucket vectors that satisfy each query's focus coordinate bounds.

    All vectors must be normalized. The angle between two vectors is at least the difference
    between their angles to any coordinate axis.
    """
    max_angle = np.arccos(cosines)[:, None] + _TOLERANCE
    mask = np.ones((len(queries), len(bucket)), bool)
    for focus in np.argsort(-np.abs(queries))[:, :_FOCUS_COORDINATES].T:
        angle = np.arccos(queries[np.arange(len(queries)), focus].clip(-1, 1))[:, None]
        low, high = (
            np.cos((angle + delta).clip(0, np.pi)) for delta in (max_angle, -max_angle)
        )
        coordinates = bucket.T[focus]
        mask &= (coordinates >= low - _TOLERANCE) & (coordinates <= high + _TOLERANCE)
    return mask


class _TopK:
    """The top ``k`` scores and their ids for each query, sorted by descending score."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), _NO_SCORE)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_score = self.scores[query_idx, -1]
        kth_id = self.ids[query_idx, -1]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        changed = np.unique(query_idx[is_better])
        k = self.ids.shape[1]
        query_idx = np.r_[changed.repeat(k), query_idx[is_better]]
        ids = np.r_[self.ids[changed].ravel(), ids[is_better]]
        scores = np.r_[self.scores[changed].ravel(), scores[is_better]]
        order = np.lexsort((ids, ~scores, query_idx))
        best = order[np.searchsorted(query_idx[order], changed)[:, None] + np.arange(k)]
        self.ids[changed], self.scores[changed] = ids[best], scores[best]


class _Vectors(NamedTuple):
    """A batch of vectors stored as matrix rows, with their ids and norms."""

    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int, dtype: type) -> "_Vectors":
        matrix = np.zeros((len(table), dim), dtype)
        has_value = (
            np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
        # Treating a zero vector's norm as 1 is safe because it only loosens its bounds.
        return cls(
            table["vec_id"].to_numpy(), matrix, np.maximum(table["norm"].to_numpy(), 1)
        )

    def take(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(array[rows] for array in self))

    @property
    def directions(self) -> np.ndarray:
        return self.matrix / self.norms[:, None]


def _iter_candidates(
    queries: _Vectors, bucket: _Vectors, cosines: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, candidate mask) pairs after pruning by coordinate or by norm."""
    directions = queries.directions
    # Coordinate pruning pays off once the largest coordinate alone excludes half of all directions.
    is_selective = (cosines > 0) & (cosines**2 + (directions**2).max(axis=1) > 1)
    if len(query_idx := np.flatnonzero(is_selective & (cosines <= 1))):
        mask = _within_angle(
            directions[query_idx], bucket.directions, cosines[query_idx]
        )
        for i in np.flatnonzero(mask.any(axis=1)):
            yield query_idx[i : i + 1], mask[i]
    if len(query_idx := np.flatnonzero(~is_selective)):
        yield query_idx, bucket.norms >= cosines[query_idx].min() * bucket.norms[0]


def _search_buckets(
    queries: _Vectors, bounds: np.ndarray, slab: _Vectors, k: int, exclude_own: bool
) -> pa.Table:
    """Return each query's top ``k`` matches in the slab that score at least its lower bound."""
    top_k = _TopK(len(bounds), k)
    for start in range(0, len(slab.ids), _BUCKET_ROWS):
        bucket = slab.take(slice(start, start + _BUCKET_ROWS))
        thresholds = np.maximum(bounds, top_k.scores[:, -1])
        cosines = thresholds / (queries.norms * bucket.norms[0]) * (1 - _TOLERANCE)
        if (cosines > 1).all():
            break
        matches = []
        for query_idx, mask in _iter_candidates(queries, bucket, cosines):
            products = queries.matrix[query_idx] @ bucket.matrix[mask].T
            ids = bucket.ids[mask]
            is_match = products >= thresholds[query_idx, None]
            if exclude_own:
                is_match &= queries.ids[query_idx, None] != ids
            rows, columns = np.nonzero(is_match)
            matches.append(
                (query_idx[rows], ids[columns], products[is_match].astype(np.int64))
            )
        if matches:
            top_k.offer(*map(np.concatenate, zip(*matches)))
    filled = np.nonzero(top_k.scores != _NO_SCORE)
    columns = [queries.ids[filled[0]], top_k.ids[filled], top_k.scores[filled]]
    return pa.table(columns, schema=_SCORE_SCHEMA)


def _search_partition(
    block: pa.Table, slab: pa.Table, dim: int, k: int, exclude_own: bool
) -> pa.Table:
    # float64 multiplication is much faster, and is exact as long as every sum fits in 53 bits.
    max_score = math.prod(pc.max(table["norm"]).as_py() or 0 for table in (block, slab))
    dtype = np.float64 if max_score < 2**52 else np.int64
    sorted_slab = _Vectors.of(slab.sort_by("place"), dim, dtype)
    results = [_SCORE_SCHEMA.empty_table()]
    for start in range(0, len(block), _QUERIES_AT_ONCE):
        batch = block.slice(start, _QUERIES_AT_ONCE)
        queries = _Vectors.of(batch, dim, dtype)
        bounds = batch["bound"].to_numpy()
        results.append(_search_buckets(queries, bounds, sorted_slab, k, exclude_own))
    return pa.concat_tables(results)


def _with_norms(vectors: DataFrame) -> DataFrame:
    has_no_nulls = forall("vector", lambda x: x.isNotNull())
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    overflow = raise_error(
        format_string("the scores of vector %d overflow 64 bits", "vec_id")
    )
    return (
        vectors.filter(col("vec_id").isNotNull() & has_no_nulls)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", when(norm < 3e9, norm).otherwise(overflow))
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first).cast("long"), lit(last)))


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    part_numbers: int = 2_000_000,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored.
    ``exclude_own`` excludes the candidate with the same id as the query. Each task holds one slab
    and one block, each limited to roughly ``part_numbers`` vector components.

    Ties are broken by the smaller id. Rows with a null id, vector or component are dropped, and
    rows are deduplicated by id, keeping the lexicographically greatest vector. Short or empty
    vectors are zero-padded. A query with fewer than ``k`` candidates gets fewer results, possibly
    none. A vector whose scores could overflow raises an error.
    """
    queries, candidates = (materialize(_with_norms(df)) for df in (queries, candidates))
    sizes = [
        df.agg(F.count("*"), F.max(F.size("vector"))) for df in (queries, candidates)
    ]
    (query_count, candidate_count), max_dims = zip(*[size.first() for size in sizes])
    dim = max(max_dim or 1 for max_dim in max_dims)

    def rows_per_partition(count: int) -> int:
        """Size partitions to minimize replication while using all cores and fitting in a task."""
        rows_per_core = math.ceil(
            count / queries.sparkSession.sparkContext.defaultParallelism
        )
        return max(1, min(max(rows_per_core, _QUERIES_AT_ONCE), part_numbers // dim))

    num_blocks = max(1, math.ceil(query_count / rows_per_partition(query_count)))
    queries = queries.withColumn("block", pmod(xxhash64("vec_id"), num_blocks))
    slab_id = integer_divide(col("place") - 1, rows_per_partition(candidate_count))
    ranked_by_norm = with_row_number(candidates, [-col("norm"), "vec_id"], "place")
    slabs = materialize(ranked_by_norm.withColumn("slab", slab_id))

    def search(probes: DataFrame, target_slabs: DataFrame) -> DataFrame:
        replicated = target_slabs.withColumn("block", _explode_range(0, num_blocks - 1))
        grouped = [
            df.toDF(*df.columns).groupBy("slab", "block") for df in (probes, replicated)
        ]
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(
                lambda block, slab: _search_partition(block, slab, dim, k, exclude_own),
                from_arrow_schema(_SCORE_SCHEMA),
            )
        )

    unbounded = {"slab": lit(0).cast("long"), "bound": lit(_NO_SCORE)}
    first_pass = materialize(
        search(queries.withColumns(unbounded), slabs.filter("slab = 0"))
    )
    bounds = first_pass.groupBy(col("query_id").alias("vec_id")).agg(
        when(F.count("*") == k, F.min("score")).alias("bound")
    )
    remaining_slabs = slabs.filter("slab > 0")
    max_norms, remaining_count = materialize_and_count(
        remaining_slabs.groupBy("slab").agg(F.max("norm").alias("longest"))
    )
    if not remaining_count or not query_count:
        return _select_top_k(first_pass, k)
    bounded = materialize(
        queries.join(bounds, "vec_id", "left")
        .withColumn("bound", coalesce("bound", lit(_NO_SCORE)))
        .withColumn(
            "least_norm", col("bound") / greatest("norm", lit(1)) * (1 - _TOLERANCE)
        )
    )
    probes = bounded.withColumn("slab", _explode_range(1, remaining_count)).join(
        max_norms, "slab"
    )
    eligible = remaining_slabs.filter(
        col("norm") >= bounded.agg(F.min("least_norm")).first()[0]
    )
    return _select_top_k(
        first_pass.union(search(probes.filter("longest >= least_norm"), eligible)), k
    )
