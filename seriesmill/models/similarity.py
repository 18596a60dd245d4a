"""Approximate nearest neighbor search with locality-sensitive hashing (LSH), avoiding a cross join.

Correlation is the cosine similarity of standardized series, so random hyperplanes (Charikar, 2002)
hash correlated series to the same bucket. Economic series share common factors, and hyperplanes
through the origin would leave most of them on one side. They therefore pass through the centroid,
and oversized buckets are split again around their own centroid, unless they hold near-duplicates.

Buckets are partitioned into tiles of bounded size, and a task keeps only each series' best match in
its tile. Each series is then compared with the other tiles of its buckets, unless its match is too
close to improve on meaningfully. This early stopping keeps near-duplicates cheap to process.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seriesmill.cluster import (
    repartition_across_cores,
    materialize,
    materialize_and_count,
)
from seriesmill.functions.cells import round_for_comparison
from seriesmill.functions.evaluation import evaluate_once
from seriesmill.models.shapes import standardize_values, total
from seriesmill.operators.joins import salted_join
from seriesmill.operators.quarters import collect_complete_histories
from seriesmill.operators.ranking import last_per_key

# Minimum correlations at which a match is reported (REPORTED), the best match is found with
# probability TARGET_RECALL (SOUGHT), and the search stops early (UNBEATABLE).
REPORTED, SOUGHT, UNBEATABLE = 0.9, 0.95, 0.98
TARGET_RECALL = 0.98

BUCKET_ROWS, CROWDED_ROWS = 256, 1_024
TILE_ROWS = 2_048
_MIN_PLANES = 4

# Wider angles only arise when vectors are so similar that each has many matches above SOUGHT.
_MAX_ANGLE = math.pi / 4

_MATCH_SCHEMA = pa.schema(
    {"series_id": pa.string(), "similar_id": pa.string(), "correlation": "double"}
)


def _to_matrix(shapes: pa.Array) -> np.ndarray:
    return shapes.flatten().to_numpy().reshape(len(shapes), -1)


def _hyperplane_count(row_count: int) -> int:
    return max(1, math.ceil(math.log2(row_count / BUCKET_ROWS)))


def _assign_lsh_buckets(
    centered: np.ndarray, num_planes: int, *seed: int
) -> np.ndarray:
    """Hash centered vectors with random hyperplanes, made orthogonal to balance the buckets."""
    rng = np.random.default_rng([abs(part) for part in seed])
    dim = centered.shape[1]
    bases = np.linalg.qr(rng.standard_normal((math.ceil(num_planes / dim), dim, dim))).Q
    return (centered @ np.hstack(bases)[:, :num_planes] > 0) @ (
        1 << np.arange(num_planes)
    )


def _hash_table_count(centroid: np.ndarray, num_planes: int) -> int:
    """Return the number of hash tables needed for ``TARGET_RECALL`` around this centroid."""
    # The angle between matching vectors is wider measured from the centroid than from the origin.
    variance = max(1 - np.mean(centroid**2), 1 - SOUGHT)
    angle = min(math.acos(1 - (1 - SOUGHT) / variance), _MAX_ANGLE)
    collision_probability = (1 - angle / math.pi) ** num_planes
    return math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - collision_probability))


def _mean_shape_vector(dim: int) -> Column:
    return array(*[round_for_comparison(avg(col("shape")[i])) for i in range(dim)])


def _split_buckets(df: DataFrame, seed: int) -> DataFrame:
    """Rehash rows into sub-buckets using their bucket's ``size`` and ``centre`` columns."""

    @arrow_udf("bigint")
    def rehash(
        shapes: pa.Array, centroids: pa.Array, sizes: pa.Array, buckets: pa.Array
    ) -> pa.Array:
        centered = _to_matrix(shapes) - _to_matrix(centroids)
        hashes = np.zeros(len(shapes), np.int64)
        for rows in pd.Series(hashes).groupby(buckets.to_numpy()).indices.values():
            size = sizes[rows[0]].as_py()
            bucket = buckets[rows[0]].as_py()
            hashes[rows] = _assign_lsh_buckets(
                centered[rows], _hyperplane_count(size), seed, bucket
            )
        return pa.array(hashes)

    sub_bucket = xxhash64("bucket", rehash("shape", "centre", "size", "bucket"))
    return df.select("series_id", "shape", sub_bucket.alias("bucket"))


def assign_lsh_buckets(shapes: DataFrame, seed: int = 1) -> DataFrame:
    """Return one row per series and hash table, with the assigned ``bucket``."""
    shapes, series_count = materialize_and_count(shapes)
    if not series_count:
        return shapes.withColumn("bucket", lit(0))
    dim = len(shapes.first().shape)
    num_planes = max(_MIN_PLANES, _hyperplane_count(series_count))
    centroid = np.array(shapes.agg(_mean_shape_vector(dim)).first()[0])
    num_tables = _hash_table_count(centroid, num_planes)

    @arrow_udf("array<bigint>")
    def hash_shapes(shapes: pa.Array) -> pa.Array:
        centered = _to_matrix(shapes) - centroid
        hashes = [
            _assign_lsh_buckets(centered, num_planes, seed, i) + (i << num_planes)
            for i in range(num_tables)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(shapes) + 1) * num_tables, np.ravel(hashes, "F")
        )

    hashed = materialize(shapes.withColumn("buckets", hash_shapes("shape")))
    parts = [hashed.select("series_id", "shape", explode("buckets").alias("bucket"))]
    mean_correlation = total(transform("centre", lambda value: value * value)) / dim
    while True:
        oversized, oversized_count = materialize_and_count(
            parts[-1]
            .groupBy("bucket")
            .agg(count("*").alias("size"), _mean_shape_vector(dim).alias("centre"))
            .filter((col("size") > CROWDED_ROWS) & (mean_correlation < UNBEATABLE))
        )
        if not oversized_count:
            return reduce(DataFrame.unionByName, parts)
        rows_to_split = salted_join(parts[-1], oversized, ["bucket"], is_short=True)
        rehashed = materialize(_split_buckets(rows_to_split, seed))
        parts[-1:] = (
            salted_join(parts[-1], oversized, ["bucket"], "left_anti", is_short=True),
            rehashed,
        )


def _find_best_matches_in_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    query_matrix, candidate_matrix = (
        _to_matrix(table["shape"].combine_chunks()) for table in (queries, candidates)
    )
    correlations = query_matrix @ candidate_matrix.T / query_matrix.shape[1]
    self_indices = pc.index_in(
        queries["series_id"], candidates["series_id"].combine_chunks()
    )
    correlations[
        self_indices.is_valid().to_numpy(), self_indices.drop_null().to_numpy()
    ] = -1.0
    neighbor_ids = candidates["series_id"].take(correlations.argmax(axis=1))
    max_correlations = np.minimum(correlations.max(axis=1), 1.0)
    return pa.table(
        [queries["series_id"], neighbor_ids, max_correlations], schema=_MATCH_SCHEMA
    )


def _with_tile_count(
    df: DataFrame, reference_df: DataFrame, count_col: str, tile_rows: int
) -> DataFrame:
    """Add ``count_col``, the number of tiles needed for the same bucket in ``reference_df``."""
    tile_counts = reference_df.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias(count_col)
    )
    return salted_join(df, tile_counts, ["bucket"])


def _hash_tile_index(count_col: str) -> Column:
    return pmod(xxhash64("series_id", "bucket"), col(count_col))


def _explode_tile_indices(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _search_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Match each query row (``seeks``) to the best candidate (``sought``) in its group."""
    matches = (
        repartition_across_cores(df, *keys)
        .groupBy(*keys)
        .applyInArrow(
            lambda group: _find_best_matches_in_tile(
                group.filter(group["seeks"]), group.filter(group["sought"])
            ),
            from_arrow_schema(_MATCH_SCHEMA),
        )
    )
    return matches.filter(col("correlation") >= REPORTED)


def _with_search_flags(df: DataFrame, seeks: bool, sought: bool) -> DataFrame:
    return df.withColumns({"seeks": lit(seeks), "sought": lit(sought)})


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return last_per_key(matches, ["series_id"], ["correlation", "similar_id"])


def _search_buckets_exhaustively(
    queries: DataFrame, candidates: DataFrame, tile_rows: int
) -> DataFrame:
    """Compare each bucket's queries, in batches of bounded size, with all of its tiles."""
    query_rows = (
        _with_tile_count(queries, queries, "teams", tile_rows)
        .withColumn("team", _hash_tile_index("teams"))
        .withColumn("tile", _explode_tile_indices("tiles"))
    )
    candidate_rows = _with_tile_count(candidates, queries, "teams", tile_rows)
    candidate_rows = _with_search_flags(
        candidate_rows.withColumn("team", _explode_tile_indices("teams")),
        seeks=False,
        sought=True,
    )
    combined = _with_search_flags(query_rows, seeks=True, sought=False).unionByName(
        candidate_rows
    )
    return _search_groups(combined, "bucket", "tile", "team")


def find_nearest_neighbors(
    shapes: DataFrame, tile_rows: int = TILE_ROWS, seed: int = 1
) -> DataFrame:
    """Find the most correlated neighbor of each standardized ``shape``, as ``similar_id``."""
    bucketed = assign_lsh_buckets(shapes, seed)
    candidates = _with_tile_count(bucketed, bucketed, "tiles", tile_rows)
    candidates = candidates.withColumn("tile", _hash_tile_index("tiles"))
    tile_matches = _search_groups(
        _with_search_flags(candidates, seeks=True, sought=True), "bucket", "tile"
    )
    initial_matches = materialize(_select_best_matches(tile_matches))

    near_duplicates = initial_matches.filter(col("correlation") >= UNBEATABLE)
    queries, query_count = materialize_and_count(
        candidates.filter(col("tiles") > 1).join(
            near_duplicates, "series_id", "left_anti"
        )
    )
    if not query_count:
        return initial_matches
    return _select_best_matches(
        initial_matches.union(
            _search_buckets_exhaustively(queries, candidates, tile_rows)
        )
    )


def find_similar_series(
    series: DataFrame, first_year: int = 2013, last_year: int = 2018
) -> DataFrame:
    """Match gap-free series by the correlation of their quarter-over-quarter differences."""
    num_differences = array_size("values") - 1
    differences = zip_with(
        F.slice("values", 2, num_differences),
        F.slice("values", 1, num_differences),
        lambda current, previous: round_for_comparison(current - previous),
    )
    histories = collect_complete_histories(series, first_year, last_year)
    return find_nearest_neighbors(
        standardize_values(histories.withColumn("values", evaluate_once(differences)))
    )
