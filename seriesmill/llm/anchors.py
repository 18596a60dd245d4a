"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor points algorithm.

Anchors are the codewords of a covering code (Afrati et al., 2012): every bit string has a *home*
anchor within the covering radius. Each string is replicated to every anchor within that radius plus
the threshold, so by the triangle inequality it reaches the home anchor of each of its neighbours.
The strings whose home is a given anchor are its *residents*.

A single code over all 64 bits would replicate each fingerprint thousands of times. Instead, the
bits are split into sections, each with its own code and share of the threshold: two fingerprints
within distance 4 differ in at most 1 of the first 24 bits, at most 1 of the next 24, or none of the
last 16. This gives a replication factor of 39 with no false negatives.

The set of anchors is fixed, so the rows per anchor grow with the corpus. For hot anchors, bit
positions are assigned round-robin to five interleaved *bands*. Four differing bits leave at least
one band identical, so only fingerprints that match on a band are compared. This keeps about 1% of
the pairs and needs no additional shuffle.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from seriesmill.llm.batches import find_group_starts, rebatch_by_group
from seriesmill.llm.components import EDGE_SCHEMA, build_star_edges, union_sets
from seriesmill.llm.frames import join_lookup

_BATCH_ROWS = 50_000

# Maximum section width; the remaining high bits of an anchor ID hold the section index.
_MAX_SECTION_BITS = 56

# Section values shared by at most this many fingerprints are ignored when estimating anchor sizes.
# Only a few hundred values map to each anchor, so rare values cannot cause significant skew.
_RARE = 16

# Up to this many residents, brute-force comparison is cheaper than sorting by band.
_FEW_RESIDENTS = 64


@dataclass(frozen=True)
class Section:
    """A contiguous bit range of a fingerprint, with its own distance threshold and covering code.

    With a nonzero threshold, the code is the length-15 Hamming code with the remaining bits
    unconstrained, and has covering radius 1. With a zero threshold, every value is an anchor.
    """

    shift: int
    bits: int
    threshold: int

    @property
    def radius(self) -> int:
        return min(self.threshold, 1)

    @property
    def _parity_masks(self) -> list[int]:
        num_checks = min(4, (self.bits + 1).bit_length() - 1) * self.radius
        positions = range(1, 1 << num_checks)
        return [
            sum(1 << (pos - 1) for pos in positions if pos >> check & 1)
            for check in range(num_checks)
        ]

    def _steps_by_syndrome(self) -> list[list[int]]:
        """Return the XOR masks that reach in-range anchors per syndrome, fewest bit flips first."""
        parity_masks = self._parity_masks
        xor_masks = [[] for _ in range(1 << len(parity_masks))]
        for num_flips in range(self.radius + self.threshold + 1):
            for positions in itertools.combinations(range(self.bits), num_flips):
                xor_mask = sum(1 << pos for pos in positions)
                parities = [(xor_mask & mask).bit_count() % 2 for mask in parity_masks]
                xor_masks[
                    sum(parity << check for check, parity in enumerate(parities))
                ].append(xor_mask)
        return xor_masks

    def value(self, fingerprint: Column) -> Column:
        left_aligned = shiftleft(fingerprint, 64 - self.shift - self.bits)
        return shiftrightunsigned(left_aligned, 64 - self.bits)

    def steps(self, value: Column) -> Column:
        """Return the XOR masks that map ``value`` to each of its anchors, home anchor first."""
        syndrome = lit(0)
        for check, mask in enumerate(self._parity_masks):
            syndrome += bit_count(value.bitwiseAND(mask)) % 2 * (1 << check)
        mask_literals = [
            ", ".join(f"{xor_mask}L" for xor_mask in xor_masks)
            for xor_masks in self._steps_by_syndrome()
        ]
        return array(*[expr(f"array({literals})") for literals in mask_literals])[
            syndrome
        ]


def plan_sections(max_distance: int) -> list[Section]:
    """Split the bits so that any pair within ``max_distance`` meets some section's threshold."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    num_fuzzy, num_exact = divmod(max_distance + 1, 2)
    thresholds = [1] * num_fuzzy + [0] * num_exact
    # A section that tolerates a differing bit needs more bits to be equally selective.
    cumulative_weights = [
        0,
        *itertools.accumulate(2 + threshold for threshold in thresholds),
    ]
    bounds = [64 * weight // cumulative_weights[-1] for weight in cumulative_weights]
    widths = [
        min(end - start, _MAX_SECTION_BITS) for start, end in itertools.pairwise(bounds)
    ]
    return list(map(Section, bounds, widths, thresholds))


def _explode_anchors(
    values: DataFrame, sections: list[Section], passthrough_column: str
) -> DataFrame:
    """Explode each (``section``, ``value``) row into one row per in-range ``anchor``."""
    section_index = col("section")
    value = col("value")
    xor_masks = coalesce(
        *[
            when(section_index == i, section.steps(value))
            for i, section in enumerate(sections)
        ]
    )
    anchor = value.bitwiseXOR(col("step")).bitwiseOR(
        shiftleft(section_index.cast("long"), _MAX_SECTION_BITS)
    )
    return values.select("*", posexplode(xor_masks).alias("nearness", "step")).select(
        anchor.alias("anchor"),
        (col("nearness") == 0).alias("at_home"),
        passthrough_column,
    )


def _assign_tiles(
    fingerprints: DataFrame, sections: list[Section], tile_rows: int
) -> DataFrame:
    """Replicate fingerprints to their anchors, splitting each hot anchor into a grid of tiles.

    Residents are hashed to grid rows, and all of the anchor's fingerprints to grid columns.
    """
    section_values = array(*[section.value(col("fingerprint")) for section in sections])
    values = fingerprints.select(
        "fingerprint", posexplode(section_values).alias("section", "value")
    )
    frequent_values = (
        values.groupBy("section", "value").count().filter(col("count") > _RARE)
    )
    resident_count = F.sum(when(col("at_home"), col("count")))
    grids = (
        _explode_anchors(frequent_values, sections, "count")
        .groupBy("anchor")
        .agg(
            F.sum("count").alias("matches"),
            ceil(resident_count / tile_rows).alias("height"),
        )
        .withColumn("width", ceil(col("matches") / tile_rows))
        .filter(col("width") > 1)
    )
    replicated = join_lookup(
        _explode_anchors(values, sections, "fingerprint"), grids, "anchor", "left"
    )

    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    grid_row = pmod(xxhash64("fingerprint"), height)
    grid_column = pmod(F.hash("fingerprint"), width)
    column_tiles = sequence(grid_column, grid_column + (height - 1) * width, width)
    row_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    spans_row = col("at_home") & (width > 1)
    tiles = when(spans_row, array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    is_resident = col("at_home") & (floor(col("tile") / width) == grid_row)
    return replicated.withColumn("tile", explode(tiles)).select(
        "anchor", "tile", is_resident.alias("is_resident"), "fingerprint"
    )


def _iter_sorted_runs(
    rows: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted row indices and run start offsets; neighbours in a tile share at least one run.

    The sorts are stable, so residents stay ahead of non-residents.
    """
    starts = find_group_starts(rows, ["anchor", "tile"])
    tile_ids = np.arange(len(starts)).repeat(np.diff(starts, append=len(rows)))
    is_hot = (
        np.bincount(tile_ids, rows["is_resident"].to_numpy())[tile_ids] > _FEW_RESIDENTS
    )
    bits = rows["fingerprint"].to_numpy().view(np.uint64)
    num_bands = max_distance + 1
    band_masks = [
        sum(1 << pos for pos in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    for is_selected, band_mask in [
        (~is_hot, 0),
        *((is_hot, band_mask) for band_mask in band_masks),
    ]:
        if len(order := np.flatnonzero(is_selected)):
            band_values = bits & np.uint64(band_mask)
            order = order[np.lexsort((band_values[order], tile_ids[order]))]
            keys = pa.table({"tile": tile_ids[order], "teeth": band_values[order]})
            yield order, find_group_starts(keys, keys.column_names)


def _iter_candidate_pairs(
    rows: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with the residents preceding it in its runs, one resident per iteration."""
    for order, starts in _iter_sorted_runs(rows, max_distance):
        is_resident = rows["is_resident"].to_numpy()[order]
        left = np.arange(len(order))
        right = np.repeat(starts, np.diff(starts, append=len(order)))
        while (has_candidate := (right < left) & is_resident[right]).any():
            left = left[has_candidate]
            right = right[has_candidate]
            yield order[left], order[right]
            right += 1


def _link_tiles(rows: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Connect each row to its tile's residents within ``max_distance``, vectorized across tiles.

    Residents must be sorted first within each tile.
    """
    fingerprints = rows["fingerprint"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    pending_edges, num_pending = [], 0
    for left, right in _iter_candidate_pairs(rows, max_distance):
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        edges = node_indices[np.stack([left[is_match], right[is_match]])]
        pending_edges.append(edges[:, roots[edges[0]] != roots[edges[1]]])
        num_pending += pending_edges[-1].shape[1]
        if num_pending >= len(nodes):
            union_sets(roots, *np.concatenate(pending_edges, axis=1))
            pending_edges, num_pending = [], 0
    if pending_edges:
        union_sets(roots, *np.concatenate(pending_edges, axis=1))
    return build_star_edges(nodes, roots)


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 8_192
) -> DataFrame:
    """Return edges (``node``, ``root``) that connect fingerprints within ``max_distance``.

    Only direct or transitive matches are connected. ``fingerprints`` must contain distinct
    ``fingerprint`` values. Each task emits a spanning forest rather than all matching pairs, and
    compares roughly ``tile_rows`` by ``tile_rows`` fingerprints per tile.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, ["anchor", "tile"], _BATCH_ROWS):
            yield _link_tiles(rows, max_distance)

    return (
        _assign_tiles(fingerprints, plan_sections(max_distance), tile_rows)
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile", desc("is_resident"))
        .mapInArrow(link_partition, EDGE_SCHEMA)
    )
