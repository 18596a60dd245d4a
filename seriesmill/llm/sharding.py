"""Partition ordered rows into contiguous shards, minimizing the size of the largest shard.

A distributed running total gives each row an offset, and shards may end only at group boundaries.
The minimum capacity is found by binary search, checking each candidate by filling shards greedily.
A check needs just one boundary per shard, so the boundaries stay in a sorted table and only small
pages around the split points are collected to the driver.
"""

import bisect
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, when

from seriesmill.cluster import materialize
from seriesmill.llm.frames import join_by_row_id, materialize_with_ids
from seriesmill.operators.ordering import with_running_totals

# A page spans _PAGE_GROUPS average-sized groups, capped at _WIDEST_PAGE positions. The cap also
# limits the number of boundaries per page.
_PAGE_GROUPS, _WIDEST_PAGE = 128, 1 << 20
_PAGES_AHEAD, _PAGES_KEPT = 16, 4_096


class Boundaries:
    """A paged index of group boundaries over a materialized table of ``start`` and ``end``."""

    def __init__(self, groups: DataFrame):
        self._groups = materialize(
            groups.filter(col("end") > col("start")).orderBy("start")
        )
        count, total, max_size = self._groups.agg(
            F.count("*"), F.max("end"), F.max(col("end") - col("start"))
        ).first()
        self.total = total or 0
        self.largest_group = max_size or 0
        self._width = (
            min(_PAGE_GROUPS * self.total // count, _WIDEST_PAGE) if count else 1
        )
        self._pages: dict[int, list[int]] = {}

    def _fetch(self, positions: Sequence[int]) -> None:
        if len(self._pages) > _PAGES_KEPT:
            self._pages.clear()
        pages = {position // self._width for position in positions} - self._pages.keys()
        spans = {page: (page * self._width, (page + 1) * self._width) for page in pages}
        overlaps = " OR ".join(
            f"start < {high} AND end > {low}" for low, high in spans.values()
        )
        groups = self._groups.filter(overlaps).collect()
        offsets = sorted({offset for group in groups for offset in group})
        for page, (low, high) in spans.items():
            first = bisect.bisect_right(offsets, low) - 1
            last = bisect.bisect_left(offsets, high)
            self._pages[page] = offsets[first : last + 1]

    def groups_above(self, size: int) -> list[tuple[int, int]]:
        """Collect (start, end) of groups larger than ``size`` (fewer than total / size rows)."""
        return self._groups.filter(col("end") - col("start") > size).collect()

    def around(self, position: int, stride: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before and at or after ``position``.

        A cache miss also prefetches pages at steps of ``stride``, which are likely to be read next.
        """
        if not 0 < position < self.total:
            return (0, 0) if position <= 0 else (self.total, self.total)
        if position // self._width not in self._pages:
            prefetch_offsets = (
                position + step * stride for step in range(_PAGES_AHEAD)
            )
            self._fetch(
                [offset for offset in prefetch_offsets if 0 <= offset < self.total]
            )
        page = self._pages[position // self._width]
        floor_idx = bisect.bisect_right(page, position) - 1
        return page[floor_idx], page[bisect.bisect_left(page, position)]


def find_min_capacity(boundaries: Boundaries, num_shards: int) -> int:
    """Return the minimum capacity at which ``num_shards`` greedily filled shards hold all rows."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for remaining in range(num_shards, 0, -1):
            if offset + remaining * capacity < boundaries.total:
                return False
            offset, _ = boundaries.around(offset + capacity, capacity)
        return offset == boundaries.total

    mean = -(-boundaries.total // num_shards)
    candidates = range(
        max(mean, boundaries.largest_group), mean + boundaries.largest_group + 1
    )
    return candidates[bisect.bisect_left(candidates, True, key=is_feasible)]


def _target_shard_size(
    span: range, num_shards: int, oversized: Sequence[tuple[int, int]]
) -> int:
    """Return the target size of the next shard, assuming each oversized group gets its own."""
    upcoming = sorted((start, end) for start, end in oversized if start in span)
    regular_size = len(span) - sum(end - start for start, end in upcoming)
    segment_size = upcoming[0][0] - span.start if upcoming else len(span)
    segment_shards = round(
        (num_shards - len(upcoming)) * segment_size / max(regular_size, 1)
    )
    return max(segment_size // max(segment_shards, 1), 1)


def find_split_points(
    boundaries: Boundaries, num_shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard after the first, so that none exceeds ``capacity``.

    ``capacity`` must be feasible. A split point can lie anywhere between the positions given by
    backward and forward greedy filling. Choosing the most balanced position in that range avoids
    underfilling the last shards, even when some groups need a dedicated shard.
    """
    earliest = [boundaries.total]
    for _ in range(num_shards - 1):
        earliest.append(boundaries.around(earliest[-1] - capacity, -capacity)[1])
    splits = [0]
    oversized = boundaries.groups_above(-(-boundaries.total // num_shards))
    for remaining in range(num_shards, 1, -1):
        shard_size = _target_shard_size(
            range(splits[-1], boundaries.total), remaining, oversized
        )
        target = splits[-1] + shard_size
        before, after = boundaries.around(target, shard_size)
        nearest = (
            before
            if splits[-1] < before and target - before <= after - target
            else after
        )
        latest, _ = boundaries.around(splits[-1] + capacity, capacity)
        splits.append(min(max(nearest, earliest[remaining - 1]), latest))
    return splits[1:]


def _shard_at(position: Column, splits: Sequence[int], first_shard: int = 0) -> Column:
    """Map a position to its shard by binary search, expressed as nested ``when`` clauses."""
    if not splits:
        return lit(first_shard)
    middle = len(splits) // 2
    right = _shard_at(position, splits[middle + 1 :], first_shard + middle + 1)
    left = _shard_at(position, splits[:middle], first_shard)
    return when(position < splits[middle], left).otherwise(right)


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both zero-based and consecutive.

    Rows are ordered by ``group``, then ``order``. Groups are never split, and the largest shard is
    as small as any contiguous partitioning allows. The rows of a very large group are still
    processed by multiple tasks.

    Nulls sort first and form one group. A ``size`` that is null or below 1 is treated as 1.
    Duplicate and tied rows get distinct slots. With too few groups, the trailing shards are empty.
    Empty input returns no rows. Existing ``shard`` and ``slot`` columns are overwritten, and all
    other columns pass through.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest(size.cast("long"), lit(1))
    indexed = materialize_with_ids(df, size=size, group=group, order=order)
    increments = {"end": col("size"), "rows": lit(1)}
    totals = with_running_totals(
        indexed.drop("row"), ["group", "order", "row_id"], increments
    )
    start = (col("end") - col("size")).alias("start")
    offsets = materialize(totals.select("row_id", "group", start, "end", "rows"))
    groups = offsets.groupBy("group").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    boundaries = Boundaries(groups.drop("group"))
    splits = find_split_points(
        boundaries, num_shards, find_min_capacity(boundaries, num_shards)
    )

    assigned = offsets.withColumn("shard", _shard_at(col("start"), splits))
    first_rows = assigned.groupBy("shard").agg(F.min("rows").alias("first_row"))
    slot = (col("rows") - col("first_row")).alias("slot")
    slots = assigned.join(broadcast(first_rows), "shard").select(
        "row_id", "shard", slot
    )
    return join_by_row_id(indexed, slots)


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
