"""Rebatch a task's Arrow input to keep memory usage bounded."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(
    texts: pa.Array, max_bytes: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield consecutive slices covering ``texts``; a text over ``max_bytes`` gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = int(np.clip(byte_limit_stop, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive ``items``, yielding each batch once its size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def find_group_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Return the start index of each run of equal integer ``keys``."""
    columns = [rows[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(np.r_[True, key_changed])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str], target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` to about ``target_rows`` rows without splitting groups."""
    remainder = None
    for buffered in batch_by_size(filter(len, batches), len, target_rows):
        rows = pa.Table.from_batches(
            remainder.to_batches() + buffered if remainder else buffered
        )
        last_group_start = find_group_starts(rows, keys)[-1]
        if last_group_start:
            yield rows.slice(0, last_group_start)
        remainder = rows.slice(last_group_start)
    if remainder:
        yield remainder
