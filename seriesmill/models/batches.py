"""Vectorized computation over batches of series, using flat NumPy arrays."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class SeriesBatch(NamedTuple):
    """Observations from multiple series, flattened and ordered by series and quarter."""

    lengths: np.ndarray
    owners: np.ndarray
    quarters: np.ndarray
    values: np.ndarray


def map_points(
    histories: DataFrame,
    extra_schema: str,
    compute: Callable[[SeriesBatch], dict[str, np.ndarray]],
) -> DataFrame:
    """Explode the output of ``quarters.collect_histories`` into one row per observation.

    Appends the columns returned by ``compute``, which ``extra_schema`` declares as a DDL string.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lengths = batch["quarters"].value_lengths().to_numpy()
            series_indices = np.repeat(np.arange(len(lengths)), lengths)
            quarters, values = (
                batch[name].flatten().to_numpy() for name in ("quarters", "values")
            )
            series_ids = batch["series_id"].take(series_indices)
            points = {"series_id": series_ids, "quarter": quarters, "value": values}
            yield pa.record_batch(
                points | compute(SeriesBatch(lengths, series_indices, quarters, values))
            )

    return histories.mapInArrow(
        process_batches,
        f"series_id string, quarter bigint, value double, {extra_schema}",
    )
