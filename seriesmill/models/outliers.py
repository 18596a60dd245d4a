"""Per-series outlier detection using iterative sigma clipping."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesmill.functions.calendar import quarter_period, quarter_year
from seriesmill.models.batches import SeriesBatch, map_points
from seriesmill.operators.quarters import collect_histories

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_TOLERANCE = 1e-12


def _sigma_clip(batch: SeriesBatch, z_threshold: float) -> dict[str, np.ndarray]:
    removed_in = np.zeros(len(batch.values), np.int32)
    z_scores = np.zeros(len(batch.values))
    active = np.arange(len(batch.values))
    for iteration in count(1):
        series_indices = batch.owners[active]
        values = batch.values[active]
        counts = np.bincount(series_indices)[series_indices]
        deviation = (
            values - np.bincount(series_indices, values)[series_indices] / counts
        )
        stddev = np.sqrt(
            np.bincount(series_indices, deviation**2)[series_indices]
            / np.maximum(counts - 1, 1)
        )
        is_outlier = np.abs(deviation) > z_threshold * stddev * (1 + _TOLERANCE)
        if not is_outlier.any():
            return {"removed_in": removed_in, "z_score": z_scores}
        removed_in[active[is_outlier]] = iteration
        z_scores[active[is_outlier]] = deviation[is_outlier] / stddev[is_outlier]
        active = active[
            ~is_outlier & np.isin(series_indices, series_indices[is_outlier])
        ]


def find_outliers(series: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return quarterly values more than ``z_threshold`` standard deviations from the series mean.

    Mean and standard deviation are recomputed after each iteration, because one misplaced decimal
    point can mask another. All iterations for a series run in one task, so one shuffle is enough.
    """
    points = map_points(
        collect_histories(series),
        "removed_in int, z_score double",
        lambda batch: _sigma_clip(batch, z_threshold),
    )
    return points.filter(col("removed_in") > 0).select(
        "series_id",
        quarter_year(col("quarter")).alias("year"),
        quarter_period(col("quarter")).alias("period"),
        "value",
        "removed_in",
        "z_score",
    )
