"""Hodrick-Prescott filter for quarterly series with gaps.

The trend's second difference (``bend``) is linear across a gap, so it only needs to be solved for
at observed quarters, as in Reinsch (1967) for smoothing splines. The resulting system is
pentadiagonal and stays well conditioned regardless of gap length.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, explode, lit, sequence, when

from seriesmill.functions.calendar import quarter_period, quarter_year
from seriesmill.models.batches import SeriesBatch, map_points
from seriesmill.operators.quarters import collect_histories

QUARTERLY_SMOOTHING = 1600.0


def _fit_trend(
    bands: tuple[np.ndarray, np.ndarray, np.ndarray],
    rhs: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Solve a symmetric pentadiagonal system over each series' interior points; endpoints are 0.

    Elimination is vectorized across series: step k processes the k-th point of every series.
    """
    diagonal, off_diag1, off_diag2 = (band.copy() for band in bands)
    rhs, solution = rhs.copy(), np.zeros(len(rhs) + 1)
    starts = np.cumsum(lengths) - lengths
    rows_by_step = [starts[lengths > k + 1] + k for k in range(1, lengths.max() - 1)]
    for k, rows in enumerate(rows_by_step):
        if k >= 2:
            factor = off_diag2[rows - 2] / diagonal[rows - 2]
            diagonal[rows] -= factor * off_diag2[rows - 2]
            rhs[rows] -= factor * rhs[rows - 2]
        if k >= 1:
            factor = off_diag1[rows - 1] / diagonal[rows - 1]
            diagonal[rows] -= factor * off_diag1[rows - 1]
            off_diag1[rows] -= factor * off_diag2[rows - 1]
            rhs[rows] -= factor * rhs[rows - 1]
    for rows in reversed(rows_by_step):
        known_terms = (
            off_diag1[rows] * solution[rows + 1] + off_diag2[rows] * solution[rows + 2]
        )
        solution[rows] = (rhs[rows] - known_terms) / diagonal[rows]
    return solution[:-1]


def _fit(batch: SeriesBatch, smoothing: float) -> dict[str, np.ndarray]:
    """Solve (R + smoothing Q'Q) bend = Q'values, then level = values - smoothing Q bend.

    Q computes the change in slope at each point. R is the Gram matrix of the hat basis functions,
    each of which is 1 at one observed quarter and 0 at the adjacent observed quarters.
    """

    def lead(values: np.ndarray) -> np.ndarray:
        return np.roll(values, -1)

    has_next = np.append(np.diff(batch.owners) == 0, False)
    span = np.where(has_next, lead(batch.quarters) - batch.quarters, 1)
    forward = has_next / span
    backward = np.roll(forward, 1)
    central = -(forward + backward)

    def slope_change(values: np.ndarray) -> np.ndarray:
        return forward * (lead(values) - values) + backward * (
            np.roll(values, 1) - values
        )

    gram_term = (2 * span**2 + 1) / (6 * span)
    bands = (
        gram_term
        + np.roll(gram_term, 1)
        + smoothing * (backward**2 + central**2 + forward**2),
        (span**2 - 1) / (6 * span) + smoothing * forward * (central + lead(central)),
        smoothing * forward * lead(forward),
    )
    second_diff = _fit_trend(bands, slope_change(batch.values), batch.lengths)
    level = batch.values - smoothing * slope_change(second_diff)
    return {
        "span": span,
        "level": level,
        "bend": second_diff,
        "next_level": lead(level),
        "next_bend": lead(second_diff),
    }


def hodrick_prescott(
    series: DataFrame, smoothing: float = QUARTERLY_SMOOTHING
) -> DataFrame:
    """Compute the ``trend`` for every quarter from each series' first observation to its last.

    Series with fewer than three quarterly observations are dropped.
    """
    knots = map_points(
        collect_histories(series).filter(array_size("quarters") >= 3),
        "span bigint, level double, bend double, next_level double, next_bend double",
        lambda batch: _fit(batch, smoothing),
    )
    span, offset = col("span"), col("past")
    remaining = span - offset
    quarter = col("quarter") + offset
    left_term = remaining * (
        col("level") + col("bend") * (remaining * remaining - span * span) / 6
    )
    right_term = offset * (
        col("next_level") + col("next_bend") * (offset * offset - span * span) / 6
    )
    return knots.withColumn("past", explode(sequence(lit(0), span - 1))).select(
        "series_id",
        quarter_year(quarter).alias("year"),
        quarter_period(quarter).alias("period"),
        when(offset == 0, col("value")).alias("value"),
        ((left_term + right_term) / span).alias("trend"),
    )
