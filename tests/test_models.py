"""Tests for models and estimates, validated against direct calculation or held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from seriesmill.models.clusters import cluster_shapes
from seriesmill.models.forecast import forecast_year
from seriesmill.models.outliers import find_outliers
from seriesmill.models.revision_risk import predict_revisions
from seriesmill.models.shapes import standardize_values
from seriesmill.models.similarity import assign_lsh_buckets, find_nearest_neighbors
from seriesmill.models.trend import hodrick_prescott
from seriesmill.operators.cleaning import parse_valid_lines
from seriesmill.plans import catalog, models
from seriesmill.plans.revisions import NEW_RELEASES_FROM
from seriesmill.plans.shared_sql import QUARTERLY_SERIES_SQL, USABLE_LINES_SQL
from seriesmill.sources.datasets import load
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

INDEX_POINTS_SQL = f"""(
    SELECT * FROM {QUARTERLY_SERIES_SQL} JOIN series_catalog USING (series_id)
    WHERE duration_code = 'IX')"""


@pytest.fixture
def dataset(data_root) -> str:
    return str(data_root / "sf0.01")


def create_series_df(spark, series_by_id: dict[str, dict[int, float]]):
    rows = [
        (series_id, quarter // 4, f"Q0{quarter % 4 + 1}", float(value))
        for series_id, series in series_by_id.items()
        for quarter, value in series.items()
    ]
    return create_df(
        spark, rows, "series_id string, year bigint, period string, value double"
    )


def load_contiguous_series(dataset: str, points_sql: str) -> dict[str, np.ndarray]:
    sql = f"""SELECT series_id, list(value ORDER BY quarter) FROM {points_sql}
              WHERE year BETWEEN 2013 AND 2018 GROUP BY series_id HAVING count(*) = 24"""
    return {
        series_id: np.array(values)
        for series_id, values in collect_rows(run_sql(dataset, sql))
    }


def compute_dense_trend(series_id: str, series: dict[int, float]) -> list[tuple]:
    quarters = range(min(series), max(series) + 1)
    identity = np.eye(len(quarters))
    selection_matrix = identity[[quarter in series for quarter in quarters]]
    design_matrix = np.vstack([selection_matrix, 40 * np.diff(identity, 2, axis=0)])
    targets = [series[quarter] for quarter in sorted(series)] + [0] * (
        len(quarters) - 2
    )
    trend = np.linalg.lstsq(design_matrix, targets)[0]
    return [
        (series_id, quarter // 4, f"Q0{quarter % 4 + 1}", series.get(quarter), level)
        for quarter, level in zip(quarters, trend, strict=True)
    ]


def assert_nearest_neighbor_recall(
    neighbors_df, series_by_id: dict[str, np.ndarray]
) -> None:
    index_by_id = {series_id: index for index, series_id in enumerate(series_by_id)}
    exact_corr = np.corrcoef(list(series_by_id.values()))
    np.fill_diagonal(exact_corr, -1)
    neighbor_corr = np.full(len(series_by_id), -1.0)
    for series_id, neighbor_id, correlation in collect_rows(neighbors_df):
        assert neighbor_corr[index_by_id[series_id]] == -1 and correlation >= 0.9
        assert correlation == pytest.approx(
            exact_corr[index_by_id[series_id], index_by_id[neighbor_id]], abs=1e-9
        )
        neighbor_corr[index_by_id[series_id]] = correlation
    max_corr = exact_corr.max(axis=1)
    assert (neighbor_corr >= max_corr - 0.02)[max_corr >= 0.95].mean() >= 0.9


def test_trend_matches_least_squares_solution_across_gaps(spark):
    rng = random.Random(5)
    series_by_id = {
        f"S{size}": {
            q: rng.uniform(50, 150) for q in rng.sample(range(-9, end_quarter), size)
        }
        for size, end_quarter in [
            (3, -6),
            (4, 200),
            (5, 9),
            (40, 40),
            (120, 111),
            (150, 400),
        ]
    }
    expected = [
        row
        for series_id, series in series_by_id.items()
        for row in compute_dense_trend(series_id, series)
    ]
    short_series = {"SHORT": {0: 1.0, 5: 2.0}}
    assert_same_rows(
        hodrick_prescott(create_series_df(spark, series_by_id | short_series)),
        expected,
        1e-7,
    )


def test_trend_preserves_linear_series_across_large_gaps(spark):
    linear_series = {
        quarter: 3 + quarter / 8 for quarter in (0, 1, 2, 8000, 8001, 30_000)
    }
    trend_df = hodrick_prescott(
        create_series_df(spark, {"LINE": linear_series})
    ).orderBy("year", "period")
    assert trend_df.toArrow()["trend"].to_numpy() == pytest.approx(
        3 + np.arange(30_001) / 8, abs=1e-7
    )


def test_series_trend_matches_dense_solution(spark, mixed_dataset):
    sql = f"""SELECT series_id, map(list(quarter), list(value)) FROM {INDEX_POINTS_SQL}
              GROUP BY series_id HAVING count(*) >= 3"""
    series_rows = collect_rows(run_sql(mixed_dataset, sql))
    expected = [
        row
        for series_id, series in series_rows
        for row in compute_dense_trend(series_id, dict(series))
    ]
    assert_same_rows(models.series_trend(spark, mixed_dataset), expected, 1e-7)


def test_sigma_clipping_finds_masked_outliers_and_keeps_values_at_threshold(spark):
    series_by_id = {
        "NESTED": dict(enumerate([1e9, 1e6, 1e3, *[0, 1] * 20])),
        "ON_THE_LIMIT": dict(enumerate([-0.7, 0.7, *[0] * 17])),
        "FLAT": dict.fromkeys(range(30), 0.1),
        "ALONE": {0: 5},
    }
    outliers_df = find_outliers(create_series_df(spark, series_by_id)).select(
        "series_id", "value", "removed_in"
    )
    assert_same_rows(
        outliers_df, [("NESTED", 1e9, 1), ("NESTED", 1e6, 2), ("NESTED", 1e3, 3)]
    )


def test_approx_similar_series_recall(spark, dataset):
    series_by_id = load_contiguous_series(dataset, QUARTERLY_SERIES_SQL)
    diffs_by_id = {
        series_id: np.diff(series).round(6)
        for series_id, series in series_by_id.items()
    }
    nonconstant_diffs = {
        series_id: diffs
        for series_id, diffs in diffs_by_id.items()
        if np.ptp(diffs) > 0
    }
    assert_nearest_neighbor_recall(
        models.approx_similar_series(spark, dataset), nonconstant_diffs
    )


def test_finds_neighbors_across_tiles_of_skewed_buckets(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(100, 23))
    noisy_copies = originals + rng.normal(scale=0.25, size=originals.shape)
    duplicates = np.tile(rng.normal(size=23), (100, 1))
    series_by_id = {
        f"S{n}": series
        for n, series in enumerate(np.vstack([originals, noisy_copies, duplicates]))
    }
    rows = [
        (series_id, series.tolist()) for series_id, series in series_by_id.items()
    ] + [("FLAT", [1.0] * 23)]
    standardized_df = standardize_values(
        create_df(spark, rows, "series_id string, values array<double>")
    )
    assert_nearest_neighbor_recall(
        find_nearest_neighbors(standardized_df, tile_rows=4), series_by_id
    )


def generate_factor_series(
    num_series: int, correlation: float, num_factors: int
) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(num_factors, 23))
    factors = (factors / factors.std(axis=1, keepdims=True))[
        np.arange(num_series) % num_factors
    ]
    values = correlation**0.5 * factors + (1 - correlation) ** 0.5 * rng.normal(
        size=factors.shape
    )
    return {f"S{index}": series for index, series in enumerate(values)}


def create_standardized_df(spark, series_by_id: dict[str, np.ndarray]):
    return standardize_values(
        create_df(spark, series_by_id.items(), "series_id string, values array<double>")
    )


@pytest.mark.parametrize(("correlation", "factors"), [(0.5, 1), (0.8, 5)])
def test_lsh_comparisons_stay_subquadratic_with_common_factors(
    spark, correlation, factors
):
    def count_comparisons(num_series: int) -> int:
        bucketed_df = assign_lsh_buckets(
            create_standardized_df(
                spark, generate_factor_series(num_series, correlation, factors)
            )
        )
        return sum(
            size**2 for _, size in collect_rows(bucketed_df.groupBy("bucket").count())
        )

    assert count_comparisons(60_000) < 25 * count_comparisons(6_000)


@pytest.mark.parametrize(("correlation", "factors"), [(0.8, 1), (0.85, 3), (0.97, 1)])
def test_finds_neighbors_among_series_with_common_factors(spark, correlation, factors):
    series_by_id = generate_factor_series(8_000, correlation, factors)
    assert_nearest_neighbor_recall(
        find_nearest_neighbors(create_standardized_df(spark, series_by_id)),
        series_by_id,
    )


def test_clusters_are_compact_and_converged(spark, dataset):
    series_by_id = load_contiguous_series(dataset, INDEX_POINTS_SQL)
    series_ids, labels, distances = zip(
        *collect_rows(models.series_clusters(spark, dataset)), strict=True
    )
    assert sorted(series_ids) == sorted(
        series_id for series_id, series in series_by_id.items() if np.ptp(series) > 0
    )
    assert set(labels) <= set(range(8))
    features = np.array(
        [
            (series_by_id[series_id] - series_by_id[series_id].mean())
            / series_by_id[series_id].std()
            for series_id in series_ids
        ]
    )
    centroids = {
        label: features[np.equal(labels, label)].mean(axis=0) for label in set(labels)
    }
    assigned_distances = np.linalg.norm(
        features - [centroids[label] for label in labels], axis=1
    )
    min_distances = np.min(
        [
            np.linalg.norm(features - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert distances == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= min_distances + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_series_than_clusters(spark):
    quarters = range(2013 * 4, 2019 * 4)
    excluded_series = {
        "FLAT": dict.fromkeys(quarters, 1),
        "BROKEN": {q: q for q in quarters[1:]},
    }
    assert cluster_shapes(create_series_df(spark, excluded_series)).isEmpty()
    single_valid_df = create_series_df(
        spark, excluded_series | {"ALONE": {q: q for q in quarters}}
    )
    assert_same_rows(cluster_shapes(single_valid_df), [("ALONE", 0, 0.0)])


def test_forecasts_outperform_last_value_baseline(spark, dataset):
    forecasts = models.series_forecast(spark, dataset).toArrow()
    expected_sql = f"""
        SELECT series_id, year, period, value, baseline
        FROM (SELECT series_id, 2024 AS year, unnest(['Q01', 'Q02', 'Q03', 'Q04']) AS period,
                     arg_max(value, quarter) AS baseline
              FROM {INDEX_POINTS_SQL} AS points WHERE points.year BETWEEN 2021 AND 2023
              GROUP BY series_id HAVING count(*) = 12)
        LEFT JOIN {QUARTERLY_SERIES_SQL} USING (series_id, year, period)"""
    assert_same_rows(forecasts.drop_columns("forecast"), run_sql(dataset, expected_sql))
    pdf = forecasts.to_pandas()
    assert np.isfinite(pdf.forecast).all()
    median_abs_errors = (
        pdf[["forecast", "baseline"]].sub(pdf.actual, axis=0).abs().median()
    )
    assert median_abs_errors.forecast <= 0.9 * median_abs_errors.baseline


def test_forecasts_extrapolate_pattern_without_target_year_leakage(spark):
    pattern = {
        quarter: quarter + (5, -1, 0, 2)[quarter % 4] for quarter in range(8084, 8100)
    }
    history = {
        quarter: value for quarter, value in pattern.items() if quarter < 2024 * 4
    }
    series_by_id = {
        "QUIET": history,
        "WILD": history | {8096: 1e9, 8097: -1e9},
        "SHORT": {8095: 1},
    }
    forecasts_df = forecast_year(create_series_df(spark, series_by_id), 2024).select(
        "series_id", "forecast"
    )
    expected = [
        (series_id, pattern[q])
        for series_id in ("QUIET", "WILD")
        for q in range(8096, 8100)
    ]
    assert_same_rows(forecasts_df, expected)


def test_forecasts_train_on_full_history(spark):
    def get_first_forecast(start_year: int) -> float:
        # The series rises by one in every quarter until 2010 and is flat from then on.
        series = {
            quarter: min(quarter, 2010 * 4)
            for quarter in range(start_year * 4, 2024 * 4)
        }
        return (
            forecast_year(create_series_df(spark, {"A": series}), 2024).first().forecast
        )

    assert get_first_forecast(1960) > get_first_forecast(2012) == 2010 * 4


def test_revision_risk_ranks_revised_observations_higher(spark, dataset):
    scores = models.revision_risk(spark, dataset).toArrow()
    expected_sql = f"""
        SELECT series_id, year, period, min(released_at) AS first, count(DISTINCT value) > 1
        FROM (SELECT series_id, year, period, released_at, arg_max(value, line_id) AS value
              FROM {USABLE_LINES_SQL} GROUP BY ALL)
        GROUP BY ALL HAVING first >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"""
    assert_same_rows(scores.drop_columns("probability"), run_sql(dataset, expected_sql))
    pdf = scores.to_pandas()
    assert pdf.probability.between(0, 1).all()
    revised_ranks = pdf.probability.rank()[pdf.revised]
    assert (revised_ranks.mean() - (len(revised_ranks) + 1) / 2) / (
        ~pdf.revised
    ).sum() >= 0.75


def test_revision_risk_does_not_train_on_scored_releases(spark, mixed_dataset):
    lines_df = parse_valid_lines(load(spark, mixed_dataset, "observations"))
    catalog_df = load(spark, mixed_dataset, "series_catalog")
    is_new = col("released_at") >= lit(NEW_RELEASES_FROM)
    perturbed_df = lines_df.withColumn(
        "value", coalesce(when(is_new, col("line_id")), "value")
    )

    def compute_scores(df):
        return predict_revisions(df, catalog_df, NEW_RELEASES_FROM).drop("revised")

    assert_same_rows(compute_scores(perturbed_df), compute_scores(lines_df))
    assert collect_rows(
        compute_scores(lines_df.filter(is_new)).select("probability").distinct()
    ) == [(0.5,)]
    unrevised_scores_df = compute_scores(lines_df.withColumn("value", lit(1.0)))
    assert all(0 <= row.probability < 0.5 for row in unrevised_scores_df.collect())


def test_approx_quantiles_are_within_rank_error_bound(spark, mixed_dataset):
    sql = f"""SELECT duration_code, year, list(value) FROM {QUARTERLY_SERIES_SQL}
              JOIN series_catalog USING (series_id) WHERE duration_code IS NOT NULL GROUP BY ALL"""
    groups = {
        (code, year): values
        for code, year, values in collect_rows(run_sql(mixed_dataset, sql))
    }
    quantiles_df = catalog.approx_value_quantiles(spark, mixed_dataset)
    for code, year, size, *estimates in collect_rows(quantiles_df):
        values = np.array(groups.pop((code, year)))
        assert size == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.01) * size + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * size - 1
    assert not groups
