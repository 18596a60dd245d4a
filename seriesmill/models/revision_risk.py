"""Estimate the probability that a newly published observation will be revised."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    quarter,
    when,
    year,
)

from seriesmill.cluster import materialize
from seriesmill.functions.calendar import quarter_number, utc_date
from seriesmill.operators.cleaning import OBSERVATION_KEY
from seriesmill.operators.joins import salted_join
from seriesmill.operators.revisions import deduplicate_per_release

PRELIMINARY = "P"

# Cap on publication lag in quarters; observations at or above it are grouped as backfilled data.
BACK_DATA_AGE = 8

# Sample size at which a group's own rate and its parent group's rate have equal weight.
PRIOR_CASES = 20
_DEFAULT_REVISION_RATE = 0.5

# Ordered from most to least predictive; each feature subdivides the groups of those before it.
_FEATURE_COLUMNS = ["preliminary", "age", "measure_code"]


def _label_revisions(releases: DataFrame, cutoff: datetime) -> DataFrame:
    """Label each observation's first release as revised ever, and revised before ``cutoff``."""
    is_preliminary = col("footnote_codes").rlike(
        rf"(?:\A|,)\s*{PRELIMINARY}\s*(?:,|\z)"
    )
    flagged = releases.withColumn("preliminary", is_preliminary.eqNullSafe(True))
    pre_cutoff_value = when(col("released_at") < lit(cutoff), col("value"))
    return (
        deduplicate_per_release(flagged, "preliminary")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.min("released_at").alias("first_released_at"),
            min_by("preliminary", "released_at").alias("preliminary"),
            (F.min("value") < F.max("value")).alias("revised"),
            (F.min(pre_cutoff_value) < F.max(pre_cutoff_value)).alias("known_revised"),
        )
    )


def _with_features(outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    release_date = utc_date(col("first_released_at"))
    # Measure the age of an annual observation from the last quarter of its year.
    reference_quarter = coalesce(
        quarter_number(col("year"), col("period")), col("year") * 4 + 3
    )
    age = year(release_date) * 4 + quarter(release_date) - 1 - reference_quarter
    enriched = outcomes.join(
        catalog.select("series_id", "measure_code"), "series_id", "left"
    )
    return enriched.withColumn("age", least(greatest(age, lit(0)), lit(BACK_DATA_AGE)))


def _fit_revision_rates(training_data: DataFrame) -> DataFrame:
    """Fit smoothed rates per feature combination; ``rate_<n>`` groups by the first n features."""
    rates = training_data.groupBy(*_FEATURE_COLUMNS).agg(
        count("*").alias("cases"),
        count_if("known_revised").alias("revisions"),
        lit(_DEFAULT_REVISION_RATE).alias("rate_0"),
    )
    for depth in range(1, len(_FEATURE_COLUMNS) + 1):
        window = Window.partitionBy(*_FEATURE_COLUMNS[:depth])
        revisions = F.sum("revisions").over(window) + PRIOR_CASES * col(
            f"rate_{depth - 1}"
        )
        cases = F.sum("cases").over(window) + PRIOR_CASES
        rates = rates.withColumn(f"rate_{depth}", revisions / cases)
    return rates


def predict_revisions(
    releases: DataFrame, catalog: DataFrame, cutoff: datetime
) -> DataFrame:
    """Score observations first released at or after ``cutoff``, training only on earlier releases.

    ``probability`` is the historical revision rate of observations with the same preliminary flag,
    publication lag and measure. Rates of small groups are shrunk toward the parent group's rate,
    which is also the fallback for unseen groups.
    """
    observations = _with_features(
        materialize(_label_revisions(releases, cutoff)), catalog
    )
    is_training = col("first_released_at") < lit(cutoff)
    rates = materialize(_fit_revision_rates(observations.filter(is_training)))
    scored = observations.filter(~is_training)
    probability = lit(_DEFAULT_REVISION_RATE)
    for depth in range(1, len(_FEATURE_COLUMNS) + 1):
        join_keys = _FEATURE_COLUMNS[:depth]
        rate_col = f"rate_{depth}"
        group_rates = rates.select(*join_keys, rate_col).distinct()
        scored = salted_join(scored, group_rates, join_keys, "left", is_short=True)
        probability = coalesce(rate_col, probability)
    return scored.select(
        *OBSERVATION_KEY,
        "first_released_at",
        "revised",
        probability.alias("probability"),
    )
