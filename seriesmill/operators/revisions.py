"""Track observations across releases: latest values, revision history and point-in-time reports.

All operators take valid lines (see ``cleaning.parse_valid_lines``) and order by release time, so
a late-arriving file never overwrites a newer release.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    row_number,
    sequence,
    struct,
    when,
)

from seriesmill.functions.cells import round_for_comparison
from seriesmill.operators.cleaning import OBSERVATION_KEY, last_lines

RELEASE_ORDER = ["released_at", "line_id"]


def newest_values(lines: DataFrame) -> DataFrame:
    """Return the latest line per observation, with its input line count as ``lines_seen``.

    Results can be unioned and re-aggregated, which is equivalent to processing all lines at once.
    """
    line_count = col("lines_seen") if "lines_seen" in lines.columns else lit(1)
    latest = F.max(struct(*RELEASE_ORDER, "value"))
    return (
        lines.groupBy(*OBSERVATION_KEY)
        .agg(latest.alias("newest"), F.sum(line_count).alias("lines_seen"))
        .select(
            *OBSERVATION_KEY,
            "newest.value",
            "newest.released_at",
            "newest.line_id",
            "lines_seen",
        )
    )


def classify_merge_actions(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Add the stored ``previous_value`` and the merge ``action`` to each observation in ``batch``."""
    previous = col("previous_value")
    action = (
        when(previous.isNull(), "inserted")
        .when(previous == col("value"), "unchanged")
        .otherwise("updated")
    )
    existing_values = target.select(
        *OBSERVATION_KEY, col("value").alias("previous_value")
    )
    return batch.join(existing_values, OBSERVATION_KEY, "left").withColumn(
        "action", action
    )


def deduplicate_per_release(lines: DataFrame, *columns: str) -> DataFrame:
    """Keep the last line per observation and release, with its value and any extra ``columns``.

    The result has at most one row per observation and release, regardless of input duplicates.
    """
    return last_lines(lines, ["value", *columns], by=["released_at"])


def _with_previous_value(observations: DataFrame) -> DataFrame:
    release_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("released_at")
    return observations.withColumn("previous", lag("value").over(release_window))


def build_value_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per observation version, with its validity interval."""
    release_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("released_at")
    return (
        _with_previous_value(deduplicate_per_release(lines))
        .filter(~col("value").eqNullSafe(col("previous")))
        .select(
            *OBSERVATION_KEY,
            row_number().over(release_window).alias("version"),
            "value",
            col("released_at").alias("valid_from"),
            lead("released_at").over(release_window).alias("valid_to"),
            round_for_comparison(col("value") - col("previous")).alias("revision"),
        )
    )


def summarize_revisions(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize the count and size of initial-to-latest revisions per measure and duration.

    A ``mean_revision`` far from zero indicates systematic bias in the initial values.
    """
    net_change = round_for_comparison(
        max_by("value", "released_at") - min_by("value", "released_at")
    )
    revision = nullif("drift", lit(0.0))
    return (
        deduplicate_per_release(lines)
        .groupBy(*OBSERVATION_KEY)
        .agg(net_change.alias("drift"))
        .join(catalog, "series_id", "left")
        .groupBy("measure_code", "duration_code")
        .agg(
            count("*").alias("observations"),
            count(revision).alias("revised"),
            avg(revision).alias("mean_revision"),
            avg(F.abs(revision)).alias("mean_absolute_revision"),
        )
    )


def _compute_totals_by_release(lines: DataFrame) -> DataFrame:
    """Compute the total per series and year as of each release that includes that year."""
    value = col("value")
    previous = coalesce("previous", lit(0.0))
    # Sum integer parts separately so a huge value that is later revised causes no lasting precision loss.
    integer_delta = floor(value) - floor(previous)
    fractional_delta = (value - floor(value)) - (previous - floor(previous))
    running_window = Window.partitionBy("series_id", "year").orderBy("released_at")
    total = round_for_comparison(
        F.sum("whole").over(running_window) + F.sum("fraction").over(running_window)
    )
    return (
        _with_previous_value(
            deduplicate_per_release(lines).repartition("series_id", "year")
        )
        .groupBy("series_id", "year", "released_at")
        .agg(
            F.sum(integer_delta).alias("whole"),
            F.sum(fractional_delta).alias("fraction"),
        )
        .repartition("series_id")
        .select("series_id", "year", "released_at", total.alias("value"))
    )


def build_best_year_history(lines: DataFrame) -> DataFrame:
    """Return each series' best year as of every release that includes the series.

    A total is a candidate from its own release until the next update to its year. Totals below
    the minimum of an already released year can never rank first, so they are not carried forward.
    """
    series_window = Window.partitionBy("series_id")
    release_window = series_window.orderBy("released_at")
    year_window = Window.partitionBy("series_id", "year")
    last_release = coalesce(
        lead("release").over(year_window.orderBy("release")) - 1,
        F.max("release").over(series_window),
    )
    totals = (
        _compute_totals_by_release(lines)
        .withColumn("lowest", F.min("value").over(year_window))
        .withColumn("can_win", col("value") >= F.max("lowest").over(release_window))
        .withColumn("release", dense_rank().over(release_window))
        .withColumn("last_release", last_release)
    )
    end_release = when(col("can_win"), col("last_release")).otherwise(col("release"))
    candidates = totals.withColumn("release", explode(sequence("release", end_release)))
    best_year = max_by(struct("year", "value"), struct("value", -col("year")))
    year_changed = (col("year") != lag("year").over(release_window)).eqNullSafe(True)
    return (
        candidates.groupBy("series_id", "release")
        .agg(F.max("released_at").alias("released_at"), best_year.alias("best"))
        .select("series_id", "released_at", "best.*")
        .withColumn("year_changed", year_changed)
    )
