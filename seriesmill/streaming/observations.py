"""Streaming jobs that incrementally update tables from raw series lines.

Each micro-batch is first deduplicated to one row per observation, so a hot series that makes up a
third of the stream costs no more than any other. Each table is written once per batch ID.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesmill.cluster import run_concurrently
from seriesmill.operators.cleaning import (
    OBSERVATION_KEY,
    junk_lines,
    last_lines,
    parse_valid_lines,
)
from seriesmill.operators.reports import select_best_years, sum_by_year
from seriesmill.operators.revisions import newest_values
from seriesmill.sources.partitions import by_id, by_year_and_series
from seriesmill.sources.tables import Table
from seriesmill.streaming.runner import run_batches

_LATEST_SCHEMA = (
    "series_id string, year bigint, period string, value double, released_at timestamp, "
    "line_id bigint, lines_seen bigint"
)
_BEST_YEARS_SCHEMA = "series_id string, year bigint, value double"


def _get_observations_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> Table:
    return Table(
        spark, path, OBSERVATION_KEY, schema=schema, partitioning=by_year_and_series()
    )


def track_newest_values(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Update and return the ``newest_values`` table; quarantine invalid lines in ``junk_lines``."""
    spark = lines.sparkSession
    latest_table = _get_observations_table(
        spark, f"{output}/newest_values", _LATEST_SCHEMA
    )
    quarantine_table = Table(spark, f"{output}/junk_lines", ["line_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(
                latest_table.merge,
                newest_values(parse_valid_lines(batch_df)),
                newest_values,
                batch_id,
            ),
            partial(quarantine_table.upsert, junk_lines(batch_df), batch_id),
        )

    run_batches(lines, process_batch, output, every)
    return latest_table.read()


def track_best_years(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update and return the ``best_year`` table.

    Each micro-batch merges its observations, recomputes the affected yearly totals, then selects
    the best year of each affected series.
    """
    spark = lines.sparkSession
    observations_table = _get_observations_table(spark, f"{output}/observations")
    series_partitioning = by_id("series_id")
    totals_table = Table(
        spark,
        f"{output}/yearly_totals",
        ["series_id", "year"],
        partitioning=series_partitioning,
    )
    best_year_table = Table(
        spark, f"{output}/best_year", ["series_id"], schema=_BEST_YEARS_SCHEMA
    )
    deduplicate = partial(last_lines, columns=["value", "line_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = observations_table.merge(
            deduplicate(parse_valid_lines(batch_df)), deduplicate, batch_id
        )
        affected_years_df = (
            observations_table.matching(changed_df, ["year", "series_id"])
            if batch_id
            else changed_df
        )
        changed_df = totals_table.upsert(sum_by_year(affected_years_df), batch_id)
        affected_series_df = (
            totals_table.matching(changed_df, ["series_id"]) if batch_id else changed_df
        )
        best_year_table.upsert(select_best_years(affected_series_df), batch_id)

    run_batches(lines, process_batch, output, every)
    return best_year_table.read()
