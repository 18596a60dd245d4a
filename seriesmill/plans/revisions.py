"""Queries that track revisions to observations and reports across releases."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seriesmill.cluster import new_scratch_dir
from seriesmill.jobs.merges import ReleaseTable
from seriesmill.operators.cleaning import parse_valid_lines
from seriesmill.operators.revisions import (
    build_best_year_history,
    summarize_revisions,
    build_value_history,
)
from seriesmill.plans.shared_sql import USABLE_LINES_SQL
from seriesmill.sources.datasets import load
from seriesmill.sources.tables import Table

# Releases at or after this cutoff are treated as new; earlier ones form the initial load.
NEW_RELEASES_FROM = datetime(2024, 1, 1, tzinfo=UTC)

_RELEASED_VALUES_SQL = f"""(
    SELECT series_id, year, period, released_at, arg_max(value, line_id) AS value
    FROM {USABLE_LINES_SQL} GROUP BY ALL)"""


def series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations released before 2024, then upsert the later releases."""
    lines = load(spark, data_dir, "observations")
    is_new = col("released_at") >= lit(NEW_RELEASES_FROM)
    table = ReleaseTable(spark, new_scratch_dir(spark, "releases"))
    table.merge(lines.filter(~is_new))
    table.merge(lines.filter(is_new))
    return table.read()


SERIES_UPSERT_SQL = f"""
SELECT * EXCLUDE (touched),
       CASE WHEN NOT touched THEN 'untouched' WHEN previous_value IS NULL THEN 'inserted'
            WHEN previous_value = value THEN 'unchanged' ELSE 'updated' END AS action
FROM (
    SELECT series_id, year, period, arg_max(value, released_at) AS value,
           max(released_at) AS released_at,
           arg_max(value, released_at) FILTER (NOT is_new) AS previous_value,
           bool_or(is_new) AS touched
    FROM (SELECT *, released_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS is_new
          FROM {_RELEASED_VALUES_SQL})
    GROUP BY ALL)
"""


def series_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each observation's value history with validity intervals (SCD Type 2)."""
    history = build_value_history(
        parse_valid_lines(load(spark, data_dir, "observations"))
    )
    return Table(spark, new_scratch_dir(spark, "history")).replace(history)


SERIES_REVISION_HISTORY_SQL = f"""
SELECT series_id, year, period, (row_number() OVER in_order)::INTEGER AS version, value,
       released_at AS valid_from, lead(released_at) OVER in_order AS valid_to,
       round(value - lag(value) OVER in_order, 6) AS revision
FROM (SELECT * FROM {_RELEASED_VALUES_SQL}
      QUALIFY value IS DISTINCT FROM
              lag(value) OVER (PARTITION BY series_id, year, period ORDER BY released_at))
WINDOW in_order AS (PARTITION BY series_id, year, period ORDER BY released_at)
"""


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and by how much initial values are revised, per measure and duration."""
    valid_lines = parse_valid_lines(load(spark, data_dir, "observations"))
    return summarize_revisions(valid_lines, load(spark, data_dir, "series_catalog"))


REVISION_SUMMARY_SQL = f"""
SELECT measure_code, duration_code, count(*) AS observations, count(revision) AS revised,
       avg(revision) AS mean_revision, avg(abs(revision)) AS mean_absolute_revision
FROM (SELECT series_id,
             nullif(round(last(value ORDER BY released_at) - first(value ORDER BY released_at), 6),
                    0) AS revision
      FROM {_RELEASED_VALUES_SQL} GROUP BY series_id, year, period)
LEFT JOIN series_catalog USING (series_id)
GROUP BY ALL
"""


def best_year_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-year report as of each release, flagging changes in the best year."""
    return build_best_year_history(
        parse_valid_lines(load(spark, data_dir, "observations"))
    )


BEST_YEAR_BY_RELEASE_SQL = f"""
WITH stated AS {_RELEASED_VALUES_SQL},
known AS (
    SELECT series_id, moment.released_at, year, period, arg_max(value, stated.released_at) AS value
    FROM (SELECT DISTINCT series_id, released_at FROM stated) AS moment
    JOIN stated USING (series_id) WHERE stated.released_at <= moment.released_at GROUP BY ALL),
best AS (
    SELECT * FROM (SELECT series_id, released_at, year, round(sum(value), 6) + 0.0 AS value
                   FROM known GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY series_id, released_at ORDER BY value DESC, year) = 1)
SELECT *, (year <> lag(year) OVER (PARTITION BY series_id ORDER BY released_at)) IS TRUE
          AS year_changed
FROM best
"""
