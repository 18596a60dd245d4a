"""Queries that run the streaming jobs until their input table is fully consumed."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.cluster import new_scratch_dir, repartition_if_few_files
from seriesmill.jobs.daily_chain import report_on_arrivals
from seriesmill.jobs.feed_reports import FeedReports
from seriesmill.jobs.landing import land_validated
from seriesmill.operators.cleaning import CleaningProfile
from seriesmill.operators.joins import prevent_broadcast
from seriesmill.plans.events import EVENT_DAY_SQL
from seriesmill.plans.inputs import restore_buckets
from seriesmill.plans.reports import BEST_YEAR_SQL
from seriesmill.plans.responses import RESPONSE_FIGURES_SQL
from seriesmill.plans.shared_sql import (
    CURRENT_LINES_SQL,
    FEED_FIGURES_SQL,
    USABLE_LINES_SQL,
    feed_summary_sql,
    figures_sql,
    explode_records_sql,
    valid_json_sql,
)
from seriesmill.sources.buckets import BucketSnapshot
from seriesmill.sources.datasets import load, load_stream
from seriesmill.streaming.activity import (
    track_change_triggers,
    track_daily_activity,
    track_sessions,
)
from seriesmill.streaming.arrivals import record_arrivals, refresh_on_arrival
from seriesmill.streaming.observations import track_best_years, track_newest_values
from seriesmill.streaming.population import track_figure_changes

_EVENTS_SQL = """(
    SELECT DISTINCT *,
           event_type = 'created' AND ends_with(object_key, 'population.json') AS arrives
    FROM object_events)"""


def _stream(spark: SparkSession, data_dir: str, table: str) -> tuple[DataFrame, str]:
    return load_stream(spark, data_dir, table), new_scratch_dir(spark, "stream")


def stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter object events to population document arrivals, recording each exactly once."""
    return record_arrivals(*_stream(spark, data_dir, "object_events"))


STREAM_ARRIVALS_SQL = f"""
SELECT event_id, feed_id, object_key, size_bytes, event_time FROM {_EVENTS_SQL} WHERE arrives
"""


def recompute_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute a feed's reports on every arrival; return its trigger count and latest summary."""
    events, output_dir = _stream(spark, data_dir, "object_events")
    reports = FeedReports(spark, output_dir)
    triggers = refresh_on_arrival(
        events,
        lambda: BucketSnapshot(load(spark, data_dir, "bucket_objects")),
        reports,
        output_dir,
    )
    return triggers.join(prevent_broadcast(reports.summary().drop("reason")), "feed_id")


RECOMPUTE_ON_ARRIVAL_SQL = f"""
SELECT * REPLACE (coalesce(status, 'failed') AS status)
FROM (SELECT feed_id, count(*) AS triggers,
             last(event_id ORDER BY event_time, event_id) AS last_event_id
      FROM ({STREAM_ARRIVALS_SQL}) GROUP BY feed_id)
LEFT JOIN {FEED_FIGURES_SQL} USING (feed_id)
"""


def landing_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the population documents and return the logs of the report runs they trigger."""
    store = restore_buckets(load(spark, data_dir, "bucket_objects"))
    output_dir = new_scratch_dir(spark, "run")
    land_validated(
        repartition_if_few_files(load(spark, data_dir, "api_responses"), "response_id"),
        store,
        output_dir,
    )
    return report_on_arrivals(store, output_dir, CleaningProfile.LENIENT).log()


LANDING_TO_LOG_SQL = f"""
WITH landed AS (
    SELECT feed_id, last(body ORDER BY fetched_at, response_id) AS body
    FROM api_responses WHERE status < 400 AND {valid_json_sql("body")} GROUP BY ALL),
runs AS {feed_summary_sql("landed")},
cells AS (SELECT * FROM {CURRENT_LINES_SQL} SEMI JOIN runs USING (feed_id)),
best AS (
    SELECT * FROM (SELECT feed_id, series_id, year, round(coalesce(fsum(value), 0), 6) AS value
                   FROM cells WHERE series_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY feed_id, series_id ORDER BY value DESC, year) = 1),
beside AS (
    SELECT cells.*, population FROM cells
    LEFT JOIN {figures_sql(explode_records_sql("landed"))} AS figures
      ON cells.feed_id = figures.feed_id AND cells.year IS NOT DISTINCT FROM figures.year
    WHERE series_id = 'PRS30006032' AND period = 'Q01')
SELECT feed_id, 'summary' AS section, 1::BIGINT AS line_no, coalesce(status, 'failed') AS line,
       mean_population, std_population, best_years_count
FROM landed LEFT JOIN runs USING (feed_id)
UNION ALL BY NAME
SELECT feed_id, 'best_year' AS section,
       row_number() OVER (PARTITION BY feed_id ORDER BY series_id) AS line_no,
       '   • ' || series_id || ': ' || year || ' → ' || value::VARCHAR::DECIMAL(38, 3) AS line
FROM best QUALIFY line_no <= 5
UNION ALL BY NAME
SELECT feed_id, 'series_population' AS section,
       row_number() OVER (PARTITION BY feed_id ORDER BY year, population, value) AS line_no,
       '   • Year ' || coalesce(year::VARCHAR, 'null')
       || ': value=' || coalesce(value::VARCHAR::DECIMAL(38, 3)::VARCHAR, 'null')
       || ', population=' || coalesce(population::VARCHAR, 'null') AS line
FROM beside
"""


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count writes, deletions, bytes written and delayed events per feed and day."""
    return track_daily_activity(*_stream(spark, data_dir, "object_events"))


STREAM_DAILY_ACTIVITY_SQL = f"""
SELECT feed_id, {EVENT_DAY_SQL} AS event_day,
       count(*) FILTER (event_type = 'created') AS created,
       count(*) FILTER (event_type = 'removed') AS removed,
       coalesce(sum(size_bytes) FILTER (event_type = 'created'), 0)::BIGINT AS bytes_written,
       count(*) FILTER (epoch_us(queued_at) - epoch_us(event_time) > 300e6) AS delayed
FROM {_EVENTS_SQL} GROUP BY ALL
"""


def stream_sync_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize object events into ingestion runs and flag runs that triggered no reports."""
    return track_sessions(*_stream(spark, data_dir, "object_events"))


STREAM_SYNC_SESSIONS_SQL = f"""
SELECT feed_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count, count(DISTINCT object_key) AS key_count,
       bool_or(arrives) AS triggered
FROM (SELECT *,
             count(*) FILTER (pause > 300e6) OVER (PARTITION BY feed_id ORDER BY event_time) AS run
      FROM (SELECT *, epoch_us(event_time)
                      - lag(epoch_us(event_time)) OVER (PARTITION BY feed_id ORDER BY event_time)
                      AS pause
            FROM {_EVENTS_SQL}))
GROUP BY feed_id, run
"""


def stream_untriggered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each series file write to the population document arrival expected to follow it."""
    return track_change_triggers(*_stream(spark, data_dir, "object_events"))


STREAM_UNTRIGGERED_CHANGES_SQL = f"""
SELECT change.event_id, change.feed_id, change.event_time,
       arrival.event_id AS trigger_event_id, arrival.event_time AS trigger_time
FROM {_EVENTS_SQL} AS change LEFT JOIN ({STREAM_ARRIVALS_SQL}) AS arrival
  ON arrival.feed_id = change.feed_id
 AND epoch_us(arrival.event_time) BETWEEN epoch_us(change.event_time)
                                      AND epoch_us(change.event_time) + 300000000
WHERE change.event_type = 'created' AND change.object_key = 'pr.data.0.Current'
QUALIFY row_number() OVER (PARTITION BY change.event_id
                           ORDER BY arrival.event_time, arrival.event_id) = 1
"""


def stream_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest published value of each observation from a stream of series lines."""
    return track_newest_values(*_stream(spark, data_dir, "observations"))


STREAM_SERIES_UPSERT_SQL = f"""
SELECT series_id, year, period, value, released_at, line_id, count(*) OVER observation AS lines_seen
FROM {USABLE_LINES_SQL}
WINDOW observation AS (PARTITION BY series_id, year, period)
QUALIFY row_number() OVER (observation ORDER BY released_at DESC, line_id DESC) = 1
"""


def stream_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the best-year report from a stream of series lines."""
    return track_best_years(*_stream(spark, data_dir, "observations"))


STREAM_BEST_YEAR_SQL = BEST_YEAR_SQL


def stream_population_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in population values between each feed's consecutive API responses."""
    return track_figure_changes(*_stream(spark, data_dir, "api_responses"))


STREAM_POPULATION_CHANGES_SQL = f"""
WITH answers AS (
    SELECT response_id, feed_id, fetched_at,
           coalesce(years, []) AS years, coalesce(pairs, []) AS pairs
    FROM api_responses
    LEFT JOIN (SELECT response_id, list(year) AS years, list([year, population]) AS pairs
               FROM {RESPONSE_FIGURES_SQL} GROUP BY ALL) USING (response_id)
    WHERE status < 400 AND {valid_json_sql("body")})
SELECT response_id, feed_id, previous_response_id,
       len(years) - len(list_intersect(years, old_years)) AS years_added,
       len(old_years) - len(list_intersect(years, old_years)) AS years_removed,
       len(list_intersect(years, old_years)) - len(list_intersect(pairs, old_pairs))
           AS years_revised,
       years_added + years_removed + years_revised > 0 AS changed
FROM (SELECT *, lag(response_id) OVER in_order AS previous_response_id,
             lag(years, 1, []) OVER in_order AS old_years,
             lag(pairs, 1, []) OVER in_order AS old_pairs
      FROM answers WINDOW in_order AS (PARTITION BY feed_id ORDER BY fetched_at, response_id))
"""
