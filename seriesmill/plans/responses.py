"""Queries that land and parse population API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from seriesmill.cluster import new_scratch_dir, repartition_if_few_files
from seriesmill.functions.delimited import decode_utf8
from seriesmill.functions.documents import compact_json, parse_document
from seriesmill.jobs.curation import publish_records
from seriesmill.jobs.landing import land_validated, land_verbatim
from seriesmill.jobs.merges import PopulationTable
from seriesmill.layout import POPULATION_KEY
from seriesmill.operators.figures import find_outdated_documents
from seriesmill.operators.records import flatten_records, detect_schema_drift
from seriesmill.operators.responses import validate_responses, find_outages
from seriesmill.plans.shared_sql import (
    ACCEPTED_RECORDS_SQL,
    STORED_DOCUMENTS_SQL,
    figures_sql,
    json_field_sql,
    explode_records_sql,
    trim_sql,
    valid_json_sql,
)
from seriesmill.sources.buckets import BucketStore, build_object_refs
from seriesmill.sources.datasets import load

_TYPE_SQL = """CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
    WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' ELSE lower(json_type(value)) END"""

RESPONSE_FIGURES_SQL = f"""(
    SELECT response_id, feed_id, fetched_at, year, arg_max(population, pos) AS population
    FROM {figures_sql(ACCEPTED_RECORDS_SQL)}
    WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL)"""


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(
        load(spark, data_dir, "api_responses"), "response_id"
    )


def land_population_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each feed's latest response unchanged and read it back for its size and checksum."""
    store = BucketStore(spark, new_scratch_dir(spark, "buckets"))
    responses = load(spark, data_dir, "api_responses")
    landed = land_verbatim(responses, store, new_scratch_dir(spark, "landing"))
    inventory = store.inventory(landed).drop("object_key")
    return landed.select("feed_id", "response_id", "status").join(
        inventory, "feed_id", "left"
    )


LAND_POPULATION_VERBATIM_SQL = """
SELECT feed_id, response_id, status, strlen(body) AS size_bytes, sha256(body) AS sha256
FROM api_responses
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def land_population_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each feed's latest valid document and count its responses and stored records."""
    store = BucketStore(spark, new_scratch_dir(spark, "buckets"))
    responses = _load_responses(spark, data_dir)
    summary = land_validated(responses, store, new_scratch_dir(spark, "landing"))
    records = parse_document(decode_utf8(col("content")), columns=())["records"]
    record_counts = store.read(build_object_refs(summary, POPULATION_KEY)).select(
        "feed_id",
        coalesce(array_size(records), lit(0)).cast("bigint").alias("record_count"),
    )
    return summary.drop("content_type").join(record_counts, "feed_id", "left")


LAND_POPULATION_VALIDATED_SQL = f"""
SELECT * EXCLUDE (size), CASE WHEN accepted > 0 THEN coalesce(size, 0) END AS record_count
FROM (
    SELECT feed_id, count(*) FILTER (good) AS accepted,
           count(*) FILTER (status >= 400) AS http_errors,
           count(*) FILTER (status < 400 AND NOT good) AS invalid_json,
           last(response_id ORDER BY fetched_at, response_id) FILTER (good) AS response_id
    FROM (SELECT *, status < 400 AND {valid_json_sql("body")} AS good FROM api_responses)
    GROUP BY feed_id)
LEFT JOIN (SELECT response_id, count(*) AS size FROM {ACCEPTED_RECORDS_SQL} GROUP BY ALL)
USING (response_id)
"""


def normalize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact JSON that would be stored for each response, or its rejection reason."""
    validated = validate_responses(_load_responses(spark, data_dir))
    document = when(col("rejection").isNull(), compact_json(col("body")))
    return validated.select(
        "response_id", "feed_id", document.alias("document"), "rejection"
    )


NORMALIZE_JSON_SQL = rf"""
SELECT response_id, feed_id,
       CASE WHEN rejection IS NULL
            THEN array_to_string(regexp_extract_all(body, '"(?:[^"\\]|\\.)*"|[^"\s]+'), '')
       END AS document, rejection
FROM (SELECT *, CASE WHEN status >= 400 THEN 'http error'
                     WHEN NOT {valid_json_sql("body")} THEN 'invalid json' END AS rejection
      FROM api_responses)
"""


def scan_population_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed records from all valid responses and quarantine responses with no records."""
    return publish_records(
        _load_responses(spark, data_dir), new_scratch_dir(spark, "records")
    )


SCAN_POPULATION_DOCUMENTS_SQL = f"""
SELECT response_id, pos, feed_id,
       CASE WHEN json_type(id) = 'VARCHAR' THEN {trim_sql("id ->> '$'")} END AS nation_id,
       CASE WHEN json_type(name) = 'VARCHAR' THEN {trim_sql("name ->> '$'")} END AS nation,
       year, population
FROM (SELECT *, {json_field_sql("nation_id")} AS id, {json_field_sql("nation")} AS name
      FROM {figures_sql(ACCEPTED_RECORDS_SQL)})
"""


def flatten_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten records of unknown schema into dotted paths and values, preserving every field."""
    return flatten_records(_load_responses(spark, data_dir))


FLATTEN_JSON_RECORDS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT response_id, pos, NULL::VARCHAR AS name, record AS value FROM {ACCEPTED_RECORDS_SQL}
    UNION ALL
    SELECT response_id, pos, concat_ws('.', name, unnest(json_keys(value))),
           unnest(json_extract(value, '$.*'))
    FROM members WHERE json_type(value) = 'OBJECT')
SELECT response_id, pos, replace(lower({trim_sql("name")}), ' ', '_') AS column_name,
       {_TYPE_SQL} AS value_type,
       CASE WHEN value_type IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       CASE WHEN value_type = 'number' THEN value::DOUBLE END AS number_value
FROM members WHERE json_type(value) <> 'OBJECT'
"""


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when fields in each feed's records were added, removed, renamed or changed type."""
    return detect_schema_drift(_load_responses(spark, data_dir))


API_SCHEMA_DRIFT_SQL = f"""
SELECT feed_id, member, {_TYPE_SQL} AS value_type, count(*) AS records,
       count(DISTINCT response_id) AS responses, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, bool_or(age = 1) AS is_current
FROM (SELECT *, unnest(json_keys(record)) AS member, unnest(json_extract(record, '$.*')) AS value
      FROM (SELECT *, rank() OVER (PARTITION BY feed_id ORDER BY fetched_at DESC, response_id DESC)
                      AS age
            FROM {ACCEPTED_RECORDS_SQL}))
GROUP BY ALL
"""


def population_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses into a population table in two batches, split at the midpoint ID."""
    responses = _load_responses(spark, data_dir)
    response_id = col("response_id")
    midpoint_id = responses.agg(
        F.min(response_id) / 2 + F.max(response_id) / 2
    ).scalar()
    table = PopulationTable(spark, new_scratch_dir(spark, "population"))
    table.merge(responses.filter(response_id <= midpoint_id))
    table.merge(responses.filter(response_id > midpoint_id))
    return table.read()


POPULATION_UPSERT_SQL = f"""
SELECT feed_id, year, population, response_id, fetched_at,
       min(fetched_at) OVER feed_year AS first_fetched_at,
       count(DISTINCT population) OVER feed_year AS figures
FROM {RESPONSE_FIGURES_SQL}
WINDOW feed_year AS (PARTITION BY feed_id, year)
QUALIFY row_number() OVER (feed_year ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a feed's API returned only HTTP errors or invalid JSON."""
    return find_outages(_load_responses(spark, data_dir))


API_OUTAGES_SQL = f"""
SELECT feed_id, last_good_id, min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
       count(*) FILTER (status >= 400) AS http_errors,
       count(*) FILTER (status < 400) AS invalid_json
FROM (SELECT *, last_value(CASE WHEN good THEN response_id END IGNORE NULLS)
                OVER (PARTITION BY feed_id ORDER BY fetched_at, response_id) AS last_good_id
      FROM (SELECT *, status < 400 AND {valid_json_sql("body")} AS good FROM api_responses))
WHERE NOT good GROUP BY ALL
"""


def outdated_population_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets whose population document is stale relative to the latest valid response."""
    objects = load(spark, data_dir, "bucket_objects")
    documents = objects.filter(col("object_key") == POPULATION_KEY)
    return find_outdated_documents(_load_responses(spark, data_dir), documents)


OUTDATED_POPULATION_DOCUMENTS_SQL = f"""
WITH newest AS (
    SELECT feed_id, last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM api_responses WHERE status < 400 AND {valid_json_sql("body")} GROUP BY feed_id),
served AS (SELECT * FROM {RESPONSE_FIGURES_SQL} SEMI JOIN newest USING (response_id)),
held AS (
    SELECT feed_id, year, arg_max(population, pos) AS population
    FROM {figures_sql(explode_records_sql(STORED_DOCUMENTS_SQL))}
    WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL)
SELECT feed_id, newest.response_id,
       CASE WHEN documents.feed_id IS NULL THEN 'absent'
            WHEN {valid_json_sql("body")} THEN 'outdated' ELSE 'invalid json' END AS finding,
       coalesce(string_agg(year, ',' ORDER BY year) FILTER (held.year IS NULL), '') AS years_added,
       coalesce(string_agg(year, ',' ORDER BY year) FILTER (served.year IS NULL), '')
           AS years_removed,
       coalesce(string_agg(year, ',' ORDER BY year) FILTER (held.year = served.year), '')
           AS years_revised
FROM served FULL JOIN held USING (feed_id, year) JOIN newest USING (feed_id)
LEFT JOIN {STORED_DOCUMENTS_SQL} AS documents USING (feed_id)
WHERE served.population IS DISTINCT FROM held.population GROUP BY ALL
"""
