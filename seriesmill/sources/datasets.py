"""Schemas and readers for datasets, which hold a ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Raw data lines from the series files; line_id increases in load order.
    "observations": (
        "line_id bigint, released_at timestamp, series_id string, year string, period string, "
        "value string, footnote_codes string"
    ),
    # The publisher's series catalog, and the labels and hierarchy of its codes.
    "series_catalog": (
        "series_id string, title string, sector_code string, measure_code string, "
        "duration_code string, seasonal string, area_id bigint, begin_year int, end_year int"
    ),
    "code_lists": "code_type string, code string, label string, parent_code string",
    # Yearly population records as raw strings; record_id increases in arrival order.
    "national_population": (
        "record_id bigint, nation_id string, nation string, year string, population string"
    ),
    "area_population": (
        "record_id bigint, area_id bigint, area string, year string, population string"
    ),
    # A feed is one web directory and one population API, mirrored into a dedicated bucket.
    "feeds": "feed_id bigint, bucket_name string, index_url string, api_url string",
    # Recorded HTTP responses.
    "index_pages": "url string, status int, html string",
    "remote_files": "url string, status int, modified_at timestamp, content binary",
    "api_responses": (
        "response_id bigint, feed_id bigint, fetched_at timestamp, status int, body string"
    ),
    "pages": "page_id bigint, url string, html string",
    # A snapshot of the buckets, and their change events.
    "bucket_objects": "feed_id bigint, object_key string, modified_at timestamp, content binary",
    "object_events": (
        "event_id bigint, feed_id bigint, object_key string, event_type string, "
        "size_bytes bigint, event_time timestamp, queued_at timestamp"
    ),
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_stream(
    spark: SparkSession, data_dir: str, table: str, **options: str
) -> DataFrame:
    """Read one table of a dataset as a stream using ``stream_files``."""
    return stream_files(spark, f"{data_dir}/{table}.parquet", table, **options)


def stream_files(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` using the schema of ``table``.

    ``options`` are passed to the file source, for example ``maxBytesPerTrigger``.
    """
    # A glob pattern allows the path to be a single file or a directory that does not exist yet.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent_dir}{separator}{{{name}}}"
    # By default, Spark skips files modified more than a week before the newest one.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    return reader.options(**options).parquet(pattern)
