"""Queries that read, validate and report on the series files in the buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmill.cluster import materialize, new_scratch_dir
from seriesmill.jobs.curation import publish_combined_files, publish_lookups
from seriesmill.jobs.feed_reports import FeedReports
from seriesmill.layout import CURRENT_SERIES_KEY, OBJECT_KEY, SERIES_FILE_PREFIX
from seriesmill.operators.cleaning import SERIES_COLUMNS
from seriesmill.operators.columns import missing_to_null
from seriesmill.operators.ordering import with_row_number
from seriesmill.operators.series_files import (
    parse_file_lines,
    profile_file_structure,
    diff_observations,
    unreadable_files,
)
from seriesmill.operators.snapshots import get_stored_and_upstream_versions
from seriesmill.operators.text_files import from_contents
from seriesmill.plans.inputs import restore_buckets
from seriesmill.plans.shared_sql import (
    CURRENT_FILES_SQL,
    FEED_FIGURES_SQL,
    file_lines_sql,
    line_cells_sql,
    missing_to_null_sql,
    series_files_sql,
    trim_sql,
    valid_lines_sql,
)
from seriesmill.sources.buckets import BucketSnapshot
from seriesmill.sources.datasets import load
from seriesmill.sources.files import read_series_file, write_series_file
from seriesmill.sources.tables import publish_tables

_SERIES_OBJECTS_SQL = """(
    SELECT feed_id, object_key, content FROM bucket_objects WHERE object_key LIKE 'pr.data.%')"""


def _load_series_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = load(spark, data_dir, "bucket_objects").select(*OBJECT_KEY, "content")
    return objects.filter(col("object_key").startswith(SERIES_FILE_PREFIX))


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw series lines as TSV and read them back in line order."""
    path = new_scratch_dir(spark, "published")
    write_series_file(load(spark, data_dir, "observations"), path)
    lines = read_series_file(spark, path, escaped=True)
    lines = materialize(missing_to_null(lines, SERIES_COLUMNS))
    return with_row_number(lines, ["line_id"], "line_no").select(
        "line_no", *SERIES_COLUMNS
    )


SCAN_TSV_SQL = f"""
SELECT row_number() OVER (ORDER BY line_id) AS line_no,
       {", ".join(f"{missing_to_null_sql(name)} AS {name}" for name in SERIES_COLUMNS)}
FROM observations
"""


def scan_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the buckets' series files into one table, parsing each with its own header."""
    store = restore_buckets(_load_series_objects(spark, data_dir))
    files = store.open_text(store.list_objects())
    publish_tables(
        new_scratch_dir(spark, "scan"), unreadable_files=unreadable_files(files)
    )
    return missing_to_null(parse_file_lines(files), SERIES_COLUMNS)


SCAN_SERIES_FILES_SQL = f"SELECT * FROM {file_lines_sql(_SERIES_OBJECTS_SQL)}"


def series_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and per-line field counts of every series file."""
    return profile_file_structure(from_contents(_load_series_objects(spark, data_dir)))


SERIES_FILE_VALIDATION_SQL = f"""
SELECT feed_id, object_key, readable,
       coalesce(array_to_string(list_filter(wanted, lambda name: name NOT IN names), ','), '')
           AS absent_columns,
       len(list_filter(names, lambda name: name NOT IN wanted)) AS extra_columns,
       len(lines[2:]) AS data_lines,
       coalesce(short_lines, 0) AS short_lines, coalesce(long_lines, 0) AS long_lines
FROM (SELECT *, ['series_id', 'year', 'period', 'value', 'footnote_codes'] AS wanted
      FROM {series_files_sql(_SERIES_OBJECTS_SQL)})
LEFT JOIN (SELECT feed_id, object_key, count(*) FILTER (len(cells) < len(names)) AS short_lines,
                  count(*) FILTER (len(cells) > len(names)) AS long_lines
           FROM {line_cells_sql(_SERIES_OBJECTS_SQL)} GROUP BY ALL) USING (feed_id, object_key)
"""


def mirrored_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each bucket's series files into one deduplicated table, preferring the current file."""
    files = from_contents(_load_series_objects(spark, data_dir))
    return publish_combined_files(files, new_scratch_dir(spark, "combined"))


MIRRORED_SERIES_TABLE_SQL = f"""
SELECT feed_id, series_id, year, period, value, object_key,
       count(DISTINCT object_key) OVER observation AS files
FROM {valid_lines_sql(file_lines_sql(_SERIES_OBJECTS_SQL))}
WINDOW observation AS (PARTITION BY feed_id, series_id, year, period)
QUALIFY row_number() OVER (
    observation ORDER BY object_key <> 'pr.data.0.Current', object_key, line_no DESC) = 1
"""


def mirrored_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish label lookups for the IDs and codes in each bucket's catalog and code files."""
    objects = load(spark, data_dir, "bucket_objects")
    return publish_lookups(objects, new_scratch_dir(spark, "lookups"))


_LOOKUP_OBJECTS_SQL = """(
    SELECT feed_id, object_key, content,
           if(object_key = 'pr.catalog', ['series_id', 'title'], ['code', 'label']) AS wanted
    FROM bucket_objects
    WHERE object_key IN ('pr.catalog', 'pr.sectors', 'pr.measures', 'pr.periods', 'pr.remarks'))"""

MIRRORED_LOOKUP_TABLES_SQL = f"""
SELECT feed_id, object_key, code, last(nullif(title, '') ORDER BY line_no) AS label,
       count(*) AS lines
FROM (SELECT *, {trim_sql("cells[list_position(names, wanted[1])]")} AS code,
             {trim_sql("cells[list_position(names, wanted[2])]")} AS title
      FROM {line_cells_sql(_LOOKUP_OBJECTS_SQL)}
      WHERE list_sort(list_filter(names, lambda name: name IN wanted)) = wanted)
WHERE code <> '' GROUP BY ALL
"""


def changed_file_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations added, revised or withdrawn by each feed's incoming series file."""
    tables = [
        load(spark, data_dir, name)
        for name in ("feeds", "remote_files", "bucket_objects")
    ]
    return diff_observations(
        from_contents(get_stored_and_upstream_versions(*tables, CURRENT_SERIES_KEY))
    )


CHANGED_FILE_ROW_DIFF_SQL = f"""
WITH versions AS (
    SELECT feed_id, false AS is_new, content FROM {CURRENT_FILES_SQL}
    UNION ALL
    SELECT feed_id, true, content
    FROM feeds JOIN remote_files ON url = index_url || 'pr.data.0.Current' WHERE status < 400)
SELECT feed_id, series_id, year, period,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS change, old_value, new_value
FROM (SELECT feed_id, series_id, year, period,
             arg_max(value, line_no) FILTER (NOT is_new) AS old_value,
             arg_max(value, line_no) FILTER (is_new) AS new_value
      FROM {valid_lines_sql(file_lines_sql("versions"))} GROUP BY ALL)
WHERE old_value IS DISTINCT FROM new_value
  AND feed_id IN (SELECT feed_id FROM {series_files_sql("versions")} WHERE readable
                  GROUP BY ALL HAVING count(*) = 2)
"""


def bucket_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each bucket's three reports using lenient cleaning; return one summary per feed."""
    reports = FeedReports(spark, new_scratch_dir(spark, "reports"))
    buckets = BucketSnapshot(load(spark, data_dir, "bucket_objects"))
    reports.refresh(load(spark, data_dir, "feeds"), buckets)
    return reports.summary().drop("reason")


BUCKET_ANALYTICS_SQL = f"""
SELECT * REPLACE (coalesce(status, 'failed') AS status)
FROM (SELECT feed_id FROM feeds) LEFT JOIN {FEED_FIGURES_SQL} USING (feed_id)
"""
