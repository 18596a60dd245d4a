"""Build each feed's three reports from the series and population inputs in its bucket."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    inline,
    lit,
    struct,
    transform,
    when,
)

from seriesmill.cluster import run_concurrently, materialize
from seriesmill.functions.cells import to_integer, to_year
from seriesmill.functions.delimited import decode_utf8
from seriesmill.functions.documents import parse_document
from seriesmill.layout import InputKeys
from seriesmill.operators.cleaning import (
    CleaningProfile,
    clean_population,
    clean_series,
)
from seriesmill.operators.joins import prevent_broadcast
from seriesmill.operators.ordering import with_row_number
from seriesmill.operators.records import (
    FIGURE_COLUMNS,
    document_error_reason,
    extract_record_fields,
)
from seriesmill.operators.report_log import (
    SUMMARY_METRICS,
    format_logs_as_text,
    build_feed_logs,
)
from seriesmill.operators.reports import (
    DEFAULT_SETTINGS,
    Reports,
    ReportSettings,
    build_reports,
    summarize_reports,
)
from seriesmill.operators.series_files import parse_file_lines, validate_files
from seriesmill.sources.buckets import Buckets, build_object_refs
from seriesmill.sources.tables import Table

FAILED = "failed"

_BY_FEED = ["feed_id"]
_SUMMARY_SCHEMA = (
    "feed_id bigint, status string, mean_population double, std_population double, "
    "best_years_count bigint, report_rows bigint, reason string"
)
_REPORT_SCHEMAS = {
    "population_stats": "records bigint, mean_population double, std_population double",
    "best_year": "series_id string, year bigint, value double",
    "series_population": (
        "series_id string, year bigint, period string, value double, population bigint"
    ),
}


def _parse_population_inputs(
    documents: DataFrame, profile: CleaningProfile
) -> DataFrame:
    """Parse each feed's document into string-typed ``records``, with a ``reason`` if invalid."""
    document = parse_document(decode_utf8(col("content")), FIGURE_COLUMNS)
    records = transform(
        "document.records", lambda record: struct(*extract_record_fields(record))
    )
    reason = document_error_reason(col("document"))
    if profile is CleaningProfile.STRICT:
        has_valid_record = exists(
            "records",
            lambda record: (
                to_year(record["year"]) + to_integer(record["population"])
            ).isNotNull(),
        )
        reason = coalesce(reason, when(~has_valid_record, "no record has both figures"))
    return (
        documents.select("feed_id", document.alias("document"))
        .withColumn("records", records)
        .select("feed_id", "records", reason.alias("reason"))
    )


def _join_input(feeds: DataFrame, object_key: str, inputs: DataFrame) -> DataFrame:
    """Left-join ``inputs`` read from ``object_key``, keeping each feed's first failure reason."""
    inputs = prevent_broadcast(
        inputs.withColumn("verdict", struct("reason")).drop("reason")
    )
    error = when(col("verdict").isNull(), "absent").otherwise(col("verdict.reason"))
    reason = coalesce("reason", concat(lit(f"{object_key}: "), error))
    return (
        feeds.join(inputs, "feed_id", "left")
        .withColumn("reason", reason)
        .drop("verdict")
    )


def _filter_valid_inputs(inputs: DataFrame) -> DataFrame:
    return inputs.filter(col("reason").isNull())


class FeedReports:
    """Report and summary tables in which each feed can be refreshed independently."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        profile: CleaningProfile = CleaningProfile.LENIENT,
        settings: ReportSettings = DEFAULT_SETTINGS,
        keys: InputKeys = InputKeys(),
    ):
        self.spark = spark
        self.output = output
        self.keys = keys
        self.profile = CleaningProfile(profile)
        self.settings = settings
        self._summary = Table(
            spark, f"{output}/summary", _BY_FEED, schema=_SUMMARY_SCHEMA
        )
        self._reports = [
            Table(
                spark, f"{output}/{name}", _BY_FEED, schema=f"feed_id bigint, {columns}"
            )
            for name, columns in _REPORT_SCHEMAS.items()
        ]

    def refresh(
        self, feeds: DataFrame, buckets: Buckets, log_as: str | None = None
    ) -> None:
        """Reload the inputs of ``feeds`` and replace their reports and summaries.

        If an input is missing or invalid, the feed's reports are deleted and its summary records
        the reason. ``log_as`` names this run's text log under ``log``; retries do not rewrite it.
        """
        inputs, series = self._read_inputs(feeds, buckets)
        records = _filter_valid_inputs(inputs).select("feed_id", inline("records"))
        population = clean_population(records, self.profile)
        reports = build_reports(series, population, self.settings, _BY_FEED)
        upserts = [
            partial(table.upsert, report, clearing=inputs)
            for table, report in zip(self._reports, reports, strict=True)
        ]
        stored_reports = Reports(*run_concurrently(self.spark, *upserts))
        metrics = summarize_reports(stored_reports, _BY_FEED)
        summary = inputs.join(prevent_broadcast(metrics), "feed_id", "left").fillna(
            FAILED, ["status"]
        )
        summary = summary.select(*metrics.columns, "reason")
        log_writes = (
            [partial(self._write_log, log_as, stored_reports, summary)]
            if log_as
            else []
        )
        run_concurrently(
            self.spark, partial(self._summary.upsert, summary), *log_writes
        )

    def _write_log(self, name: str, reports: Reports, summary: DataFrame) -> None:
        log_table = Table(self.spark, f"{self.output}/log/{name}", file_format="text")
        if not log_table.folders():
            log_table.replace(format_logs_as_text(build_feed_logs(reports, summary)))

    def log(self) -> DataFrame:
        """Return the log lines of each feed's latest run, numbered within each ``section``."""
        lines = build_feed_logs(self.reports(), self.summary())
        numbered = with_row_number(
            lines, ["position"], "line_no", keys=["feed_id", "section"]
        )
        return numbered.select(
            "feed_id", "section", "line_no", "line", *SUMMARY_METRICS
        )

    def summary(self) -> DataFrame:
        """Return one row per refreshed feed, with its metrics or failure ``reason``."""
        return self._summary.read()

    def reports(self) -> Reports:
        """Return the current reports for all feeds."""
        return Reports(*[table.read() for table in self._reports])

    def _read_inputs(self, feeds: DataFrame, buckets: Buckets) -> list[DataFrame]:
        """Return each feed's ``records`` or failure ``reason``, and valid feeds' cleaned series.

        The small population document is validated first to avoid parsing the series files of feeds
        that have already failed.
        """
        feeds = feeds.select("feed_id", lit(None).cast("string").alias("reason"))
        documents = buckets.read(build_object_refs(feeds, self.keys.population))
        records = _parse_population_inputs(documents, self.profile)
        feeds = materialize(_join_input(feeds, self.keys.population, records))
        files = buckets.open_text(
            build_object_refs(_filter_valid_inputs(feeds), self.keys.series)
        )
        header_checks = validate_files(files).select("feed_id", "reason")
        return run_concurrently(
            self.spark,
            lambda: materialize(_join_input(feeds, self.keys.series, header_checks)),
            lambda: materialize(
                clean_series(parse_file_lines(files), self.profile, "line_no", _BY_FEED)
            ),
        )
