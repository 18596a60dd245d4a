"""Parse and flatten population document records, and detect schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    inline,
    inline_outer,
    struct,
    when,
)

from seriesmill.cluster import materialize
from seriesmill.functions.cells import to_integer, to_year, trimmed
from seriesmill.functions.documents import member
from seriesmill.operators.joins import salted_join
from seriesmill.operators.responses import INVALID_JSON, RESPONSE_ORDER, parse_responses

FIGURE_COLUMNS = ("year", "population")
RECORD_COLUMNS = ("nation_id", "nation", *FIGURE_COLUMNS)

NO_RECORDS_REASON = "no data array"


def document_error_reason(
    document: Column, columns: Sequence[str] = FIGURE_COLUMNS
) -> Column:
    """Validate that a parsed document has records with ``columns``; return the error or null."""

    def is_missing(column: str) -> Column:
        return ~exists(
            document["records"], lambda record: member(record, column).isNotNull()
        )

    return coalesce(
        when(~document["valid"], INVALID_JSON).when(
            document["records"].isNull(), NO_RECORDS_REASON
        ),
        *[when(is_missing(column), f"no record has a {column}") for column in columns],
    )


def extract_record_fields(
    record: Column, columns: Sequence[str] = FIGURE_COLUMNS
) -> list[Column]:
    """Extract the requested fields of a parsed record as string columns."""
    return [member(record, column)["text"].alias(column) for column in columns]


def _explode_records(parsed_responses: DataFrame, *columns: str) -> DataFrame:
    return parsed_responses.select(
        *columns, explode("document.records").alias("record")
    )


def parse_records(parsed_responses: DataFrame) -> DataFrame:
    """Return one typed row per record, normalizing field names and number formats."""

    def get_string_field(column: str) -> Column:
        field = member(col("record"), column)
        return when(field["type"] == "string", field["text"]).alias(column)

    raw_records = _explode_records(parsed_responses, "response_id", "feed_id").select(
        "response_id",
        "record.pos",
        "feed_id",
        get_string_field("nation_id"),
        get_string_field("nation"),
        *extract_record_fields(col("record")),
    )
    parsers = {
        "nation_id": trimmed,
        "nation": trimmed,
        "year": to_year,
        "population": to_integer,
    }
    return raw_records.withColumns(
        {column: parse(col(column)) for column, parse in parsers.items()}
    )


def flatten_records(responses: DataFrame) -> DataFrame:
    """Flatten accepted records to one row per scalar or array at any depth, named by dotted path."""
    records = _explode_records(parse_responses(responses, flatten=True), "response_id")
    is_number = col("type") == "number"
    return records.select("response_id", "record.pos", inline("record.members")).select(
        "response_id",
        "pos",
        col("column").alias("column_name"),
        col("type").alias("value_type"),
        when(~is_number, col("text")).alias("text_value"),
        when(is_number, col("text")).cast("double").alias("number_value"),
    )


def _count_field_occurrences(responses: DataFrame) -> DataFrame:
    """Return occurrence counts and first/last seen times per feed, field name and JSON type.

    Records with no fields are counted under a null field name.
    """
    records = _explode_records(parse_responses(responses), "feed_id", *RESPONSE_ORDER)
    return (
        records.select("feed_id", *RESPONSE_ORDER, inline_outer("record.members"))
        .groupBy("feed_id", "name", "type", *RESPONSE_ORDER)
        .count()
        .groupBy(
            "feed_id", col("name").alias("member"), col("type").alias("value_type")
        )
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.max(struct(*RESPONSE_ORDER)).alias("last_response"),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """List each feed's field names and types, flagging those present in its latest records."""
    occurrences = materialize(_count_field_occurrences(responses))
    latest_responses = occurrences.groupBy("feed_id").agg(
        F.max("last_response").alias("newest_response")
    )
    return (
        salted_join(
            occurrences.filter(col("member").isNotNull()), latest_responses, ["feed_id"]
        )
        .withColumn("is_current", col("last_response") == col("newest_response"))
        .drop("last_response", "newest_response")
    )
