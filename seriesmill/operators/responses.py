"""Parse and validate population API responses."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from seriesmill.cluster import materialize
from seriesmill.functions.documents import is_valid_json, parse_document
from seriesmill.functions.evaluation import evaluate_once
from seriesmill.operators.ordering import with_preceding_value
from seriesmill.operators.ranking import last_per_key

RESPONSE_ORDER = ["fetched_at", "response_id"]

HTTP_ERROR = "http error"
INVALID_JSON = "invalid json"


def is_success(status: Column) -> Column:
    """Return true for non-error HTTP status codes (below 400)."""
    return status < 400


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return each feed's latest response by fetch time, breaking ties by ``response_id``."""
    return last_per_key(responses, ["feed_id"], RESPONSE_ORDER)


def _with_rejection_reason(responses: DataFrame, is_valid: Column) -> DataFrame:
    rejection = when(~is_success(col("status")), HTTP_ERROR).when(
        ~is_valid, INVALID_JSON
    )
    if "error" in responses.columns:
        rejection = coalesce("error", rejection)
    return responses.withColumn("rejection", rejection)


def _successful_body() -> Column:
    return when(is_success(col("status")), col("body"))


def parse_responses(
    responses: DataFrame, columns: Collection[str] | None = None, flatten: bool = False
) -> DataFrame:
    """Parse each body into ``document`` and add a ``rejection`` reason, null if accepted."""
    document = evaluate_once(parse_document(_successful_body(), columns, flatten))
    return _with_rejection_reason(
        responses.withColumn("document", document), col("document.valid")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a ``rejection`` reason, null for responses with a successful status and valid JSON.

    A live request that received no response uses its ``error`` as the reason.
    """
    validated = responses.withColumn(
        "is_valid", evaluate_once(is_valid_json(_successful_body()))
    )
    return _with_rejection_reason(validated, col("is_valid")).drop("is_valid")


def find_outages(responses: DataFrame) -> DataFrame:
    """Group each feed's consecutive rejected responses into outages.

    ``last_good_id`` identifies the last accepted response before the outage, if any.
    """
    rejection = col("rejection")
    validated = validate_responses(responses).select(
        "feed_id", *RESPONSE_ORDER, rejection
    )
    accepted_id = when(rejection.isNull(), col("response_id"))
    return (
        with_preceding_value(
            materialize(validated),
            ["feed_id"],
            RESPONSE_ORDER,
            accepted_id,
            "last_good_id",
        )
        .filter(rejection.isNotNull())
        .groupBy("feed_id", "last_good_id")
        .agg(
            F.min("fetched_at").alias("first_failed_at"),
            F.max("fetched_at").alias("last_failed_at"),
            count_if(rejection == HTTP_ERROR).alias("http_errors"),
            count_if(rejection == INVALID_JSON).alias("invalid_json"),
        )
    )
