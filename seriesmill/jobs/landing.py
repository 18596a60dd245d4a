"""Write population API responses to each feed's bucket and emit arrival notifications."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    current_timestamp,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from seriesmill.cluster import materialize
from seriesmill.functions.documents import compact_json
from seriesmill.layout import OBJECT_KEY, POPULATION_KEY
from seriesmill.operators.events import CREATED
from seriesmill.operators.responses import (
    HTTP_ERROR,
    INVALID_JSON,
    RESPONSE_ORDER,
    validate_responses,
    get_latest_responses,
)
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.tables import publish_tables

JSON_CONTENT_TYPE = "application/json"

# Arrival notifications use the same schema and table name as the dataset's bucket notifications.
NOTIFICATIONS_TABLE = "object_events"


def land(
    responses: DataFrame,
    content: Column,
    store: BucketStore,
    output: str,
    content_type: str | None = None,
) -> None:
    """Write ``content`` as each feed's population document, then emit an arrival notification.

    Notifications are appended to the ``object_events`` table under ``output``, even if the document
    is unchanged.
    """
    objects = responses.select(
        "feed_id",
        lit(POPULATION_KEY).alias("object_key"),
        content.cast("binary").alias("content"),
    )
    store.write(objects, content_type)
    notifications = objects.select(
        xxhash64(lit(uuid.uuid4().hex), "feed_id").alias("event_id"),
        *OBJECT_KEY,
        lit(CREATED).alias("event_type"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        current_timestamp().alias("event_time"),
        current_timestamp().alias("queued_at"),
    )
    notifications.write.mode("append").parquet(
        f"{output}/{NOTIFICATIONS_TABLE}.parquet"
    )


def land_verbatim(responses: DataFrame, store: BucketStore, output: str) -> DataFrame:
    """Land each feed's latest non-null body as is, without validation; return those responses."""
    latest_responses = materialize(
        get_latest_responses(responses.dropna(subset=["body"]))
    )
    land(latest_responses, col("body"), store, output)
    return latest_responses


def land_validated(responses: DataFrame, store: BucketStore, output: str) -> DataFrame:
    """Land each feed's latest valid response as compact JSON, skipping rejected responses.

    Publishes ``rejected_responses`` and ``landings`` under ``output``. Returns ``landings``, which
    holds each feed's response counts by validation result and the ID of the landed response.
    """
    rejection = col("rejection")
    is_accepted = rejection.isNull()
    # Most bodies are neither landed nor quarantined, so materialize only the rejected ones here.
    validated = materialize(
        validate_responses(responses).withColumn(
            "body", when(~is_accepted, col("body"))
        )
    )
    latest_accepted_id = F.max(when(is_accepted, struct(*RESPONSE_ORDER)))[
        "response_id"
    ]
    landing_stats = validated.groupBy("feed_id").agg(
        count_if(is_accepted).alias("accepted"),
        count_if(rejection == HTTP_ERROR).alias("http_errors"),
        count_if(rejection == INVALID_JSON).alias("invalid_json"),
        latest_accepted_id.alias("response_id"),
        when(bool_or(is_accepted), JSON_CONTENT_TYPE).alias("content_type"),
    )
    latest_accepted = materialize(
        responses.join(landing_stats, "response_id", "left_semi")
    )
    land(latest_accepted, compact_json(col("body")), store, output, JSON_CONTENT_TYPE)
    rejected = validated.filter(~is_accepted)
    return publish_tables(output, landings=landing_stats, rejected_responses=rejected)[
        "landings"
    ]
