"""Daily ingest: mirror each feed's directory, land its population data and emit a notification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, when

from seriesmill.cluster import materialize
from seriesmill.functions.documents import compact_json
from seriesmill.jobs.landing import JSON_CONTENT_TYPE, land
from seriesmill.jobs.mirror import MirrorRun, mirror_feeds
from seriesmill.layout import POPULATION_KEY
from seriesmill.operators.responses import validate_responses
from seriesmill.operators.snapshots import NEW, STALE, UNCHANGED, UPDATED
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.tables import publish_tables
from seriesmill.sources.web import WebClient

COMPLETE = "ingest complete"
MIRROR_FAILED = "mirror failed"
API_FAILED = "api failed"


def _build_ingest_report(
    feeds: DataFrame,
    mirror_run: MirrorRun,
    responses: DataFrame,
    stored_objects: DataFrame,
) -> DataFrame:
    count_columns = {
        f"{action}_objects": action for action in (NEW, UPDATED, UNCHANGED, STALE)
    }
    action_counts = mirror_run.actions.groupBy("feed_id").agg(
        *[
            count_if(col("action") == action).alias(name)
            for name, action in count_columns.items()
        ]
    )
    object_counts = stored_objects.groupBy("feed_id").agg(
        count("*").alias("objects_after")
    )
    api_error = when(col("response_id").isNull(), "no answer").otherwise(
        col("rejection")
    )
    status = (
        when(col("reason").isNotNull(), MIRROR_FAILED)
        .when(api_error.isNotNull(), API_FAILED)
        .otherwise(COMPLETE)
    )
    report = feeds.select("feed_id")
    for df in (mirror_run.failed_feeds, action_counts, responses, object_counts):
        report = report.join(df, "feed_id", "left")
    return report.fillna(0, [*count_columns, "objects_after"]).select(
        "feed_id",
        status.alias("status"),
        *count_columns,
        when(api_error.isNull(), col("response_id")).alias("landed_response_id"),
        "objects_after",
        coalesce("reason", api_error).alias("reason"),
    )


def ingest_feeds(
    feeds: DataFrame, web: WebClient, store: BucketStore, output: str
) -> DataFrame:
    """Ingest all feeds and return the ``ingest_report`` table, with one row per feed.

    The population document is written last, and only after a successful mirror, so its arrival
    signals that the bucket is consistent. Each landing emits a notification, even if the content is
    unchanged. A failed feed keeps its previous document and does not block other feeds.
    """
    mirror_run = mirror_feeds(feeds, web, store, output, protected=[POPULATION_KEY])
    mirrored_feeds = feeds.join(mirror_run.failed_feeds, "feed_id", "left_anti")
    is_accepted = col("rejection").isNull()
    # Materialize the compact JSON with the response: both the object and its notification need it.
    document = when(is_accepted, compact_json(col("body")))
    responses = materialize(
        validate_responses(web.population(mirrored_feeds)).withColumn("body", document)
    )
    land(responses.filter(is_accepted), col("body"), store, output, JSON_CONTENT_TYPE)
    report = _build_ingest_report(
        feeds, mirror_run, responses, store.list_objects(feeds)
    )
    return publish_tables(output, ingest_report=report)["ingest_report"]
