"""Change detection for population figures in a stream of API responses.

Each stored response includes a copy of the previous one, and a small table holds the latest
response per feed. A micro-batch therefore never reads date partitions before its earliest response.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, struct

from seriesmill.cluster import materialize, repartition_if_few_files
from seriesmill.operators.figures import count_figure_changes, extract_response_figures
from seriesmill.operators.joins import salted_join
from seriesmill.operators.ordering import with_preceding_value
from seriesmill.operators.responses import RESPONSE_ORDER, get_latest_responses
from seriesmill.sources.partitions import by_day_and_feed, by_id
from seriesmill.sources.tables import Table
from seriesmill.streaming.runner import run_batches

_RESPONSE_COLUMNS = [*RESPONSE_ORDER, "figures"]
_RESPONSE_SCHEMA = (
    "fetched_at timestamp, response_id bigint, "
    "figures array<struct<year bigint, population bigint>>"
)
_LATEST_SCHEMA = f"feed_id bigint, {_RESPONSE_SCHEMA}"
_HISTORY_SCHEMA = f"{_LATEST_SCHEMA}, previous struct<{_RESPONSE_SCHEMA}>"


def _with_previous_response(responses: DataFrame) -> DataFrame:
    return with_preceding_value(
        responses, ["feed_id"], RESPONSE_ORDER, struct(*_RESPONSE_COLUMNS), "previous"
    )


def _recompute_previous_responses(
    new_df: DataFrame, history_table: Table, latest_table: Table, version: int
) -> DataFrame:
    """Recompute ``previous`` for each feed, starting at its earliest response in ``new_df``."""
    sort_key = struct(*RESPONSE_ORDER)
    lower_bounds_df = new_df.groupBy("feed_id").agg(F.min(sort_key).alias("since"))

    def filter_affected(responses: DataFrame) -> DataFrame:
        return salted_join(responses, lower_bounds_df, ["feed_id"]).filter(
            sort_key >= col("since")
        )

    affected_df = filter_affected(history_table.beside(new_df, version, onwards=True))
    current_and_previous = array_compact(array(struct(*_RESPONSE_COLUMNS), "previous"))
    existing_df = affected_df.select("feed_id", inline(current_and_previous)).union(
        latest_table.matching(new_df, before=version)
    )
    return filter_affected(
        _with_previous_response(new_df.unionByName(existing_df).distinct())
    ).drop("since")


def track_figure_changes(
    responses: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Update the ``answers`` table and return the change counts for each accepted response.

    A late-arriving response is placed in fetch order, and its successor's changes are recomputed.
    """
    spark = responses.sparkSession
    partitioning = by_day_and_feed("fetched_at")
    history_table = Table(
        spark,
        f"{output}/answers",
        ["response_id"],
        schema=_HISTORY_SCHEMA,
        partitioning=partitioning,
    )
    latest_table = Table(
        spark,
        f"{output}/latest",
        ["feed_id"],
        schema=_LATEST_SCHEMA,
        partitioning=by_id("feed_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            extract_response_figures(repartition_if_few_files(batch_df, "response_id"))
        )
        updates_df = (
            _recompute_previous_responses(new_df, history_table, latest_table, batch_id)
            if batch_id
            else _with_previous_response(new_df)
        )
        latest_table.upsert(
            get_latest_responses(
                history_table.upsert(updates_df, batch_id).drop("previous")
            ),
            batch_id,
        )

    run_batches(responses, process_batch, output, every)
    return count_figure_changes(history_table.read())
