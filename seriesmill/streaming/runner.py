"""Runner for checkpointed Structured Streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from seriesmill.cluster import temporary_scratch


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    every: str | None = None,
) -> None:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent.

    Returns once all available input has been processed, unless ``every`` sets a trigger interval
    such as "1 minute". The checkpoint is stored under ``output`` with the job's tables because they
    must stay in sync. A later call with the same directory resumes from the checkpoint.
    Intermediate results are deleted after each micro-batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).trigger(
        **trigger
    )
    query = writer.option("checkpointLocation", f"{output}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
