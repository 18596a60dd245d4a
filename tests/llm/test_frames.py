"""Tests for skewed joins and for slicing and regrouping Arrow batches."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from seriesmill.llm.batches import slice_by_bytes, rebatch_by_group
from seriesmill.llm.frames import join_lookup
from tests.llm.corpus import simulate_cluster


def test_join_distributes_hot_key_across_partitions_without_losing_rows(spark):
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, 1, 16).select("id", join_key)
    lookup_df = skewed_df.groupBy("key").agg(
        count("*").alias("matches"), F.min("id").alias("first")
    )
    with simulate_cluster(spark):
        joined_df = join_lookup(skewed_df, lookup_df, "key").withColumn(
            "task", spark_partition_id()
        )
        result_pdf = joined_df.toPandas()
    assert sorted(result_pdf.id) == list(range(60_000))
    assert (result_pdf["first"] == result_pdf.id.where(result_pdf.key >= 0, 0)).all()
    assert result_pdf[result_pdf.key == -1].task.value_counts().max() < 10_000


def test_slices_respect_byte_limit_except_for_single_oversized_text():
    texts = pa.array(["ab", None, "cd", "é" * 9, "", "efgh", "i"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in slice_by_bytes(texts, 4)
    ] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_rebatch_does_not_split_groups():
    keys = [[1, 1], [], [1, 2], [2, 2], [3, 4], [4]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"], 2)
    ]
    assert rebatched_keys == [[1, 1, 1], [2, 2, 2, 3], [4, 4]]
