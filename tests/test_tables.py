"""Tests for versioned output tables and the shared scratch directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, raise_error, when

from seriesmill.cluster import materialize, new_scratch_dir
from seriesmill.sources.partitions import by_id
from seriesmill.sources.tables import BUCKETS_SETTING, Table
from tests.support import assert_same_rows, create_df, collect_rows, settings

SCHEMA = "key int, value int"


def test_replace_overwrites_existing_rows(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(create_df(spark, [(1, 1), (2, 2)], SCHEMA))
    Table(spark, str(tmp_path)).replace(create_df(spark, [(3, 3)], SCHEMA))
    assert_same_rows(Table(spark, str(tmp_path)).read(), [(3, 3)])


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_failed_write_preserves_previous_version(spark, tmp_path, write):
    table = Table(spark, str(tmp_path), ["key"])
    table.replace(create_df(spark, [(1, 1)], SCHEMA))
    key_col = col("id").cast("int").alias("key")
    failing_col = (
        when(col("id") < 7, 0).otherwise(raise_error("stopped")).alias("value")
    )
    with pytest.raises(PySparkException):
        write(table, spark.range(8, numPartitions=8).select(key_col, failing_col))
    assert_same_rows(table.read(), [(1, 1)])
    write(table, create_df(spark, [(1, 2)], SCHEMA))
    assert_same_rows(table.read(), [(1, 2)])


@pytest.mark.parametrize("later", [{}, {BUCKETS_SETTING: "3"}])
def test_bucket_count_is_fixed_at_table_creation(spark, tmp_path, later):
    def open_table() -> Table:
        return Table(spark, str(tmp_path), ["key"], partitioning=by_id("key"))

    initial_rows = [(key, 0) for key in range(200)]
    with settings(spark, {BUCKETS_SETTING: "21"}):
        open_table().insert(create_df(spark, initial_rows, SCHEMA))
    assert len(list(tmp_path.glob("v*/_era=0/_bucket=*"))) == 21
    with settings(spark, later):
        inserted_df = open_table().insert(
            create_df(spark, [(5, 1), (77, 1), (200, 1)], SCHEMA)
        )
    assert_same_rows(inserted_df, [(200, 1)])
    assert_same_rows(open_table().read(), [*initial_rows, (200, 1)])


def test_partitioned_write_evaluates_input_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    rows = [(None, 1), (1, None), (1, None), *[(key, 0) for key in range(200)]]
    table = Table(spark, str(tmp_path), ["key"], partitioning=by_id("key"))
    table.upsert(create_df(spark, rows, SCHEMA).mapInArrow(count_rows, SCHEMA))
    assert row_counter.value == len(rows)
    assert_same_rows(table.read(), rows)
    assert len(table.read().inputFiles()) == len(
        list(tmp_path.glob("v*/_era=0/_bucket=*"))
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS feed"
    )
    table = Table(spark, str(tmp_path), ["feed", "id"], partitioning=by_id("feed"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        written_df = table.upsert(df)
    rows_per_file = [
        count
        for _, count in collect_rows(written_df.groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_file) == 40_000 and max(rows_per_file) < 10_000


def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"], fold_every=2)
    rng, expected = random.Random(1), []
    for version in range(7):
        rows = [(rng.randrange(6), version) for _ in range(4)]
        deleted_key = rng.randrange(6)
        table.upsert(
            create_df(spark, rows, SCHEMA),
            clearing=create_df(spark, [(deleted_key,)], "key int"),
        )
        replaced_keys = {deleted_key, *[key for key, _ in rows]}
        expected = [row for row in expected if row[0] not in replaced_keys] + rows
        assert_same_rows(table.read(), expected)
        assert len(table.folders()) == (version + 1).bit_count()
    assert_same_rows(Table(spark, str(tmp_path), ["key"]).read(), expected)


def test_merge_is_idempotent_per_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"])

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    for version in (0, 1, 1):
        table.merge(create_df(spark, [(1, 5)], SCHEMA), sum_by_key, version)
    assert_same_rows(table.read(), [(1, 10)])
    assert_same_rows(table.read(before=1), [(1, 5)])


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert Table(spark, str(tmp_path), schema=SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")
