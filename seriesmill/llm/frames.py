"""Helpers for joining results computed on narrow projections back to the original wide rows.

Input columns are nested in a single struct so their names cannot collide with internal columns.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from seriesmill.cluster import materialize

# Keys with more than HOT_ROWS rows are hot. Any key outside the top HOTTEST_KEYS has less than
# 0.1% of the rows.
HOT_ROWS = 1_000
HOTTEST_KEYS = 1_000
MOST_SALTS = 1_024


def row_struct() -> Column:
    """Nest all columns in a struct named ``row``; select ``row.*`` to restore them."""
    return struct("*").alias("row")


def document_key(*columns: str) -> Column:
    """Build a non-null composite ``key`` from the document id and a hash of ``columns``.

    The hash distinguishes documents with null or duplicate ids.
    """
    # Match the materialized type exactly so joins need no cast, which would add a second shuffle.
    key_type = "struct<doc_id: long, content: long>"
    return struct("doc_id", xxhash64(*columns)).cast(key_type).alias("key")


def materialize_with_ids(df: DataFrame, **derived: Column) -> DataFrame:
    """Materialize ``df`` as a unique ``row_id``, the ``row`` struct and the ``derived`` columns."""
    aliased_columns = [column.alias(name) for name, column in derived.items()]
    row_id = monotonically_increasing_id().alias("row_id")
    return materialize(df.select(row_id, row_struct(), *aliased_columns))


def join_by_row_id(materialized: DataFrame, results: DataFrame) -> DataFrame:
    """Restore the rows passed to ``materialize_with_ids`` and join ``results`` on ``row_id``.

    Columns in ``results`` replace original columns of the same name.
    """
    result_columns = [name for name in results.columns if name != "row_id"]
    original_columns = [
        name
        for name in materialized.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    joined = materialized.select("row_id", "row").join(results, "row_id")
    return joined.select(
        *[col("row")[name].alias(name) for name in original_columns], *result_columns
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with one row per ``key``, salting hot keys.

    The lookup's ``matches`` column holds the row count for each key. The lookup is materialized
    first, so Spark knows its actual size and broadcasts it only if it is small. Otherwise, salting
    spreads the rows of each hot key across replicas of its lookup row.
    """
    lookup = materialize(lookup)
    hot_keys = lookup.filter(col("matches") > HOT_ROWS).select("matches", xxhash64(key))
    top_keys = hot_keys.orderBy(desc("matches")).take(HOTTEST_KEYS)
    lookup = lookup.drop("matches")
    if not top_keys:
        return df.join(lookup, key, how)
    num_replicas = min(MOST_SALTS, math.ceil(top_keys[0].matches / HOT_ROWS))
    num_salts = when(
        xxhash64(key).isin([digest for _, digest in top_keys]), num_replicas
    ).otherwise(1)
    # Salting by partition id spreads even identical rows and is stable across task retries.
    df = df.withColumn("salt", pmod(spark_partition_id(), num_salts))
    lookup = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return df.join(lookup, [key, "salt"], how).drop("salt")


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))
