"""Lookup joins for skewed data, where one join key may account for a large share of the rows.

Spark broadcasts a lookup it estimates to be small, and splits skewed partitions automatically when
both sides come directly from a shuffle. It cannot split them when the lookup was just aggregated
by the join key, so those joins are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

BROADCAST_ROWS = 200_000

# Replication factors for all rows of a narrow lookup, and for the hot keys of any other lookup.
SALTS, HOT_KEY_SALTS = 16, 256
HOT_KEY_MIN_FRACTION = 0.02


def prevent_broadcast(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a side that grows with the input is not collected to the driver.

    Spark estimates size from the compressed source files, ignoring data unpacked, fetched or
    replicated afterwards, and could broadcast gigabytes. A sort-merge join can spill instead.
    """
    return lookup.hint("merge")


def shuffled_if_long(keys: DataFrame) -> DataFrame:
    """Allow Spark to broadcast ``keys`` only if it has at most ``BROADCAST_ROWS`` rows.

    Broadcasting avoids shuffling the other side, but even a small file can hold millions of IDs.
    This runs an eager count, so ``keys`` should come from materialized data.
    """
    return prevent_broadcast(keys) if keys.count() > BROADCAST_ROWS else keys


def _add_salt_columns(
    rows: DataFrame, lookup: DataFrame, num_salts: Column | int
) -> tuple[DataFrame, ...]:
    # Salts must be deterministic on task retry, which rules out random numbers and computed floats.
    # Hashing the partition ID spreads even rows that are otherwise identical.
    hash_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("string", "int", "bigint", "timestamp")
    ]
    num_salts = lit(num_salts)
    return (
        rows.withColumn(
            "_salt", pmod(F.hash(spark_partition_id(), *hash_columns), num_salts)
        ),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    num_salts: Column | int = SALTS,
    is_short: bool = False,
) -> DataFrame:
    """Inner or left join, spreading each key's rows over ``num_salts`` copies of its lookup rows.

    Spark's size estimate ignores the copies, so broadcasting is allowed only when ``is_short``
    marks the lookup as inherently small, such as a code table.
    """
    rows, lookup = _add_salt_columns(rows, lookup, num_salts)
    return rows.join(
        lookup if is_short else prevent_broadcast(lookup), [*keys, "_salt"], how
    ).drop("_salt")


def hot_key_salts(rows: DataFrame, key: str) -> Column:
    """Return a salt count expression for ``salted_join`` that replicates only hot keys.

    A hot key has at least ``HOT_KEY_MIN_FRACTION`` of the rows, so there are at most
    1 / ``HOT_KEY_MIN_FRACTION`` of them. They are found in one pass over the key column.
    """
    [hot_keys] = (
        rows.dropna(subset=[key]).freqItems([key], HOT_KEY_MIN_FRACTION).first()
    )
    return when(col(key).isin(hot_keys), HOT_KEY_SALTS).otherwise(1)


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join using null-safe equality, so null keys match each other."""
    renames = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in renames.items()
    ]
    return rows.join(lookup.withColumnsRenamed(renames), join_conditions, "left").drop(
        *renames.values()
    )


def salted_null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a ``null_safe_join`` with salting for hot keys.

    A composite key can be hot only if its first column is hot or null, so only those keys are
    replicated.
    """
    may_be_hot = col(keys[0]).isNull() | (hot_key_salts(rows, keys[0]) > 1)
    rows, lookup = _add_salt_columns(rows, lookup, when(may_be_hot, SALTS).otherwise(1))
    return null_safe_join(rows, prevent_broadcast(lookup), [*keys, "_salt"]).drop(
        "_salt"
    )


def join_on_few_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Perform a ``null_safe_join`` on low-cardinality keys, such as years, where every key is hot.

    The narrow lookup is broadcast if it has at most ``broadcast_rows`` rows; otherwise the join is
    salted.
    """
    if lookup.offset(broadcast_rows).isEmpty():
        return null_safe_join(rows, broadcast(lookup), keys)
    return salted_null_safe_join(rows, lookup, keys)
