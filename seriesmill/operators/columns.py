"""Helpers for validating, renaming and selecting columns."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesmill.functions.cells import null_if_missing, trimmed


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Raise if any ``columns`` are missing, which Spark's ``drop`` and renames silently ignore."""
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise ValueError(f"absent columns {missing_columns}; found {df.columns}")
    return df


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim every string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: trimmed(col(f"`{name}`")) for name in string_columns})


def missing_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings and missing-value tokens with null in the given string columns."""
    return df.withColumns({name: null_if_missing(col(name)) for name in columns})


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows like ``dropna``, but in a form that lets Spark optimize away later null checks."""
    return df.filter(reduce(operator.and_, [col(name).isNotNull() for name in columns]))


def filter_and_select(
    df: DataFrame,
    where: str | None = None,
    columns: Sequence[str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Filter by a SQL expression, then select and rename columns; raise on unknown columns."""
    columns, renames = list(columns or df.columns), dict(renames or {})
    selected_df = require_columns(df.filter(where) if where else df, columns).select(
        columns
    )
    return require_columns(selected_df, renames).toDF(
        *[renames.get(name, name) for name in columns]
    )
