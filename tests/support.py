"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesmill.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(
    seconds: float = 0, day: int = 1, month: int = 2, year: int = 2025
) -> datetime:
    """Return the timestamp `seconds` after midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=UTC) + timedelta(seconds=seconds)


def _to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows, where `schema` is a DDL string or a dataset table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return spark.createDataFrame(_to_arrow_table(rows, arrow_schema))


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows of a dataset table as one Parquet file."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(dataset_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a dataset and return its path. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_table(dataset_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(dataset_dir)


def read_dataset(dataset_dir: Path | str) -> dict[str, list[tuple]]:
    """Read all rows of a dataset, keyed by table name."""
    return {
        name: collect_rows(pq.read_table(f"{dataset_dir}/{name}.parquet"))
        for name in SCHEMAS
    }


def run_sql(dataset_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a dataset."""
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)
    return list(result)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results match within floating-point tolerance, ignoring row order."""

    def sort_key(row: tuple) -> list:
        return [
            (cell is None, round(cell, 5) if isinstance(cell, float) else cell)
            for cell in row
        ]

    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=tolerance
            )
        return actual_value == expected_value

    actual, expected = (
        sorted(collect_rows(result), key=sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a failure just before the commit."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / filename).unlink()


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override Spark session configs, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
