"""Helpers for running per-row I/O on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task flushes its buffered results once they reach this row count or content size.
_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20


def flat_map_rows(
    df: DataFrame,
    added_ddl: str,
    func: Callable[[dict], Iterable[tuple]],
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Emit each row once per tuple that ``func`` yields, appending the ``added_ddl`` columns.

    If ``consumed`` is given, ``func`` receives only those columns and the result omits them.
    The remaining columns then stay in Arrow and are never converted to Python objects.
    """
    passthrough_schema = df.drop(*consumed).schema
    added_schema = StructType.fromDDL(added_ddl)
    added_type = pa.struct(to_arrow_schema(added_schema))

    def build_batch(
        batch: pa.RecordBatch, indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        columns = batch.take(indices).columns + pa.array(results, added_type).flatten()
        return pa.RecordBatch.from_arrays(
            columns, batch.schema.names + added_schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_batch = batch.select(consumed) if consumed else batch
            passthrough_batch = (
                batch.select(passthrough_schema.names) if consumed else batch
            )
            indices, results, size = [], [], 0
            for index, row in enumerate(input_batch.to_pylist()):
                for result in func(row):
                    indices.append(index)
                    results.append(result)
                    size += sum(
                        len(value) for value in result if isinstance(value, bytes | str)
                    )
                    if len(results) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                        yield build_batch(passthrough_batch, indices, results)
                        indices, results, size = [], [], 0
            if results:
                yield build_batch(passthrough_batch, indices, results)

    return df.mapInArrow(
        process_partition, StructType([*passthrough_schema.toNullable(), *added_schema])
    )


def for_each_row(
    df: DataFrame,
    action: Callable[[dict], None],
    close: Callable[[], None] = lambda: None,
) -> None:
    """Eagerly run ``action`` on every row. It must be idempotent, because tasks may be retried.

    Every task calls ``close`` when it finishes, even after a failure.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    action(row)
        finally:
            close()
        return iter(())

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()
