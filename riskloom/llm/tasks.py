"""Run Python generators inside Spark tasks, transferring rows as Arrow batches."""

import operator
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
_BATCH_ELEMENTS = 2**21


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, as tuples, through a function that yields tuples."""
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(func(_rows(batches)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each group. The caller must bound group sizes."""
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        output_rows = func(list(_rows(group.to_batches())))
        return pa.Table.from_batches(
            _to_record_batches(output_rows, arrow_schema), arrow_schema
        )

    return df.groupBy(*key_cols).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[list[tuple], list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the left and right rows for each key. The caller must bound group sizes."""
    arrow_schema = _arrow_schema(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        output_rows = func(
            list(_rows(left_group.to_batches())), list(_rows(right_group.to_batches()))
        )
        return pa.Table.from_batches(
            _to_record_batches(output_rows, arrow_schema), arrow_schema
        )

    return (
        left.groupBy(*key_cols)
        .cogroup(right.groupBy(*key_cols))
        .applyInArrow(process_cogroup, schema)
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(_values, batch.columns))


def _values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values, with list values as NumPy arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    return [
        scalar.values.to_numpy(zero_copy_only=False) if scalar.is_valid else None
        for scalar in column
    ]


def _to_record_batches(
    rows: Iterable[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches that stay small even when texts or arrays are long."""
    buffer, num_elements = [], 0
    for row in rows:
        buffer.append(row)
        num_elements += sum(map(operator.length_hint, row))
        if len(buffer) >= _BATCH_ROWS or num_elements >= _BATCH_ELEMENTS:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
            buffer, num_elements = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
