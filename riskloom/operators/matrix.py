"""Distributed sum and minimum reductions of NumPy statistics over DataFrame rows.

All functions that run on executors are closures. They are serialized by value, so executors do not
need this package installed.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from math import ceil, log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

# Approximate maximum number of partial results merged by any one task or the driver.
FAN_IN = 64

# Row blocks and partial results are both serialized as the raw bytes of a double array.
_ARRAY_SCHEMA = "numbers binary"

Statistic = Callable[[np.ndarray], np.ndarray]
_Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]
_Batches = Iterator[pa.RecordBatch]


class DistributedMatrix:
    """Numeric DataFrame columns exposed to tasks as NumPy row blocks. Nulls become NaN.

    Use as a context manager to cache the serialized blocks across multiple passes.
    """

    def __init__(self, table: DataFrame, columns: Sequence[Column]):
        def serialize_batches(batches: _Batches) -> _Batches:
            for batch in batches:
                values = [
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                ]
                yield pa.record_batch(
                    {"numbers": [np.array(values, dtype=float).tobytes()]}
                )

        self.width = len(columns)
        numeric_df = table.select(*columns).toDF(
            *[f"x{index}" for index in range(self.width)]
        )
        self._blocks = numeric_df.mapInArrow(serialize_batches, _ARRAY_SCHEMA)

    def __enter__(self) -> Self:
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def sum_blocks(self, statistic: Statistic) -> np.ndarray:
        """Apply ``statistic`` to each block and sum the results in a single-pass tree aggregation.

        ``statistic`` must return an array of a fixed shape, even for an empty block.
        """
        return self._merge_blocks(statistic, np.add)

    def least_of_blocks(self, statistic: Statistic) -> np.ndarray:
        """Like ``sum_blocks``, but take the minimum of last-axis records by their first element."""
        return self._merge_blocks(
            statistic,
            lambda left, right: np.where(right[..., :1] < left[..., :1], right, left),
        )

    def _merge_blocks(self, statistic: Statistic, merge: _Merge) -> np.ndarray:
        width = self.width
        zero_value = np.asarray(statistic(np.empty((0, width))), dtype=float)
        shape = zero_value.shape
        num_partitions = self._blocks.rdd.getNumPartitions()
        partials_df = _reduce_partitions(
            self._blocks, lambda flat: statistic(flat.reshape(width, -1).T), merge
        )
        partials_rdd = partials_df.rdd.map(
            lambda row: np.frombuffer(row.numbers).reshape(shape)
        )
        depth = ceil(log(max(num_partitions, 2), FAN_IN))
        return partials_rdd.treeAggregate(zero_value, merge, merge, depth)


def _reduce_partitions(
    blocks_df: DataFrame, statistic: Statistic, merge: _Merge
) -> DataFrame:
    def reduce_batches(batches: _Batches) -> _Batches:
        buffers = (block.as_buffer() for batch in batches for block in batch["numbers"])
        results = (statistic(np.frombuffer(buffer)) for buffer in buffers)
        if (first := next(results, None)) is not None:
            merged = functools.reduce(merge, results, first)
            yield pa.record_batch({"numbers": [merged.astype(float).tobytes()]})

    return blocks_df.mapInArrow(reduce_batches, _ARRAY_SCHEMA)
