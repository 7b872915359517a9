"""Running totals over groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from riskloom.sources.scratch import materialize

ROWS_PER_SLICE = 250_000
MAX_RANGE_BUCKETS = 20_000

_RANGE_BUCKET_COLUMN = "_slice"


def exceeds_window_limit(group_size: int | Column) -> bool | Column:
    """Check whether a group size (int or Column) is too large for a single window partition."""
    return group_size > ROWS_PER_SLICE


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    totals: Mapping[str, str],
    any_large: bool,
) -> DataFrame:
    """Add running totals within each group, in ascending order and including the current row.

    ``totals`` maps each output column to the column it sums. The ``order`` column must contain
    finite doubles that are unique within a group.

    A window partitioned by group would sort a whole group in one task. Unless the caller has
    ruled out large groups (see ``exceeds_window_limit``), rows are therefore split on ``order``
    into range buckets of roughly equal size. Windows run within each bucket and are offset by the
    totals of preceding buckets. Bucket boundaries only balance the load and never change the result.
    """
    if not any_large:
        return _with_window_totals(rows, by, order, totals)

    bucketed_df = _with_range_bucket(materialize(rows), order)
    bucket_keys = [*by, _RANGE_BUCKET_COLUMN]
    offsets_df = _compute_bucket_offsets(bucketed_df, by, totals).alias("offsets")
    local_totals_df = _with_window_totals(
        bucketed_df, bucket_keys, order, totals
    ).alias("inside")
    join_conditions = [
        equal_null(f"inside.{name}", f"offsets.{name}") for name in bucket_keys
    ]
    return local_totals_df.join(offsets_df, join_conditions).select(
        *[f"inside.{name}" for name in rows.columns],
        *[
            (col(f"inside.{name}") + col(f"offsets.{name}")).alias(name)
            for name in totals
        ],
    )


def with_row_numbers(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number materialized rows from 1, using range partitions and offsets for large inputs."""
    if not exceeds_window_limit(rows.count()):
        return rows.withColumn(name, row_number().over(Window.orderBy(*order)))
    id_cols = {
        _RANGE_BUCKET_COLUMN: spark_partition_id(),
        name: monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*order).withColumns(id_cols))
    partition_stats_df = sorted_df.groupBy(_RANGE_BUCKET_COLUMN).agg(
        count("*").alias("size"), F.max(name).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(_RANGE_BUCKET_COLUMN)) - col("last")
    joined_df = sorted_df.join(
        materialize(
            partition_stats_df.select(_RANGE_BUCKET_COLUMN, offset.alias("_shift"))
        ),
        _RANGE_BUCKET_COLUMN,
    )
    return joined_df.select(*rows.columns, (col(name) + col("_shift")).alias(name))


def _with_window_totals(
    rows: DataFrame, by: Sequence[str], order: str, totals: Mapping[str, str]
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {
            name: F.sum(source_col).over(cumulative_window)
            for name, source_col in totals.items()
        }
    )


def _with_range_bucket(rows: DataFrame, order: str) -> DataFrame:
    """Add a range bucket ID. Boundaries are global, which bounds each group's rows per bucket."""
    num_buckets = min(ceil(rows.count() / ROWS_PER_SLICE) + 1, MAX_RANGE_BUCKETS)
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    boundaries = rows.approxQuantile(order, probabilities, 0.25 / num_buckets)
    splits = [-inf, *sorted({boundary + 0.0 for boundary in boundaries} or {0.0}), inf]
    return Bucketizer(
        splits=splits, inputCol=order, outputCol=_RANGE_BUCKET_COLUMN
    ).transform(rows)


def _compute_bucket_offsets(
    bucketed_df: DataFrame, by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    bucket_totals_df = bucketed_df.groupBy(*by, _RANGE_BUCKET_COLUMN).agg(
        *[F.sum(source_col).alias(name) for name, source_col in totals.items()]
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_RANGE_BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bucket_totals_df.withColumns(
        {name: coalesce(F.sum(name).over(preceding_window), lit(0)) for name in totals}
    )
