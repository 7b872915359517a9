"""Pearson correlations between numeric columns."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    covar_pop,
    explode,
    get,
    isnotnull,
    lit,
    reverse,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskloom.features.columns import feature_columns, expand_indicators
from riskloom.functions.numbers import finite, is_constant
from riskloom.operators.matrix import DistributedMatrix
from riskloom.operators.reshape import get_finite_columns, precompute, stack_by_position
from riskloom.schemas import LABEL
from riskloom.sources.tables import from_records

STRONG_CORRELATION = 0.5
# Allow for floating-point error when a coefficient is exactly at the threshold.
_TOLERANCE = 1e-12


def is_strong(threshold: float = STRONG_CORRELATION) -> Column:
    """Check that ``correlation`` is non-null and at least the threshold in absolute value."""
    return coalesce(F.abs("correlation") >= threshold - _TOLERANCE, lit(False))


def correlation_matrix(
    df: DataFrame, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Compute the correlation of each ordered column pair, using rows where both are finite.

    The coefficient is null if either column is constant on those rows. Each unordered pair is
    computed once, in a single scan.
    """
    numeric_df, value_cols = precompute(df, get_finite_columns(df, column_names))
    pairs = list(combinations_with_replacement(value_cols, 2))
    pair_structs = [
        struct(value_cols[a].alias("a"), value_cols[b].alias("b")) for a, b in pairs
    ]
    # Add an all-null row so that empty input still produces a row for each pair.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select(
        [lit(None) for _ in value_cols]
    )

    a = when(isnotnull("value.b"), col("value.a"))
    b = when(isnotnull("value.a"), col("value.b"))
    pair = get(lit([list(pair) for pair in pairs]), "place")
    # Spark's built-in corr raises an error on a constant column in ANSI mode.
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    coefficient = when(pair[0] == pair[1], 1.0).otherwise(finite(pearson))
    return (
        stack_by_position(numeric_df.union(null_row_df), pair_structs)
        .groupBy("place")
        .agg(
            F.count(a).alias("pair_rows"),
            when(~(is_constant(a) | is_constant(b)), coefficient).alias("correlation"),
        )
        .withColumn("names", explode(array_distinct(array(pair, reverse(pair)))))
        .withColumns({"column_a": get("names", 0), "column_b": get("names", 1)})
        .select("column_a", "column_b", "pair_rows", "correlation")
    )


def feature_correlations(labelled: DataFrame) -> DataFrame:
    """Compute the correlation of each unordered pair among the features and the label.

    The input must not contain nulls. There are hundreds of pairs, so tasks accumulate one centred
    Gram matrix instead of aggregating each pair separately.
    """
    labelled = expand_indicators(labelled)
    columns = feature_columns(labelled) | {LABEL: col(LABEL)}
    matrix = DistributedMatrix(labelled, list(columns.values()))
    # Centring on an arbitrary row keeps the sums small, and exactly 0 for a constant column.
    offset = np.array(labelled.select(*columns.values()).first() or 0, dtype=float)

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        centred = np.column_stack([block - offset, np.ones(len(block))])
        return centred.T @ centred

    gram = matrix.sum_blocks(compute_gram_matrix)
    count = max(gram[-1, -1], 1)
    column_sums = gram[-1, :-1]
    scatter = gram[:-1, :-1] - np.outer(column_sums, column_sums) / count

    def compute_pearson(a: int, b: int) -> float | None:
        denom_sq = scatter[a, a] * scatter[b, b]
        return (
            float(np.clip(scatter[a, b] / np.sqrt(denom_sq), -1, 1))
            if denom_sq > 0
            else None
        )

    records = (
        {"column_a": name_a, "column_b": name_b, "correlation": compute_pearson(a, b)}
        for (a, name_a), (b, name_b) in combinations(enumerate(columns), 2)
    )
    schema = "column_a string, column_b string, correlation double"
    return from_records(labelled.sparkSession, records, schema).withColumn(
        "is_strong", is_strong()
    )
