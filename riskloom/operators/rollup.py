"""Group rows by key and compute named aggregates."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    mode,
    nullif,
    struct,
    when,
)

MISSING_LABEL = "Missing"
# With more counters than this the aggregation would drop out of whole-stage code generation.
MAX_COUNTERS = 72

_MAX_COMBINATIONS = 20_000


def rollup(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    commonest: Mapping[str, str] | None = None,
    code_lists_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per non-null key, with one column per named aggregate.

    ``commonest`` maps additional output columns to source columns. Each holds the mode of the
    source's non-null values as a string, or ``Missing``; ties go to the smallest value. Rows are
    pre-aggregated by key and value, so no task has to hold all values of a hot key.

    For low-cardinality columns such as channels, pass ``code_lists_from``: either ``rows`` or any
    DataFrame with a superset of its values. If there are few enough distinct values, each gets a
    conditional count in the main aggregation, which saves two shuffles and a join.
    """
    keyed_df, commonest = rows.filter(isnotnull(key)), commonest or {}
    if not commonest:
        return _aggregate(keyed_df, key, aggregates)
    if rows.isStreaming:
        # Streaming allows one aggregation and no pre-scan, so counts are kept in aggregation state.
        modes = {
            name: _to_category_label(mode(source_col, True))
            for name, source_col in commonest.items()
        }
        return _aggregate(keyed_df, key, {**aggregates, **modes})
    if code_lists_from is not None:
        if distinct_values := _collect_distinct_values(
            code_lists_from, list(commonest.values())
        ):
            return _aggregate_with_counters(
                keyed_df, key, aggregates, commonest, distinct_values
            )
    return _aggregate(keyed_df, key, aggregates).join(
        _compute_modes_by_pair_counts(keyed_df, key, commonest), key
    )


def _to_category_label(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(MISSING_LABEL))


def _aggregate(
    rows: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    return rows.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def _collect_distinct_values(
    rows: DataFrame, source_cols: Sequence[str]
) -> dict[str, list[Any]] | None:
    """Return each column's sorted distinct non-null values, or None if cardinality is too high."""
    combinations = (
        rows.select(*source_cols).distinct().limit(_MAX_COMBINATIONS + 1).toArrow()
    )
    distinct_values = {
        name: sorted(combinations[name].drop_null().unique().to_pylist())
        for name in source_cols
    }
    is_complete = combinations.num_rows <= _MAX_COMBINATIONS
    return (
        distinct_values
        if is_complete and sum(map(len, distinct_values.values())) <= MAX_COUNTERS
        else None
    )


def _aggregate_with_counters(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    commonest: Mapping[str, str],
    distinct_values: Mapping[str, list[Any]],
) -> DataFrame:
    code_exprs, modes = {}, {}
    for index, (name, source_col) in enumerate(commonest.items()):
        code_col, values = f"_code_{index}", distinct_values[source_col] or [None]
        value_array = lit(values)
        code_exprs[code_col] = array_position(value_array, col(source_col))
        count_exprs = [
            f"count(CASE {code_col} WHEN {code} THEN 1 END)"
            for code in range(1, len(values) + 1)
        ]
        counts = F.expr(f"array({', '.join(count_exprs)})")
        max_count = nullif(array_max(counts), lit(0))
        modes[name] = _to_category_label(
            get(value_array, array_position(counts, max_count).cast("int") - 1)
        )
    return _aggregate(rows.withColumns(code_exprs), key, {**aggregates, **modes})


def _compute_modes_by_pair_counts(
    rows: DataFrame, key: str, commonest: Mapping[str, str]
) -> DataFrame:
    grouping_sets = [[key, source_col] for source_col in commonest.values()]
    counts_df = rows.groupingSets(grouping_sets, key, *commonest.values()).agg(
        count("*").alias("_rows")
    )

    def build_mode_expr(source_col: str) -> Column:
        candidate = when(isnotnull(source_col), struct(-col("_rows"), source_col))
        return _to_category_label(F.min(candidate)[source_col])

    return _aggregate(
        counts_df,
        key,
        {name: build_mode_expr(source_col) for name, source_col in commonest.items()},
    )
