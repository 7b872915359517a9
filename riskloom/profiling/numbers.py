"""Summaries, box-plot statistics and outliers of numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from riskloom.functions.names import category_text, column
from riskloom.functions.numbers import finite, is_finite
from riskloom.operators.lookup import aggregate_with_skew_handling, materialize_lookup
from riskloom.operators.quantiles import QUARTILES, describe, describe_columns
from riskloom.operators.reshape import aggregate_to_rows, get_finite_columns, precompute
from riskloom.operators.sketches import coalesce_for_sketching

# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5
# Approximate quartiles have a relative rank error of at most 1 / APPROX_QUANTILE_ACCURACY.
APPROX_QUANTILE_ACCURACY = 2_000

Fences = Mapping[str, Sequence[float | None]]


def numeric_summary(
    df: DataFrame, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each column's finite values."""
    return describe_columns(df, get_finite_columns(df, column_names))


def approx_quartiles(
    df: DataFrame, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Estimate each column's quartiles in a single scan."""
    probabilities = list(QUARTILES.values())

    def build_quartile_aggs(name: str, value: Column) -> dict[str, Column]:
        return {
            "column_name": lit(name),
            "value_count": count(value),
            "estimates": percentile_approx(
                value, probabilities, APPROX_QUANTILE_ACCURACY
            ),
        }

    numeric_df, value_cols = precompute(df, get_finite_columns(df, column_names))
    percentiles = lit([int(probability * 100) for probability in probabilities])
    return (
        aggregate_to_rows(
            coalesce_for_sketching(numeric_df),
            map(build_quartile_aggs, value_cols, value_cols.values()),
        )
        .select("*", posexplode(percentiles).alias("place", "quantile_percent"))
        .withColumn("estimate", get("estimates", "place"))
        .select("column_name", "quantile_percent", "value_count", "estimate")
    )


def _with_fences(quartiles: DataFrame) -> DataFrame:
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return quartiles.withColumns(
        {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    )


def _whisker_aggregates(
    value: Column, stats: Mapping[str, Column]
) -> dict[str, Column]:
    """Build aggregates for the whiskers and the outlier count.

    Whiskers are the most extreme values within the fences, extended to at least Q1 and Q3.
    """
    low = stats["low_fence"]
    high = stats["high_fence"]
    return {
        "low_whisker": F.min(least(when(value >= low, value), stats["q1"])),
        "high_whisker": F.max(greatest(when(value <= high, value), stats["q3"])),
        "outlier_rows": count_if(~value.between(low, high)),
    }


def box_statistics(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Return quartiles, fences, whiskers and outlier counts per ``numeric_summary`` column."""
    stats_df = _with_fences(summary.select("column_name", "value_count", *QUARTILES))

    def build_box_aggs(row: Row) -> dict[str, Column]:
        stats = {
            field.name: lit(row[field.name]).cast(field.dataType)
            for field in stats_df.schema
        }
        return stats | _whisker_aggregates(finite(column(row.column_name)), stats)

    return aggregate_to_rows(df, map(build_box_aggs, stats_df.collect()))


def boxes_by_category(df: DataFrame, value_col: str, category_col: str) -> DataFrame:
    """Compute exact box-plot statistics of a column's finite values per category."""
    values_df = _values_by_category(df, value_col, category_col)
    quartiles = describe(values_df, [category_col]).select(
        category_col, "value_count", *QUARTILES
    )
    return _aggregate_box_statistics(values_df, category_col, quartiles)


def approx_box_statistics_by_category(
    df: DataFrame, value_col: str, category_col: str
) -> DataFrame:
    """Compute fences from approximate quartiles, with exact outlier counts, per category."""
    values_df = _values_by_category(df, value_col, category_col)
    estimates = percentile_approx("value", [0.25, 0.75], APPROX_QUANTILE_ACCURACY)
    grouped = coalesce_for_sketching(values_df).groupBy(category_col)
    quartiles = grouped.agg(
        count("value").alias("value_count"),
        estimates[0].alias("q1"),
        estimates[1].alias("q3"),
    )
    return _aggregate_box_statistics(values_df, category_col, quartiles).drop(
        "low_whisker", "high_whisker"
    )


def _values_by_category(df: DataFrame, value_col: str, category_col: str) -> DataFrame:
    return df.filter(is_finite(column(value_col))).select(
        category_text(category_col).alias(category_col),
        column(value_col).cast("double").alias("value"),
    )


def _aggregate_box_statistics(
    values_df: DataFrame, by: str, quartiles: DataFrame
) -> DataFrame:
    stats_df = materialize_lookup(_with_fences(quartiles))
    stats = {name: col(name) for name in stats_df.columns if name != by}
    aggs = {name: first(name) for name in stats} | _whisker_aggregates(
        col("value"), stats
    )
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    return aggregate_with_skew_handling(
        values_df.join(stats_df, by).groupBy(by).agg(*agg_exprs), stats_df
    )


def fit_fences(summary: DataFrame) -> Fences:
    """Return low and high fences per ``numeric_summary`` column, both None if it has no values."""
    rows = (
        _with_fences(summary).select("column_name", "low_fence", "high_fence").collect()
    )
    return {name: (low, high) for name, low, high in sorted(rows)}


def find_outliers(df: DataFrame, fences: Fences, keep: Sequence[str]) -> DataFrame:
    """Return one row per input row and column whose finite value is strictly outside its fences.

    The fences are literals, which allows predicate pushdown and streaming input.
    """
    has_outlier, outlier_exprs = lit(False), []
    for name, bounds in fences.items():
        value = column(name).cast("double")
        low, high = (lit(bound).cast("double") for bound in bounds)
        is_outlier = (value < low) | (value > high)
        has_outlier |= is_outlier
        outlier_struct = struct(
            lit(name).alias("column_name"),
            value.alias("outlier_value"),
            when(value < low, "low").otherwise("high").alias("side"),
            when(value < low, low).otherwise(high).alias("fence"),
        )
        outlier_exprs.append(when(is_outlier & is_finite(value), outlier_struct))
    outliers_df = df.filter(has_outlier).select(*keep, inline(array(*outlier_exprs)))
    return outliers_df.filter(isnotnull("column_name"))
