"""Table shape, column types, completeness and cardinality."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    lower,
    row_number,
    trim,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.names import column
from riskloom.functions.numbers import sum_or_zero
from riskloom.operators.reshape import (
    aggregate_to_rows,
    precompute,
    normalize_nan_and_zero,
    stack_by_position,
)
from riskloom.operators.sketches import coalesce_for_sketching
from riskloom.sources.tables import from_records

# 2^14 registers give distinct counts with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery that can be used in any other DataFrame."""
    return df.agg(count("*")).scalar()


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns, nulls last, with total row and column counts."""
    sort_keys = [column(name).asc_nulls_last() for name in df.columns]
    first_rows = df.orderBy(sort_keys).limit(num_rows)
    return first_rows.select(
        row_number().over(Window.orderBy(sort_keys)).alias("row_no"),
        "*",
        row_count(df).alias("total_rows"),
        lit(len(df.columns)).alias("total_columns"),
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and missing (null or NaN) and non-missing counts."""
    dtypes, total_rows = dict(df.dtypes), count("*")
    return aggregate_to_rows(
        df,
        (
            {
                "column_name": lit(name),
                "column_no": lit(column_no),
                "data_type": lit(dtypes[name]),
                "total_rows": total_rows,
                "missing_rows": total_rows - count(value),
                "present_rows": count(value),
            }
            for column_no, (name, value) in enumerate(
                normalize_nan_and_zero(df).items(), 1
            )
        ),
    )


def missing_values(column_info_df: DataFrame) -> DataFrame:
    """Rank the columns with missing values by missing count, given ``column_info`` output."""
    # An unpartitioned window is safe because the input has only one row per column.
    rank_window = Window.orderBy(desc("missing_rows"), "column_name")
    return column_info_df.filter(col("missing_rows") > 0).select(
        "column_name",
        "missing_rows",
        (col("missing_rows") / col("total_rows")).alias("missing_share"),
        row_number().over(rank_window).alias("rank_no"),
    )


def data_dictionary(definitions: DataFrame, df: DataFrame) -> DataFrame:
    """Join the definitions with each column's type and non-missing count.

    ``is_listed`` is false for columns without a definition. Unmatched definitions have a null type.
    """
    normalized_definitions = (
        definitions.filter(isnotnull("variable_name"))
        .select(lower(trim("variable_name")).alias("column_name"), "meaning")
        .distinct()
        .withColumn("is_listed", lit(True))
    )
    column_info_df = column_info(df).select("column_name", "data_type", "present_rows")
    return normalized_definitions.join(column_info_df, "column_name", "full").fillna(
        {"is_listed": False}
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Compute exact distinct counts to identify constant and ID-like columns.

    Columns of the same type are unpivoted and counted together to avoid casting to string.
    """
    value_cols = normalize_nan_and_zero(df)
    columns_by_type = defaultdict(dict)
    for name, data_type in df.dtypes:
        columns_by_type[data_type][name] = value_cols[name]

    def count_values(columns: dict[str, Column]) -> DataFrame:
        counts = (
            stack_by_position(df, columns.values())
            .dropna()
            .groupBy("place", "value")
            .count()
        )
        return counts.select(get(lit(list(columns)), "place"), "count")

    records = ({"column_name": name} for name in value_cols)
    placeholder_df = from_records(
        df.sparkSession, records, "column_name string, count bigint"
    )
    return (
        reduce(
            DataFrame.union,
            map(count_values, columns_by_type.values()),
            placeholder_df.coalesce(1),
        )
        .groupBy("column_name")
        .agg(
            sum_or_zero("count").alias("present_rows"),
            count("count").alias("distinct_values"),
            coalesce(F.max("count"), lit(0)).alias("top_rows"),
            (count("count") <= 1).alias("is_constant"),
            try_divide(count("count"), sum_or_zero("count")).alias("distinct_share"),
        )
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Estimate distinct counts with HyperLogLog in a single scan, shuffling only the sketches."""
    value_cols = normalize_nan_and_zero(df)
    hashed_df, hash_cols = precompute(
        df, {name: when(v.isNotNull(), xxhash64(v)) for name, v in value_cols.items()}
    )

    def build_hll_aggs(name: str) -> dict[str, Column]:
        sketch = hll_sketch_agg(hash_cols[name], _HLL_REGISTER_BITS)
        return {
            "column_name": lit(name),
            "present_rows": count(hash_cols[name]),
            "distinct_estimate": hll_sketch_estimate(sketch),
        }

    return aggregate_to_rows(
        coalesce_for_sketching(hashed_df), map(build_hll_aggs, hash_cols)
    )
