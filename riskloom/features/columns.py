"""Mapping between features and feature table columns.

Each numeric column is one feature. A category column is a sparse one-hot encoding of any number of
indicators: it holds the ``feature`` and ``feature_no`` of the active one, or null if there is none.

Indicator names contain the raw category values, so in wide format, as in a CSV file, two column
names may differ only in case. Spark resolves names case-insensitively, so the later column gets a
suffix and its exact feature name is stored in the column metadata, which Parquet preserves.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType

from riskloom.functions.names import column, quote_identifier
from riskloom.functions.numbers import all_not_null
from riskloom.operators.lookup import materialize_lookup
from riskloom.schemas import CUSTOMER_ID, LABEL
from riskloom.sources.tables import from_records

_EXACT_NAME_KEY = "feature"
_INDICATOR_TYPE = "struct<feature:string,feature_no:int>"


def name_columns(exprs: Mapping[str, Column]) -> list[Column]:
    """Alias each expression, adding a suffix to resolve case-insensitive name collisions."""
    used_names: set[str] = set()
    aliased_cols = []
    for name, expr in exprs.items():
        column_name = name
        while column_name.casefold() in used_names:
            column_name += "~"
        used_names.add(column_name.casefold())
        if column_name == name:
            aliased_cols.append(expr.alias(name))
        else:
            aliased_cols.append(
                expr.alias(column_name, metadata={_EXACT_NAME_KEY: name})
            )
    return aliased_cols


def exact_names(df: DataFrame) -> list[str]:
    """Return all column names without the suffixes added by ``name_columns``."""
    return [field.metadata.get(_EXACT_NAME_KEY, field.name) for field in df.schema]


def _numeric_features(df: DataFrame) -> dict[str, str]:
    return {
        name: field.name
        for name, field in zip(exact_names(df), df.schema)
        if isinstance(field.dataType, NumericType) and name not in (CUSTOMER_ID, LABEL)
    }


def feature_columns(df: DataFrame) -> dict[str, Column]:
    """Map exact names to numeric columns in schema order, excluding the customer id and label."""
    return {
        name: column(column_name) for name, column_name in _numeric_features(df).items()
    }


def category_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == _INDICATOR_TYPE]


def _collect_indicators(df: DataFrame) -> list[tuple[int, str, str]]:
    """Collect sorted (feature number, name, category) tuples for indicators active in any row."""
    category_cols = category_columns(df)
    if not category_cols:
        return []
    active_df = df.select(
        posexplode(array(*map(column, category_cols))).alias("place", "active")
    )
    distinct_df = (
        active_df.dropna()
        .distinct()
        .select("active.feature_no", "active.feature", "place")
    )
    return sorted(
        (feature_no, name, category_cols[index])
        for feature_no, name, index in distinct_df.collect()
    )


def feature_names(df: DataFrame, leave_out: Iterable[str] = ()) -> list[str]:
    """Return numeric feature names, then observed indicator names, excluding ``leave_out``."""
    excluded = set(leave_out)
    names = [*_numeric_features(df), *(name for _, name, _ in _collect_indicators(df))]
    return [name for name in names if name not in excluded]


def indicator(category_cols: Sequence[str], name: str) -> Column:
    """Return an indicator's value from the category columns, or 0 if it belongs to none of them."""
    matching_cols = [
        category for category in category_cols if name.startswith(f"{category}_")
    ]
    is_active = [
        when(column(category).feature == name, 1.0) for category in matching_cols
    ]
    return coalesce(*is_active, lit(0.0))


def with_indicator_values(
    df: DataFrame, output_col: str, values: Mapping[str, Any], value_type: str
) -> DataFrame:
    """Add an array of the active indicators' ``values``, using one lookup join per category."""
    value_cols = []
    if values and (category_cols := category_columns(df)):
        records = (
            {"feature": feature, "value": value} for feature, value in values.items()
        )
        lookup_df = materialize_lookup(
            from_records(
                df.sparkSession, records, f"feature string, value {value_type}"
            )
        )
        for index, category in enumerate(category_cols):
            value_cols.append(f"{output_col}_{index}")
            join_condition = column(category).feature == col("_feature")
            joined_df = df.join(
                lookup_df.toDF("_feature", value_cols[-1]), join_condition, "left"
            )
            df = joined_df.drop("_feature")
    non_null_values = array_compact(array(*value_cols).cast(f"array<{value_type}>"))
    return df.withColumn(output_col, non_null_values).drop(*value_cols)


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true when all numeric features are non-null."""
    return all_not_null(feature_columns(df).values())


def expand_indicators(df: DataFrame) -> DataFrame:
    """Replace each category column with a one-hot column per observed indicator."""
    category_cols = category_columns(df)
    indicators = _collect_indicators(df)
    wide_cols = {}
    if not category_cols:
        return df
    for exact_name, name in zip(exact_names(df), df.columns):
        if name in category_cols:
            wide_cols |= {
                feature: F.expr(
                    f"double({quote_identifier(name)}.feature_no <=> {feature_no})"
                )
                for feature_no, feature, category in indicators
                if category == name
            }
        else:
            wide_cols[exact_name] = column(name)
    return df.select(name_columns(wide_cols))


def active_indicator(wide_df: DataFrame, category: str) -> Column:
    """Return the name of a category's active indicator in a wide, one-hot encoded DataFrame."""
    features = _numeric_features(wide_df)
    names = [name for name in features if name.startswith(f"{category}_")]
    values = F.expr(
        f"array({', '.join(quote_identifier(features[name]) for name in names)})"
    )
    active_index = array_position(values.cast("array<double>"), 1.0).cast("int") - 1
    return get(lit(names).cast("array<string>"), active_index)
