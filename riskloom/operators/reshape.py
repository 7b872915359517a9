"""Unpivot columns into rows so that a single scan and aggregation covers all of them."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnan, posexplode, struct, when
from pyspark.sql.types import DoubleType, FloatType, NumericType

from riskloom.functions.names import category_text, column
from riskloom.functions.numbers import finite


def get_finite_columns(
    df: DataFrame, names: Iterable[str] | None = None
) -> dict[str, Column]:
    """Return the named columns (default: all numeric) as doubles, nulling non-finite values."""
    if names is None:
        names = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    return {name: finite(column(name).cast("double")) for name in names}


def normalize_nan_and_zero(df: DataFrame) -> dict[str, Column]:
    """Return all columns by name, with NaN normalized to null and -0 to 0."""
    exprs = {}
    for field in df.schema:
        value = column(field.name)
        can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
        exprs[field.name] = when(~isnan(value), value + 0.0) if can_be_nan else value
    return exprs


def precompute(
    df: DataFrame, exprs: Mapping[str, Column], keep: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, Column]]:
    """Project ``keep`` and ``exprs``, returning the DataFrame and a column reference per name.

    Sketch aggregates evaluate their argument per row in interpreted mode, so precomputing it is
    faster.
    """
    aliases = {name: f"_value_{index}" for index, name in enumerate(exprs)}
    projected_df = df.select(
        *keep, *[exprs[name].alias(alias) for name, alias in aliases.items()]
    )
    return projected_df, {name: col(alias) for name, alias in aliases.items()}


def stack(
    df: DataFrame,
    exprs: Mapping[str, Column],
    value_name: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot named expressions into rows of ``keep``, ``column_name`` and the value."""
    wide_df, columns = precompute(df, exprs, keep)
    aliased_cols = [value.alias(name) for name, value in columns.items()]
    return wide_df.unpivot(list(keep), aliased_cols, "column_name", value_name)


def stack_categories(
    df: DataFrame, names: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``value_text``, representing null as ``nan``."""
    return stack(df, {name: category_text(name) for name in names}, "value_text", keep)


def stack_by_position(
    df: DataFrame, exprs: Iterable[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``stack``, but use a 0-based index (``place``), which is cheaper to join and group on."""
    return df.select(*keep, posexplode(array(*exprs)).alias("place", "value"))


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Run a single global aggregation and return one row per mapping in ``row_specs``."""
    structs = [
        struct(*[expr.alias(name) for name, expr in spec.items()]) for spec in row_specs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))
