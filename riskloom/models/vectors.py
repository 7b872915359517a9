"""Convert feature tables to sparse vectors for MLlib training."""

from collections.abc import Mapping, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from riskloom.errors import UnfittableDataError
from riskloom.features.columns import feature_columns, with_indicator_values
from riskloom.functions.numbers import all_not_null, finite
from riskloom.schemas import LABEL
from riskloom.sources.scratch import Workspace

# Vectors compress so well that the default row group size would leave most cores idle.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 2**20)}


def get_numeric_inputs(
    labelled_df: DataFrame, features: Sequence[str]
) -> dict[str, Column]:
    """Return the features that have a dedicated column, cast to double."""
    numeric_cols = feature_columns(labelled_df)
    return {
        name: numeric_cols[name].cast("double")
        for name in features
        if name in numeric_cols
    }


def validate_training_rows(
    labelled_df: DataFrame, numeric_cols: Mapping[str, Column]
) -> None:
    is_valid = all_not_null([col(LABEL), *map(finite, numeric_cols.values())])
    if not labelled_df.agg(bool_and(is_valid)).first()[0]:
        raise UnfittableDataError(
            "Training needs some customers, with finite features and labels."
        )


def with_sparse_entries(
    labelled_df: DataFrame, features: Sequence[str], numeric_cols: Mapping[str, Column]
) -> DataFrame:
    """Add ``_entries`` with the index (``place``) and ``value`` of each non-zero feature.

    Features not in ``numeric_cols`` are one-hot indicators of the categorical columns.
    """

    def make_entry(index: Column, value: Column) -> Column:
        return struct(index.alias("place"), value.alias("value"))

    indices = {name: index for index, name in enumerate(features)}
    numeric_entries = array(
        *[
            make_entry(lit(indices.pop(name)), value)
            for name, value in numeric_cols.items()
        ]
    )
    indicator_entries = transform("_active", lambda index: make_entry(index, lit(1.0)))
    entries = sort_array(
        F.filter(
            concat(numeric_entries, indicator_entries), lambda entry: entry.value != 0
        )
    )
    return with_indicator_values(labelled_df, "_active", indices, "int").withColumn(
        "_entries", entries
    )


def materialize_vectors(
    df: DataFrame, num_features: int, workspace: Workspace
) -> DataFrame:
    """Write a DataFrame and read it back with ``_entries`` replaced by a ``features`` vector.

    Built-in functions cannot create a vector, but they can build its Parquet representation.
    """
    sparse_struct = struct(
        lit(0), lit(num_features), col("_entries.place"), col("_entries.value")
    )
    passthrough_schema = df.drop("_entries").schema
    serialized_df = df.select(
        *passthrough_schema.names,
        sparse_struct.cast(VectorUDT.sqlType().simpleString())
    )
    schema = StructType(list(passthrough_schema)).add("features", VectorUDT())
    return workspace.store(
        serialized_df.toDF(*schema.names), options=_SMALL_ROW_GROUPS, schema=schema
    )
