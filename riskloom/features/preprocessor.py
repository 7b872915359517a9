"""Standardisation and one-hot encoding of customer aggregates into model features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    log1p,
    sequence,
    stddev_pop,
    struct,
    when,
)

from riskloom.features.rfm import MODE_COLUMNS
from riskloom.functions.numbers import is_constant
from riskloom.operators.lookup import materialize_lookup
from riskloom.operators.reshape import aggregate_to_rows, stack
from riskloom.operators.running import with_row_numbers
from riskloom.schemas import CUSTOMER_ID
from riskloom.session import run_concurrently
from riskloom.sources.documents import load_document, save_document
from riskloom.sources.files import join_path
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import from_records
from riskloom.sources.versions import VersionedFolder

NUMERIC_FEATURES = (
    "recency",
    "frequency",
    "total_value",
    "avg_value",
    "std_amount",
    "total_amount",
)
# Long-tailed features, transformed with ln(1 + x) before scaling.
LOG_FEATURES = ("frequency", "total_value", "avg_value")
# Categorical columns whose levels are numeric codes and sort numerically.
CODED_CATEGORIES = ("most_used_pricing",)

_LEVELS_SCHEMA = "source_column string, level_text string, feature string, feature_no int, customer_count bigint"


@dataclass(frozen=True)
class Scale:
    """Fitted standardisation parameters for one numeric feature."""

    feature: str
    is_logged: bool
    customer_count: int
    mean_value: float | None
    deviation: float | None
    divisor: float | None

    def scaled(self) -> Column:
        mean = lit(self.mean_value)
        divisor = lit(self.divisor)
        return (_unscaled_value(self.feature, self.is_logged) - mean) / divisor


@dataclass(frozen=True)
class Preprocessor:
    """Fitted means, standard deviations and category levels, reusable on any customer table.

    ``levels`` is a DataFrame with one row per indicator, so category cardinality is not limited.
    """

    scales: tuple[Scale, ...] = ()
    categories: tuple[str, ...] = ()
    levels: DataFrame | None = None

    @classmethod
    def fit(cls, customers: DataFrame) -> Self:
        """Fit scaling and one-hot encoding on whichever standard feature columns are present.

        Both steps scan ``customers``, so it should be materialized or cached.
        """
        numeric_features = [
            name for name in NUMERIC_FEATURES if name in customers.columns
        ]
        categories = tuple(name for name in MODE_COLUMNS if name in customers.columns)
        scales, levels = run_concurrently(
            customers.sparkSession,
            lambda: fit_scales(customers, numeric_features) if numeric_features else (),
            lambda: (
                fit_levels(customers, categories, len(numeric_features) + 1)
                if categories
                else None
            ),
        )
        return cls(scales, categories, levels)

    def scaled(self) -> dict[str, Column]:
        """Return a scaling expression for each unscaled numeric column. Nulls are preserved."""
        return {scale.feature: scale.scaled() for scale in self.scales}

    def transform(
        self, customers: DataFrame, key: str = CUSTOMER_ID, keep_unscaled: bool = False
    ) -> DataFrame:
        """Return the key, the scaled numeric features and each category's active indicator.

        A level not seen during fitting leaves all indicators of its category at 0. If
        ``keep_unscaled`` is set, the input row is included as the struct column ``unscaled``.
        """
        df = customers.withColumn("unscaled", struct("*"))
        indicators = []
        for category in self.categories:
            lookup_df = self.levels.filter(col("source_column") == category).select(
                col("level_text").alias(category),
                struct("feature", "feature_no").alias(f"_{category}"),
            )
            df = df.join(lookup_df, category, "left")
            indicators.append(col(f"_{category}").alias(category))
        scaled_cols = [value.alias(name) for name, value in self.scaled().items()]
        return df.select(key, *scaled_cols, *indicators, *["unscaled"] * keep_unscaled)

    def to_long_form(self, features: DataFrame, key: str = CUSTOMER_ID) -> DataFrame:
        """Unpivot to one row per customer and fitted ``feature``, with its number and value."""
        numeric_features = list(self.scaled())
        feature_no = col("feature_no")
        active_indices = array(
            *[col(category).feature_no for category in self.categories]
        )
        indicator = when(
            array_contains(active_indices.cast("array<int>"), feature_no), 1.0
        ).otherwise(0.0)
        numeric_value = get(array(*numeric_features), feature_no - 1)
        value = when(feature_no <= len(numeric_features), numeric_value).otherwise(
            indicator
        )
        feature_numbers = explode(sequence(lit(1), lit(self.feature_count())))
        long_df = features.withColumn("feature_no", feature_numbers)
        name = get(lit(numeric_features), feature_no - 1)
        if self.levels is not None:
            long_df = long_df.join(
                self.levels.select("feature_no", "feature"), "feature_no", "left"
            )
            name = coalesce("feature", name)
        return long_df.select(
            key, name.alias("feature"), feature_no, value.alias("feature_value")
        )

    def feature_count(self) -> int:
        return len(self.scales) + (0 if self.levels is None else self.levels.count())

    def scale_table(self, spark: SparkSession) -> DataFrame:
        schema = (
            "feature string, is_logged boolean, customer_count bigint,"
            " mean_value double, deviation double, divisor double"
        )
        return from_records(spark, map(asdict, self.scales), schema)

    def save(self, spark: SparkSession, path: str) -> None:
        save_document(spark, path, self.to_document(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_document(spark, load_document(spark, path))

    def to_document(self, document_path: str) -> dict[str, Any]:
        """Serialize the fitted state to a dict, writing the levels under ``document_path``."""
        levels_path = None
        if self.levels is not None:
            folder = VersionedFolder(
                self.levels.sparkSession, join_path(document_path, "_levels")
            )
            levels_path = folder.write(self.levels.write.format("parquet"))
        scales = list(map(asdict, self.scales))
        return {"scales": scales, "categories": self.categories, "levels": levels_path}

    @classmethod
    def from_document(cls, spark: SparkSession, document: dict[str, Any]) -> Self:
        scales = tuple(Scale(**scale) for scale in document["scales"])
        path = document["levels"]
        levels = (
            materialize_lookup(spark.read.schema(_LEVELS_SCHEMA).parquet(path))
            if path
            else None
        )
        return cls(scales, tuple(document["categories"]), levels)


def _unscaled_value(feature: str, log_transform: bool) -> Column:
    return log1p(feature) if log_transform else col(feature).cast("double")


def fit_scales(
    customers: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    log_features: Sequence[str] = LOG_FEATURES,
) -> tuple[Scale, ...]:
    """Fit each feature's mean and population stddev. Constant features get a divisor of 1."""

    def build_aggregates(feature: str) -> dict[str, Column]:
        value = _unscaled_value(feature, feature in log_features)
        has_zero_variance = is_constant(value)
        stddev = stddev_pop(value)
        return {
            "feature": lit(feature),
            "is_logged": lit(feature in log_features),
            "customer_count": count(value),
            "mean_value": when(has_zero_variance, F.min(value)).otherwise(avg(value)),
            "deviation": when(has_zero_variance, 0.0).otherwise(stddev),
            "divisor": when(has_zero_variance, 1.0).otherwise(stddev),
        }

    stats_rows = aggregate_to_rows(customers, map(build_aggregates, features)).collect()
    return tuple(Scale(**row.asDict()) for row in stats_rows)


def fit_levels(
    customers: DataFrame,
    categories: Sequence[str] = tuple(MODE_COLUMNS),
    first_feature_no: int = len(NUMERIC_FEATURES) + 1,
) -> DataFrame:
    """Index each category's observed levels: numeric codes by value, then others by code point."""
    source_col = col("source_column")
    level_text = col("level_text")
    counts_df = materialize(
        stack(customers, {name: col(name) for name in categories}, "level_text")
        .groupBy(col("column_name").alias("source_column"), level_text)
        .agg(count("*").alias("customer_count"))
    )
    is_code = source_col.isin(*CODED_CATEGORIES) & level_text.rlike(r"^-?\d+\z")
    code = when(is_code, level_text.try_cast("decimal(38, 0)"))
    sort_keys = [
        array_position(lit(list(categories)), source_col),
        code.asc_nulls_last(),
        level_text,
    ]
    return materialize_lookup(
        with_row_numbers(counts_df, sort_keys, "place").select(
            source_col,
            level_text,
            concat(source_col, lit("_"), level_text).alias("feature"),
            (col("place") + first_feature_no - 1).cast("int").alias("feature_no"),
            "customer_count",
        )
    )
