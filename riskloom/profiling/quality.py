"""Data quality rules for the feature job's input: keys, timestamps, amounts and duplicates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from riskloom.features.rfm import DEFAULT_SNAPSHOT
from riskloom.functions.numbers import finite, sum_or_zero
from riskloom.functions.times import timestamp_literal, as_timestamp
from riskloom.operators.reshape import aggregate_to_rows
from riskloom.profiling.overview import row_count
from riskloom.schemas import CUSTOMER_ID, TRANSACTION_TIME, TRANSACTION_ID
from riskloom.sources.scratch import materialize

_REPEATED_ROW = "repeated_row"


def _build_quality_rules(snapshot: datetime = DEFAULT_SNAPSHOT) -> dict[str, Column]:
    amount = finite("amount")
    value = finite("txn_value")
    return {
        "null_customer": isnull(CUSTOMER_ID),
        "null_time": isnull(TRANSACTION_TIME),
        "malformed_time": isnotnull(TRANSACTION_TIME) & isnull("_instant"),
        "after_snapshot": col("_instant") > timestamp_literal(snapshot),
        "missing_amount": amount.isNull(),
        "missing_value": value.isNull(),
        "negative_value": value < 0,
        "value_mismatch": value != F.abs(amount),
        _REPEATED_ROW: col("copies") > 1,
        "conflicting_id": col("_variants") > 1,
    }


def failing_rows(
    transactions: DataFrame, snapshot: datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return distinct rows that violate a rule, with their ``copies`` and ``broken_rules``."""
    violations = [
        when(rule, name) for name, rule in _build_quality_rules(snapshot).items()
    ]
    return (
        _with_duplicate_counts(transactions)
        .withColumn("_instant", as_timestamp(transactions))
        .filter(coalesce(*violations).isNotNull())
        .select(
            *transactions.columns,
            "copies",
            split(concat_ws(",", *violations), ",").alias("broken_rules"),
        )
    )


def _with_duplicate_counts(transactions: DataFrame) -> DataFrame:
    """Deduplicate rows, counting occurrences (``copies``) and distinct rows per ID (``_variants``).

    A row with a unique ID cannot have duplicates or conflicts. IDs are therefore counted first,
    and only the few rows with a duplicate or null ID are grouped by all columns.
    """
    has_id = isnotnull(TRANSACTION_ID)
    id_counts = transactions.filter(has_id).groupBy(TRANSACTION_ID).count()
    duplicate_ids = materialize(
        id_counts.filter(col("count") > 1).select(TRANSACTION_ID)
    )

    unique_df = transactions.filter(has_id).join(
        duplicate_ids, TRANSACTION_ID, "left_anti"
    )
    deduplicated_df = materialize(
        transactions.join(duplicate_ids, TRANSACTION_ID, "left_semi")
        .unionByName(transactions.filter(~has_id))
        .groupBy(transactions.columns)
        .agg(count("*").alias("copies"))
    )
    variant_counts = (
        deduplicated_df.filter(has_id)
        .groupBy(TRANSACTION_ID)
        .agg(count("*").alias("_variants"))
    )
    return deduplicated_df.join(
        materialize(variant_counts), TRANSACTION_ID, "left"
    ).unionByName(unique_df.withColumn("copies", lit(1)), allowMissingColumns=True)


def count_rule_violations(failing_df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, given ``failing_rows`` output.

    The first occurrence of a row does not count as a duplicate.
    """

    def build_violation_aggs(rule: str) -> dict[str, Column]:
        num_rows = col("copies") - int(rule == _REPEATED_ROW)
        violates_rule = array_contains("broken_rules", rule)
        return {
            "rule_name": lit(rule),
            "failed_rows": sum_or_zero(when(violates_rule, num_rows)),
        }

    counts = aggregate_to_rows(
        failing_df, map(build_violation_aggs, _build_quality_rules())
    )
    return counts.withColumn("total_rows", row_count(transactions))
