"""Transaction distributions by category, ID and time component."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from riskloom.features.rfm import clean_transactions
from riskloom.functions.names import column
from riskloom.functions.numbers import finite, sum_or_zero
from riskloom.functions.times import utc_parts
from riskloom.operators.reshape import stack, stack_categories
from riskloom.operators.sketches import coalesce_for_sketching
from riskloom.profiling.overview import row_count
from riskloom.schemas import CUSTOMER_ID, TRANSACTION_TIME

# Categorical transaction columns charted in the profile.
KEY_CATEGORIES = (
    "currency_code",
    "product_category",
    "channel_id",
    "pricing_strategy",
    "fraud_result",
)

# Upper bound for hour, day-of-month and month values.
_MAX_TIME_PART = 31


def top_categories(
    df: DataFrame, column_names: Sequence[str] = KEY_CATEGORIES, top_n: int = 10
) -> DataFrame:
    """Return each column's most frequent values as strings, breaking ties in ascending order.

    Spark applies the rank limit in every task before the window shuffle.
    """
    counts = (
        stack_categories(df, column_names).groupBy("column_name", "value_text").count()
    )
    rank_window = Window.partitionBy("column_name").orderBy(desc("count"), "value_text")
    return counts.select(
        "column_name",
        row_number().over(rank_window).alias("rank_no"),
        "value_text",
        col("count").alias("row_count"),
    ).filter(col("rank_no") <= top_n)


def frequent_values(
    df: DataFrame, column_names: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return counts for values that make up at least ``min_support`` of a column's non-null rows.

    A Misra-Gries pass finds up to about ``1 / min_support`` candidates per column. A second pass
    counts each candidate and puts all other values in one bucket, which avoids shuffling
    high-cardinality IDs.
    """
    string_df = df.select(
        [column(name).cast("string").alias(name) for name in column_names]
    )
    candidates = dict(
        zip(
            column_names,
            coalesce_for_sketching(string_df)
            .freqItems(list(column_names), 0.9 * min_support)
            .first(),
        )
    )

    def build_group_key(name: str) -> Column:
        value = column(name)
        is_candidate = value.isin(
            [text for text in candidates[name] if text is not None]
        )
        return when(
            value.isNotNull(), struct(when(is_candidate, value).alias("value_text"))
        )

    counts = (
        stack(
            string_df, {name: build_group_key(name) for name in column_names}, "tally"
        )
        .filter(isnotnull("tally"))
        .groupBy("column_name", "tally.value_text")
        .count()
    )
    return counts.select(
        "column_name",
        "value_text",
        F.sum("count").over(Window.partitionBy("column_name")).alias("present_rows"),
        col("count").alias("row_estimate"),
    ).filter(
        isnotnull("value_text")
        & (col("row_estimate") / col("present_rows") >= min_support)
    )


def fraud_rates(transactions: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute total, reviewed and fraud row counts, fraud rate and fraud value per column value."""
    is_fraud = col("fraud_result") == 1
    return (
        stack_categories(transactions, column_names, keep=["fraud_result", "txn_value"])
        .groupBy("column_name", "value_text")
        .agg(
            count("*").alias("row_count"),
            count("fraud_result").alias("reviewed_rows"),
            count_if(is_fraud).alias("fraud_rows"),
            try_divide(count_if(is_fraud), count("fraud_result")).alias("fraud_rate"),
            sum_or_zero(when(is_fraud, finite("txn_value"))).alias("fraud_value"),
        )
    )


def compute_category_drift(
    history: DataFrame, feed: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Compare value counts and shares between the history and the feed, flagging unseen values."""
    tagged_history = history.select(*column_names, lit(False).alias("is_new"))
    tagged_feed = feed.select(*column_names, lit(True).alias("is_new"))
    counts = (
        stack_categories(
            tagged_history.union(tagged_feed), column_names, keep=["is_new"]
        )
        .groupBy("column_name", "value_text")
        .agg(
            count_if(~col("is_new")).alias("history_rows"),
            count_if("is_new").alias("feed_rows"),
        )
    )
    return counts.withColumns(
        {
            "history_share": try_divide("history_rows", row_count(history)),
            "feed_share": try_divide("feed_rows", row_count(feed)),
            "is_unseen": col("history_rows") == 0,
        }
    )


def activity_by_time_part(transactions: DataFrame) -> DataFrame:
    """Aggregate payment count, distinct customers and value by UTC hour, day of month and month.

    A single scan uses two grouping sets: time for the sums, and customer for the distinct counts.
    Each group records its hours, days and months in bitmasks and is counted once per set bit.
    A task therefore shuffles one row per customer, regardless of payment frequency or timing.
    """
    time_parts = utc_parts(col(TRANSACTION_TIME))
    payments = clean_transactions(transactions).withColumns(time_parts)
    is_time_group = grouping(CUSTOMER_ID) == 1
    value = when(is_time_group, col("txn_value"))
    grouped_df = payments.groupingSets(
        [list(time_parts), [CUSTOMER_ID]], CUSTOMER_ID, *time_parts
    ).agg(
        count_if(is_time_group).alias("row_count"),
        count(value).alias("value_count"),
        F.sum(value).alias("value_sum"),
        *[_bitmask_agg(name).alias(f"{name}_flags") for name in time_parts],
    )
    bitmasks = {name: col(f"{name}_flags") for name in time_parts}
    return (
        stack(
            grouped_df,
            bitmasks,
            "flags",
            [CUSTOMER_ID, "row_count", "value_count", "value_sum"],
        )
        .withColumn("part_value", explode(sequence(lit(0), lit(_MAX_TIME_PART))))
        .filter(bit_get("flags", "part_value") == 1)
        .groupBy(col("column_name").alias("time_part"), "part_value")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            count(CUSTOMER_ID).alias("customer_count"),
            sum_or_zero("value_sum").alias("total_value"),
            try_divide(F.sum("value_sum"), F.sum("value_count")).alias("avg_value"),
        )
    )


def _bitmask_agg(time_part: str) -> Column:
    """Build a bitmask with bit n set if n occurs, avoiding the per-task sort of ``collect_set``."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), col(time_part)))
