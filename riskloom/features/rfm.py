"""Customer recency, frequency and monetary value (RFM) features, and related aggregations."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    when,
)

from riskloom.functions.numbers import finite, sample_deviation, sum_or_zero
from riskloom.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    timestamp_literal,
    as_timestamp,
    utc_parts,
    whole_days_between,
)
from riskloom.operators.rollup import rollup
from riskloom.schemas import (
    CUSTOMER_ID,
    MONEY_COLUMNS,
    TRANSACTION_TIME,
    TRANSACTION_ID,
)
from riskloom.sources.tables import require_columns

DEFAULT_SNAPSHOT = datetime(2018, 12, 20, tzinfo=UTC)

# Maps each customer-level mode (most frequent value) column to its source transaction column.
MODE_COLUMNS = {
    "most_used_channel": "channel_id",
    "most_used_category": "product_category",
    "most_used_pricing": "pricing_strategy",
}
RFM_INPUTS = (CUSTOMER_ID, TRANSACTION_TIME, *MONEY_COLUMNS, *MODE_COLUMNS.values())

# ID and constant transaction columns, which carry no information about a customer.
UNINFORMATIVE_COLUMNS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "currency_code",
    "country_code",
)


def rfm_inputs(key: str) -> tuple[str, ...]:
    """Return the columns required to aggregate RFM features by ``key``."""
    return (key, *RFM_INPUTS[1:])


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Parse timestamps, replacing malformed ones and non-finite monetary values with null."""
    money_cols = {name: finite(name) for name in MONEY_COLUMNS}
    return transactions.withColumns(
        {TRANSACTION_TIME: as_timestamp(transactions), **money_cols}
    )


def _rfm_aggregates(snapshot: datetime) -> dict[str, Column]:
    return {
        "frequency": count(TRANSACTION_TIME),
        "total_value": sum_or_zero("txn_value"),
        "avg_value": avg("txn_value"),
        "std_amount": coalesce(sample_deviation("amount"), lit(0.0)),
        "total_amount": sum_or_zero("amount"),
        "recency": whole_days_between(
            F.max(TRANSACTION_TIME), timestamp_literal(snapshot)
        ),
    }


def customer_rfm(
    transactions: DataFrame,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    key: str = CUSTOMER_ID,
    look_ahead: bool = True,
) -> DataFrame:
    """Aggregate to one row per ``key``, with six unscaled metrics and three categorical modes.

    Duplicates and rows after the snapshot are included, so ``recency`` (whole days from the last
    transaction to the snapshot) can be negative. ``frequency`` counts valid timestamps. This is
    a single aggregation with a map-side combine, and it also supports streaming input.

    By default, the distinct category values are looked up first. If ``transactions`` is expensive
    to compute, disable ``look_ahead`` to count them per key and value instead.
    """
    require_columns(transactions, rfm_inputs(key), "The transaction table")
    cleaned_df = _keyed_transactions(transactions, key)
    aggregates = _rfm_aggregates(snapshot)
    *other_metrics, recency = aggregates
    customers = rollup(
        cleaned_df, key, aggregates, MODE_COLUMNS, transactions if look_ahead else None
    )
    return customers.select(key, *other_metrics, *MODE_COLUMNS, recency)


def customer_measures(
    transactions: DataFrame,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    key: str = CUSTOMER_ID,
    **extra_aggregates: Column,
) -> DataFrame:
    """Compute only the numeric metrics of ``customer_rfm``, plus any extra named aggregates."""
    return rollup(
        _keyed_transactions(transactions, key),
        key,
        _rfm_aggregates(snapshot) | extra_aggregates,
    )


def _keyed_transactions(transactions: DataFrame, key: str) -> DataFrame:
    # Cast to string so that a numeric key is not treated as a feature downstream.
    return clean_transactions(transactions).withColumn(key, col(key).cast("string"))


def account_rollup(transactions: DataFrame) -> DataFrame:
    """Aggregate activity, monetary metrics and most frequent customer and provider per account."""
    return rollup(
        clean_transactions(transactions),
        "account_id",
        {
            "transaction_count": count(TRANSACTION_ID),
            "last_time": F.max(TRANSACTION_TIME),
            "total_value": sum_or_zero("txn_value"),
            "total_amount": sum_or_zero("amount"),
            "avg_value": avg("txn_value"),
            "std_value": sample_deviation("txn_value"),
        },
        commonest={"main_customer": CUSTOMER_ID, "main_provider": "provider_id"},
    )


def debits_and_credits(transactions: DataFrame) -> DataFrame:
    """Aggregate each customer's debits (amount > 0) and credits (amount < 0) separately."""
    amount = finite("amount")
    debit = when(amount > 0, amount)
    credit = when(amount < 0, amount)
    return rollup(
        transactions,
        CUSTOMER_ID,
        {
            "debit_rows": count(debit),
            "credit_rows": count(credit),
            "other_rows": count("*") - count(debit) - count(credit),
            "debit_total": sum_or_zero(debit),
            "credit_total": sum_or_zero(credit),
            "avg_debit": avg(debit),
            "avg_credit": avg(credit),
        },
    )


def weekly_snapshots(
    transactions: DataFrame,
    last_snapshot: datetime = DEFAULT_SNAPSHOT,
    num_weeks: int = 12,
) -> DataFrame:
    """Compute point-in-time RFM metrics at weekly snapshots, excluding later transactions.

    Transactions are pre-aggregated by customer and week. Only those partial aggregates, at most
    ``num_weeks`` per customer, are exploded across the later snapshots they contribute to.
    """
    last_snapshot_ts = timestamp_literal(last_snapshot)
    age_in_weeks = floor(
        whole_days_between(col(TRANSACTION_TIME), last_snapshot_ts) / 7
    )
    earliest_snapshot = least(age_in_weeks, lit(num_weeks - 1)).alias("weeks_back")
    weekly_df = (
        clean_transactions(transactions)
        .filter(
            col(CUSTOMER_ID).isNotNull() & (col(TRANSACTION_TIME) <= last_snapshot_ts)
        )
        .groupBy(CUSTOMER_ID, earliest_snapshot)
        .agg(
            F.max(TRANSACTION_TIME).alias("last_time"),
            count("*").alias("payments"),
            count("txn_value").alias("values"),
            F.sum("txn_value").alias("value_sum"),
        )
    )
    snapshot_at = timestamp_micros(
        epoch_micros(last_snapshot) - col("weeks_back") * (7 * MICROS_PER_DAY)
    )
    return (
        weekly_df.repartition(CUSTOMER_ID)
        .withColumn("weeks_back", explode(sequence(lit(0), "weeks_back")))
        .withColumn("snapshot_at", snapshot_at)
        .groupBy("snapshot_at", CUSTOMER_ID)
        .agg(
            whole_days_between(F.max("last_time"), col("snapshot_at")).alias("recency"),
            F.sum("payments").alias("frequency"),
            sum_or_zero("value_sum").alias("total_value"),
            try_divide(F.sum("value_sum"), F.sum("values")).alias("avg_value"),
        )
    )


def with_time_parts(transactions: DataFrame) -> DataFrame:
    """Drop any ID and constant columns, parse the timestamp and add its UTC hour, day and month."""
    parts = {
        f"txn_{name}": part for name, part in utc_parts(col(TRANSACTION_TIME)).items()
    }
    parsed_df = transactions.withColumn(TRANSACTION_TIME, as_timestamp(transactions))
    return parsed_df.drop(*UNINFORMATIVE_COLUMNS).withColumns(parts)
