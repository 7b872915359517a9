"""Streaming jobs that monitor data quality in the transaction feed."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import utc_date
from riskloom.operators.quantiles import moment_aggregates
from riskloom.operators.reshape import get_finite_columns, stack
from riskloom.profiling.numbers import fit_fences, numeric_summary, find_outliers
from riskloom.schemas import CUSTOMER_ID, FEED_SCHEMA, MONEY_COLUMNS, TRANSACTION_ID
from riskloom.sources.documents import load_document, save_document
from riskloom.sources.files import join_path
from riskloom.sources.tables import read_table
from riskloom.sources.versions import VersionedFolder
from riskloom.streaming.common import (
    Pace,
    append_to_table,
    read_parquet_stream,
    upsert_into_table,
)


def profile_feed(
    spark: SparkSession, feed: str, output: str, trigger_settings: Pace = Pace()
) -> StreamingQuery:
    """Maintain counts, mean, stddev, min and max per delivery date and column in ``profile``."""
    feed_df = read_parquet_stream(spark, feed, FEED_SCHEMA, trigger_settings).drop(
        "feed_offset"
    )
    dated_df = feed_df.withColumn("delivery_date", utc_date(col("delivered_at")))
    value_count, *statistics = moment_aggregates()
    key_cols = ["delivery_date", "column_name"]
    profile_df = (
        stack(dated_df, get_finite_columns(feed_df), "value", keep=["delivery_date"])
        .groupBy(key_cols)
        .agg(value_count, count_if(isnull("value")).alias("missing_rows"), *statistics)
    )
    return upsert_into_table(profile_df, output, "profile", key_cols, trigger_settings)


def alert_on_outliers(
    spark: SparkSession,
    history: str,
    feed: str,
    output: str,
    trigger_settings: Pace = Pace(),
) -> StreamingQuery:
    """Append monetary values outside the historical data's IQR fences to ``alerts``.

    The fences are fitted and saved on the first run, then reused after a restart.
    """
    feed_df = read_parquet_stream(spark, feed, FEED_SCHEMA, trigger_settings)
    fence_path = join_path(output, "fences")
    if not VersionedFolder(spark, fence_path).exists():
        summary = numeric_summary(
            read_table(spark, history, MONEY_COLUMNS), MONEY_COLUMNS
        )
        save_document(spark, fence_path, fit_fences(summary))
    outliers_df = find_outliers(
        feed_df,
        load_document(spark, fence_path),
        ["feed_offset", TRANSACTION_ID, CUSTOMER_ID],
    )
    alerts_df = outliers_df.select(
        "feed_offset",
        "column_name",
        TRANSACTION_ID,
        CUSTOMER_ID,
        "outlier_value",
        "side",
        "fence",
    )
    return append_to_table(alerts_df, output, "alerts", trigger_settings)
