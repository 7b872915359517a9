"""Streaming jobs that process scoring requests from a landing directory."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import utc_hour_start
from riskloom.models.scoring import PREDICTION_COLUMNS, THRESHOLD, score_requests
from riskloom.schemas import REQUESTS_SCHEMA
from riskloom.sources.registry import SERVED_MODEL, ModelRegistry
from riskloom.streaming.common import (
    Pace,
    append_to_table,
    deduplicate_rows,
    read_parquet_stream,
    upsert_into_table,
)


def serve_requests(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    model_name: str = SERVED_MODEL,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append a prediction or an error to ``responses`` for every request row.

    The latest model version is loaded once, before the stream starts.
    """
    model = ModelRegistry(spark, registry).load(model_name)
    responses_df = score_requests(
        read_parquet_stream(spark, source, REQUESTS_SCHEMA, pace), model
    ).select(
        "request_id", "received_at", "model_used", *PREDICTION_COLUMNS, "error_text"
    )
    return append_to_table(responses_df, output, "responses", pace)


def monitor_requests(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    model_name: str = SERVED_MODEL,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain total, rejected and high-risk counts and mean probability per UTC hour in ``hours``.

    Each request is counted once, no matter how late a duplicate arrives. Scoring runs before
    deduplication so that request bodies are never shuffled.
    """
    model = ModelRegistry(spark, registry).load(model_name)
    scored_df = score_requests(
        read_parquet_stream(spark, source, REQUESTS_SCHEMA, pace), model
    )
    hour_start = utc_hour_start(col("received_at")).alias("hour_start")
    hourly_metrics_df = (
        deduplicate_rows(
            scored_df.select("request_id", hour_start, "probability"), "request_id"
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("request_count"),
            count_if(isnull("probability")).alias("refused_count"),
            count_if(col("probability") > THRESHOLD).alias("high_risk_count"),
            avg("probability").alias("mean_probability"),
        )
    )
    return upsert_into_table(hourly_metrics_df, output, "hours", ["hour_start"], pace)
