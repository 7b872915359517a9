"""Streaming jobs that process all available input and return the contents of their sinks."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.features import fit_preprocessing
from riskloom.queries.dataset import (
    FEED,
    FEED_SNAPSHOT,
    HISTORY,
    MODELS,
    REQUESTS,
    load,
    get_table_path,
)
from riskloom.sources.files import join_path
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import read_table
from riskloom.streaming.customers import track_customers, track_risk
from riskloom.streaming.feed import alert_on_outliers, profile_feed
from riskloom.streaming.requests import monitor_requests, serve_requests


def serve_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a prediction or an error exactly once for each incoming request."""
    requests_path = get_table_path(data_dir, REQUESTS)
    models_path = get_table_path(data_dir, MODELS)
    output = new_scratch_path(spark, "serving")
    serve_requests(spark, requests_path, models_path, output).awaitTermination()
    return read_table(spark, join_path(output, "responses"))


def stream_hourly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, rejections, high-risk predictions and mean probability by hour."""
    requests_path = get_table_path(data_dir, REQUESTS)
    models_path = get_table_path(data_dir, MODELS)
    output = new_scratch_path(spark, "monitoring")
    monitor_requests(spark, requests_path, models_path, output).awaitTermination()
    return read_table(spark, join_path(output, "hours"))


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the unscaled customer RFM table from a transaction stream."""
    output = new_scratch_path(spark, "customers")
    track_customers(spark, get_table_path(data_dir, HISTORY), output).awaitTermination()
    return read_table(spark, join_path(output, "customers"))


def stream_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update customer risk scores from the feed, with scaling and model fixed."""
    preprocessing_output = new_scratch_path(spark, "preprocessing")
    output = new_scratch_path(spark, "risk")
    fit_preprocessing(load(spark, data_dir, HISTORY), preprocessing_output)
    track_risk(
        spark,
        history=get_table_path(data_dir, HISTORY),
        feed=get_table_path(data_dir, FEED),
        registry=get_table_path(data_dir, MODELS),
        output=output,
        snapshot=FEED_SNAPSHOT,
        preprocessor=join_path(preprocessing_output, "preprocessor"),
    ).awaitTermination()
    return read_table(spark, join_path(output, "scores"))


def stream_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's numeric columns by day to detect data quality issues early."""
    output = new_scratch_path(spark, "feed-profile")
    profile_feed(spark, get_table_path(data_dir, FEED), output).awaitTermination()
    return read_table(spark, join_path(output, "profile"))


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming amount or value outside the historical IQR fences."""
    history_path = get_table_path(data_dir, HISTORY)
    feed_path = get_table_path(data_dir, FEED)
    output = new_scratch_path(spark, "alerts")
    alert_on_outliers(spark, history_path, feed_path, output).awaitTermination()
    return read_table(spark, join_path(output, "alerts"))
