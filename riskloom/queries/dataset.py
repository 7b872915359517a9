"""The standard tables in a data directory, each stored as ``<name>.parquet``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import join_path
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.tables import read_table

HISTORY = "raw_transactions"
FEED = "transaction_feed"
EXPORT_LINES = "export_lines"
DEFINITIONS = "variable_definitions"
LABELLED = "labelled_customers"
REQUESTS = "scoring_requests"
MODELS = "model_versions"
RUNS = "training_runs"
PREDICTIONS = "holdout_predictions"
TABLES = (
    HISTORY,
    FEED,
    EXPORT_LINES,
    DEFINITIONS,
    LABELLED,
    REQUESTS,
    MODELS,
    RUNS,
    PREDICTIONS,
)

# Reference timestamp for computing recency after the feed has been delivered.
FEED_SNAPSHOT = datetime(2019, 1, 7, tzinfo=UTC)


def get_table_path(data_dir: str, table_name: str) -> str:
    return join_path(data_dir, f"{table_name}.parquet")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, get_table_path(data_dir, table_name))


def get_model_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    return ModelRegistry(spark, get_table_path(data_dir, MODELS))
