"""Queries for transaction ingestion, validation and incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import feed, ingest, profile
from riskloom.profiling import overview
from riskloom.queries.dataset import (
    DEFINITIONS,
    EXPORT_LINES,
    FEED,
    HISTORY,
    LABELLED,
    load,
)
from riskloom.schemas import CUSTOMER_ID, LABEL
from riskloom.sources.exports import infer_column_types
from riskloom.sources.feature_csv import read_feature_csv, write_feature_csv
from riskloom.sources.scratch import new_scratch_path


def ingest_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed transaction table, quarantining malformed lines."""
    return ingest.ingest_lines(
        load(spark, data_dir, EXPORT_LINES), new_scratch_path(spark, "ingest")
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each exported column's type and count its non-numeric values."""
    return infer_column_types(load(spark, data_dir, EXPORT_LINES))


def csv_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, skipped and rejected lines in each export, by reason."""
    return ingest.audit_export_lines(
        load(spark, data_dir, EXPORT_LINES), new_scratch_path(spark, "audit")
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the variable definitions with each transaction column's type and non-missing count."""
    definitions = load(spark, data_dir, DEFINITIONS)
    return overview.data_dictionary(definitions, load(spark, data_dir, HISTORY))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions that violate each rule on keys, timestamps, amounts and duplicates."""
    history = load(spark, data_dir, HISTORY)
    return profile.validate_transactions(history, new_scratch_path(spark, "validation"))


def labelled_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table to CSV and read it back. The round trip is lossless."""
    path = new_scratch_path(spark, "labelled-csv")
    write_feature_csv(load(spark, data_dir, LABELLED), path)
    return read_feature_csv(spark, path, required=(CUSTOMER_ID, LABEL))


def upsert_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new, late-arriving and corrected payments and return the merged table."""
    store = feed.TransactionStore(spark, new_scratch_path(spark, "upsert"))
    store.create(load(spark, data_dir, HISTORY))
    store.merge(load(spark, data_dir, FEED), delivery=FEED)
    return store.read()


def refresh_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the customers affected by the feed and return the full customer table."""
    customer_view = feed.CustomerView(spark, new_scratch_path(spark, "refresh"))
    customer_view.create(load(spark, data_dir, HISTORY))
    customer_view.apply(load(spark, data_dir, FEED), delivery=FEED)
    return customer_view.read()
