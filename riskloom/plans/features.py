"""Feature engineering job that aggregates transactions into one feature row per customer.

The output directory contains ``customers`` (unscaled customer table), ``features`` (scaled and
encoded features), ``preprocessor`` (fitted state) and ``report`` (job metrics).
"""

from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from riskloom.features.preprocessor import Preprocessor
from riskloom.features.rfm import DEFAULT_SNAPSHOT, customer_rfm, rfm_inputs
from riskloom.functions.times import as_timestamp, parse_iso_time
from riskloom.plans.ingest import HeaderNames, ingest_folder
from riskloom.schemas import CUSTOMER_ID, TRANSACTION_TIME
from riskloom.session import run_concurrently
from riskloom.sources.documents import save_report
from riskloom.sources.feature_csv import read_feature_csv, write_feature_csv
from riskloom.sources.files import join_path
from riskloom.sources.tables import read_table, replace_table


class FeatureOutput(NamedTuple):
    features: DataFrame
    customers: DataFrame
    preprocessor: Preprocessor
    report: dict[str, Any]


def fit_preprocessing(
    transactions_df: DataFrame,
    output_dir: str,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    key: str = CUSTOMER_ID,
) -> tuple[DataFrame, Preprocessor]:
    """Write the unscaled customer table, then fit a preprocessor on it and save the result."""
    customers_df = replace_table(
        customer_rfm(transactions_df, snapshot, key), join_path(output_dir, "customers")
    )
    preprocessor = Preprocessor.fit(customers_df)
    preprocessor.save(
        transactions_df.sparkSession, join_path(output_dir, "preprocessor")
    )
    return customers_df, preprocessor


def build_features(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    key: str = CUSTOMER_ID,
    iso_times: bool = False,
) -> FeatureOutput:
    """Build features from a Parquet transaction table, overwriting any existing output.

    ``key`` is the grouping column. With ``iso_times``, timestamp strings may use any ISO format.
    """
    transactions_df = read_table(spark, source_path, rfm_inputs(key))
    use_iso_parser = (
        iso_times and dict(transactions_df.dtypes)[TRANSACTION_TIME] == "string"
    )
    timestamp = (
        parse_iso_time(col(TRANSACTION_TIME))
        if use_iso_parser
        else as_timestamp(transactions_df)
    )
    input_counts_df = transactions_df.agg(
        count("*").alias("input_rows"),
        (count(TRANSACTION_TIME) - count(timestamp)).alias("malformed_times"),
    )
    parsed_df = transactions_df.withColumn(TRANSACTION_TIME, timestamp)
    (customers_df, preprocessor), counts = run_concurrently(
        spark,
        lambda: fit_preprocessing(parsed_df, output_dir, snapshot, key),
        input_counts_df.first,
    )
    features_df = replace_table(
        preprocessor.transform(customers_df, key), join_path(output_dir, "features")
    )
    report = save_report(
        spark,
        output_dir,
        **counts.asDict(),
        customers=customers_df.count(),
        features=preprocessor.feature_count(),
    )
    return FeatureOutput(features_df, customers_df, preprocessor, report)


def build_feature_file(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    header_names: HeaderNames = None,
    iso_times: bool = False,
) -> DataFrame:
    """Build features from CSV exports, write them as CSV to ``features_csv`` and read them back."""
    transactions_df = ingest_folder(
        spark, source_path, output_dir, header_names, iso_times
    )
    customers_df, preprocessor = fit_preprocessing(
        transactions_df, output_dir, snapshot
    )
    csv_path = join_path(output_dir, "features_csv")
    write_feature_csv(preprocessor.transform(customers_df), csv_path)
    return read_feature_csv(spark, csv_path)


def encode_transactions(
    transactions_df: DataFrame,
    preprocessor_path: str,
    output_dir: str,
    snapshot: datetime,
) -> DataFrame:
    """Write ``features`` for new transactions using a saved preprocessor, without refitting."""
    preprocessor = Preprocessor.load(transactions_df.sparkSession, preprocessor_path)
    features_df = preprocessor.transform(customer_rfm(transactions_df, snapshot))
    return replace_table(features_df, join_path(output_dir, "features"))
