"""Queries for customer aggregates and the features derived from them."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.features import rfm
from riskloom.features.preprocessor import (
    NUMERIC_FEATURES,
    Preprocessor,
    fit_levels,
    fit_scales,
)
from riskloom.features.stages import CustomerRollup, FeatureEncoder
from riskloom.plans.features import (
    build_features,
    encode_transactions,
    fit_preprocessing,
)
from riskloom.profiling.numbers import numeric_summary
from riskloom.queries.dataset import FEED, FEED_SNAPSHOT, HISTORY, load, get_table_path
from riskloom.schemas import CUSTOMER_ID
from riskloom.sources.files import join_path
from riskloom.sources.scratch import new_scratch_path, materialize


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value (RFM) and most used categories."""
    return rfm.customer_rfm(load(spark, data_dir, HISTORY))


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's activity, monetary metrics, primary customer and primary provider."""
    return rfm.account_rollup(load(spark, data_dir, HISTORY))


def transaction_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC hour, day and month to transactions, dropping ID and constant columns."""
    return rfm.with_time_parts(load(spark, data_dir, HISTORY))


def customer_debits_and_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's debits and credits separately, since the total nets them out."""
    return rfm.debits_and_credits(load(spark, data_dir, HISTORY))


def rfm_weekly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time RFM metrics for twelve weekly snapshots."""
    return rfm.weekly_snapshots(load(spark, data_dir, HISTORY))


def customer_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the unscaled customer metrics to show why they need a log transform."""
    customers = materialize(rfm.customer_measures(load(spark, data_dir, HISTORY)))
    column_renames = {"column_name": "feature", "value_count": "customer_count"}
    return numeric_summary(customers).withColumnsRenamed(column_renames)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the log transform and standardisation parameters."""
    customers = rfm.customer_measures(load(spark, data_dir, HISTORY))
    path = new_scratch_path(spark, "scaler")
    Preprocessor(scales=fit_scales(customers)).save(spark, path)
    return Preprocessor.load(spark, path).scale_table(spark)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indicator columns of the fitted one-hot encoding, in order."""
    return fit_levels(customer_rfm(spark, data_dir))


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return its output in long format, by customer and feature."""
    output = build_features(
        spark, get_table_path(data_dir, HISTORY), new_scratch_path(spark, "features")
    )
    return output.preprocessor.to_long_form(output.features)


def feed_features_from_saved_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed customers' features with a reloaded MLlib pipeline fitted on the history."""
    history = load(spark, data_dir, HISTORY)
    path = new_scratch_path(spark, "stages")
    encoder = FeatureEncoder().fit(CustomerRollup().transform(history))
    PipelineModel([CustomerRollup(FEED_SNAPSHOT), encoder]).save(path)
    pipeline_model = PipelineModel.load(path)
    features = pipeline_model.transform(load(spark, data_dir, FEED))
    return pipeline_model.stages[-1].preprocessor.to_long_form(features)


def encode_feed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode feed customers with the preprocessor fitted on the history.

    Unseen categories are encoded as all zeros.
    """
    output_dir = new_scratch_path(spark, "encoding")
    fit_preprocessing(load(spark, data_dir, HISTORY), output_dir)
    preprocessor_path = join_path(output_dir, "preprocessor")
    encoded_df = encode_transactions(
        load(spark, data_dir, FEED), preprocessor_path, output_dir, FEED_SNAPSHOT
    )
    indicators = {
        f"{name.removeprefix('most_used_')}_feature_no": encoded_df[name].feature_no
        for name in rfm.MODE_COLUMNS
    }
    return encoded_df.withColumns(indicators).select(
        CUSTOMER_ID, *NUMERIC_FEATURES, *indicators
    )
