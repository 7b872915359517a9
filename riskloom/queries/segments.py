"""Customer segmentation and the proxy label derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.features.columns import feature_names
from riskloom.features.preprocessor import NUMERIC_FEATURES
from riskloom.features.rfm import customer_measures
from riskloom.models import kmeans, segments
from riskloom.plans.features import build_features
from riskloom.plans.feed import merge_transactions
from riskloom.plans.labels import label_customers, segment_customers
from riskloom.profiling import labels
from riskloom.queries.dataset import (
    FEED,
    FEED_SNAPSHOT,
    HISTORY,
    LABELLED,
    load,
    get_table_path,
)
from riskloom.schemas import CUSTOMER_ID
from riskloom.sources.files import join_path
from riskloom.sources.scratch import new_scratch_path, materialize


def label_high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature and labelling jobs and return each customer's segment and proxy label."""
    feature_output = new_scratch_path(spark, "features")
    label_output = new_scratch_path(spark, "labels")
    build_features(spark, get_table_path(data_dir, HISTORY), feature_output)
    features_path = join_path(feature_output, "features")
    customers_path = join_path(feature_output, "customers")
    return label_customers(spark, features_path, customers_path, label_output).segments


def proxy_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the labelling job's segments in unscaled units to show why the first is high risk."""
    labelled_df = label_high_risk_customers(spark, data_dir)
    profile_df = segments.rank_clusters(
        labelled_df.withColumnRenamed("segment", "cluster_no")
    )
    return profile_df.withColumnRenamed("cluster_no", "segment")


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scaled customer features into three segments, using the best of ten k-means runs."""
    return segment_customers(
        load(spark, data_dir, LABELLED), new_scratch_path(spark, "segments")
    )


def kmeans_from_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers from fixed initial centroids for reproducible results."""
    customers_df = load(spark, data_dir, LABELLED)
    centroids, iterations = kmeans.refine_centres(customers_df, segments.AUDIT_CENTRES)
    return centroids.assign(customers_df, "cluster_no").select(
        CUSTOMER_ID,
        "cluster_no",
        "squared_distance",
        lit(iterations).alias("round_count"),
    )


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroids, cluster sizes and costs for k from 2 to 6 to check the choice of k=3."""
    return kmeans.cost_by_k(load(spark, data_dir, LABELLED), range(2, 7))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the reproducible clusters in unscaled units, ranked from highest to lowest risk."""
    customers_df = materialize(customer_measures(load(spark, data_dir, HISTORY)))
    return segments.Segmentation.fit(customers_df).profile(customers_df)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk rank migration after merging the feed, with scaling and centroids fixed."""
    history_df = load(spark, data_dir, HISTORY)
    feed_df = load(spark, data_dir, FEED)
    updated_customers_df = customer_measures(
        merge_transactions(history_df, feed_df), FEED_SNAPSHOT
    )
    return segments.compute_risk_migration(
        customer_measures(history_df), updated_customers_df
    )


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-risk customer rate overall and by channel, category and pricing strategy."""
    labelled_df = load(spark, data_dir, LABELLED)
    return labels.label_prevalence(
        labelled_df, feature_names(labelled_df, leave_out=NUMERIC_FEATURES)
    )


def fraud_by_proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the proxy label against fraud, the only observed adverse outcome."""
    return segments.fraud_by_risk_group(load(spark, data_dir, HISTORY))
