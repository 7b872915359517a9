"""Exploratory data analysis reports for transactions and labelled customers."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import profile
from riskloom.profiling import categories, correlations, labels, numbers, overview
from riskloom.profiling.distributions import (
    Distributions,
    log_series,
    money_series,
    signed_series,
)
from riskloom.queries.dataset import (
    EXPORT_LINES,
    FEED,
    HISTORY,
    LABELLED,
    load,
    get_table_path,
)
from riskloom.schemas import CUSTOMER_ID, MONEY_COLUMNS, TRANSACTION_ID
from riskloom.sources.scratch import new_scratch_path


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports and return one summary row per column."""
    source_path = get_table_path(data_dir, HISTORY)
    return profile.profile_transactions(
        spark, source_path, new_scratch_path(spark, "profile")
    )


def profile_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all CSV export columns, including unknown ones, using their inferred types."""
    lines_df = load(spark, data_dir, EXPORT_LINES)
    return profile.profile_csv_lines(lines_df, new_scratch_path(spark, "profile"))


def transaction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and its first five rows in a deterministic order."""
    return overview.preview(load(spark, data_dir, HISTORY))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction column's position, type and completeness in a single scan."""
    return overview.column_info(load(spark, data_dir, HISTORY))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values, ranked by descending missing count."""
    return overview.missing_values(column_info(spark, data_dir))


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts to identify constant and ID-like columns."""
    return overview.cardinality(load(spark, data_dir, HISTORY))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each column."""
    return overview.approx_cardinality(load(spark, data_dir, HISTORY))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return numbers.numeric_summary(load(spark, data_dir, HISTORY))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric column in a single scan."""
    return numbers.approx_quartiles(load(spark, data_dir, HISTORY))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, IQR fences, whiskers and outlier counts for amount and value."""
    history_df = load(spark, data_dir, HISTORY)
    return numbers.box_statistics(
        history_df, numbers.numeric_summary(history_df, MONEY_COLUMNS)
    )


def box_statistics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the transaction value per product category."""
    history_df = load(spark, data_dir, HISTORY)
    return numbers.boxes_by_category(history_df, "txn_value", "product_category")


def approx_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise value outliers per provider, using IQR fences from approximate quartiles."""
    history_df = load(spark, data_dir, HISTORY)
    return numbers.approx_box_statistics_by_category(
        history_df, "txn_value", "provider_id"
    )


def outlier_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose amount or value falls outside the IQR fences."""
    history_df = load(spark, data_dir, HISTORY)
    fences = numbers.fit_fences(numbers.numeric_summary(history_df, MONEY_COLUMNS))
    return numbers.find_outliers(
        history_df, fences, keep=[TRANSACTION_ID, CUSTOMER_ID]
    ).drop("fence")


def debit_credit_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debit and credit histograms, each binned over its own range."""
    distributions = Distributions(load(spark, data_dir, HISTORY), signed_series())
    return distributions.histograms().withColumnRenamed("series_name", "side")


def value_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of transaction values."""
    distributions = Distributions(load(spark, data_dir, HISTORY), log_series())
    return distributions.histograms().drop("series_name")


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact density curves for debits, credits and log-transformed values."""
    return Distributions(
        load(spark, data_dir, HISTORY), money_series()
    ).density_curves()


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the debit, credit and log-value density curves from finely binned values."""
    return Distributions(
        load(spark, data_dir, HISTORY), money_series()
    ).approx_density_curves()


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each main categorical column."""
    return categories.top_categories(load(spark, data_dir, HISTORY))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, accounts, subscriptions and providers in at least 1% of rows."""
    id_columns = (CUSTOMER_ID, "account_id", "subscription_id", "provider_id")
    return categories.frequent_values(load(spark, data_dir, HISTORY), id_columns)


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per product category, channel, pricing strategy and provider."""
    columns = ("product_category", "channel_id", "pricing_strategy", "provider_id")
    return categories.fraud_rates(load(spark, data_dir, HISTORY), columns)


def feed_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions between the feed and the history, flagging unseen values."""
    history_df = load(spark, data_dir, HISTORY)
    feed_df = load(spark, data_dir, FEED)
    columns = ("channel_id", "product_category", "pricing_strategy")
    return categories.compute_category_drift(history_df, feed_df, columns)


def activity_by_time_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction activity and spend by UTC hour, day and month."""
    return categories.activity_by_time_part(load(spark, data_dir, HISTORY))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for all pairs of numeric transaction columns."""
    return correlations.correlation_matrix(load(spark, data_dir, HISTORY))


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric transaction column pairs with a correlation strength of at least 0.5."""
    return (
        correlation_matrix(spark, data_dir)
        .filter(correlations.is_strong())
        .drop("pair_rows")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among model features and the label to detect redundancy and leakage."""
    return correlations.feature_correlations(load(spark, data_dir, LABELLED))


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's distribution separately for high-risk and low-risk customers."""
    profiles_df = labels.describe_features_by_label(load(spark, data_dir, LABELLED))
    return profiles_df.withColumnsRenamed(
        {"column_name": "feature", "value_count": "customer_count"}
    )
