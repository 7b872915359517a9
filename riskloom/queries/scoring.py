"""Scoring requests and customers with registered models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models import requests
from riskloom.models.model import BOOSTED, LOGISTIC
from riskloom.models.scoring import get_top_risk_reasons
from riskloom.plans import scoring
from riskloom.plans.features import build_features
from riskloom.plans.feed import merge_transactions
from riskloom.plans.labels import label_features
from riskloom.plans.training import retrain_logistic
from riskloom.queries.dataset import (
    FEED,
    FEED_SNAPSHOT,
    HISTORY,
    LABELLED,
    REQUESTS,
    load,
    get_table_path,
    get_model_registry,
)
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.scratch import new_scratch_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct request and report the rejection reason for invalid ones."""
    output = new_scratch_path(spark, "screening")
    return scoring.validate_request_bodies(load(spark, data_dir, REQUESTS), output)


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each valid request's features with the served model's input order."""
    model = get_model_registry(spark, data_dir).load()
    return requests.align_features(load(spark, data_dir, REQUESTS), model)


def request_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature names in requests with those the served model expects."""
    model = get_model_registry(spark, data_dir).load()
    return requests.compute_feature_coverage(load(spark, data_dir, REQUESTS), model)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's prediction, or an error, for every logged request."""
    model = get_model_registry(spark, data_dir).load()
    output = new_scratch_path(spark, "responses")
    return scoring.write_request_scores(load(spark, data_dir, REQUESTS), model, output)


def score_requests_pinned_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON responses that a rollback to the previous model version would produce."""
    registry = get_model_registry(spark, data_dir)
    output = new_scratch_path(spark, "replay")
    model = registry.load(version=registry.previous_version())
    return scoring.replay_requests(load(spark, data_dir, REQUESTS), model, output)


def score_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score precomputed customer features with the latest model."""
    model = get_model_registry(spark, data_dir).load()
    output = new_scratch_path(spark, "scores")
    return scoring.score_feature_table(load(spark, data_dir, LABELLED), model, output)


def score_with_best_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the version of the served model that has the highest ROC-AUC."""
    labelled_df = load(spark, data_dir, LABELLED)
    output = new_scratch_path(spark, "scores")
    return scoring.score_with_best_model(
        get_model_registry(spark, data_dir), labelled_df, labelled_df, output
    )


def score_customers_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer in the raw history with the latest model, without retraining."""
    model = get_model_registry(spark, data_dir).load()
    output = new_scratch_path(spark, "scores")
    return scoring.score_transactions(load(spark, data_dir, HISTORY), model, output)


def rescore_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the preprocessor, centroids and classifier as one version, then score updated data."""
    feature_result = build_features(
        spark, get_table_path(data_dir, HISTORY), new_scratch_path(spark, "features")
    )
    label_result = label_features(
        feature_result.features,
        feature_result.customers,
        new_scratch_path(spark, "labels"),
    )
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    retrain_logistic(
        label_result.labelled,
        registry,
        feature_result.preprocessor,
        label_result.centres,
    )

    merged_df = merge_transactions(
        load(spark, data_dir, HISTORY), load(spark, data_dir, FEED)
    )
    output = new_scratch_path(spark, "scores")
    return scoring.rescore_transactions(
        merged_df, registry.load(), output, FEED_SNAPSHOT
    )


def logistic_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three reasons for each high-risk decision of the latest logistic model."""
    model = get_model_registry(spark, data_dir).load(model_type=LOGISTIC)
    return get_top_risk_reasons(load(spark, data_dir, LABELLED), model)


def explain_boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact feature contributions to each customer's margin in the latest boosted model."""
    model = get_model_registry(spark, data_dir).load(model_type=BOOSTED)
    output = new_scratch_path(spark, "explanations")
    contributions_df = scoring.explain_scores(
        load(spark, data_dir, LABELLED), model, output
    )
    return contributions_df.drop("model_used", "model_version")
