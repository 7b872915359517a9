"""Batch scoring jobs.

Output folder: ``scores`` or ``responses`` holds the predictions, and ``quarantine`` the rows that
could not be scored. Each run overwrites the previous output.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count, lit, map_keys, to_json, when

from riskloom.errors import MissingInputError
from riskloom.evaluation.versions import rank_versions
from riskloom.features.columns import is_complete
from riskloom.features.preprocessor import Preprocessor
from riskloom.features.rfm import DEFAULT_SNAPSHOT, customer_rfm
from riskloom.models.explanation import explain_margins
from riskloom.models.kmeans import CLUSTER_FEATURES
from riskloom.models.model import RiskModel
from riskloom.models.requests import OK, decode_requests
from riskloom.models.scoring import (
    PREDICTION_COLUMNS,
    build_response,
    score_customers,
    score_requests,
)
from riskloom.schemas import CUSTOMER_ID
from riskloom.sources.documents import save_report
from riskloom.sources.files import join_path
from riskloom.sources.registry import SERVED_MODEL, ModelRegistry
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import replace_table
from riskloom.sources.versions import VersionedFolder

_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}


def score_feature_table(
    features: DataFrame, model: RiskModel, output: str
) -> DataFrame:
    """Score precomputed features, matching them to the model's inputs by column name."""
    scores = score_customers(features, model).select(
        CUSTOMER_ID,
        lit(model.name).cast("string").alias("model_used"),
        lit(model.version).cast("int").alias("model_version"),
        *PREDICTION_COLUMNS,
    )
    return replace_table(scores, join_path(output, "scores"))


def score_with_best_model(
    registry: ModelRegistry,
    labelled: DataFrame,
    features: DataFrame,
    output: str,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Evaluate every version of a model on ``labelled`` and score ``features`` with the best one.

    The ``report`` lists each version's ROC-AUC, best first.
    """
    ranking = rank_versions(labelled, registry.load_all(model_name))
    (best_model, best_auc), (runner_up, runner_up_auc), *_ = *ranking, (None, None)
    version_metrics = [
        {"version": model.version, "roc_auc": auc} for model, auc in ranking
    ]
    save_report(
        features.sparkSession,
        output,
        versions=version_metrics,
        winner_version=best_model.version,
    )
    scores = score_customers(features, best_model).select(
        CUSTOMER_ID,
        lit(model_name).alias("model_used"),
        lit(best_model.version).alias("model_version"),
        lit(best_auc).cast("double").alias("test_auc"),
        lit(runner_up and runner_up.version).cast("int").alias("runner_up_version"),
        lit(runner_up_auc).cast("double").alias("runner_up_auc"),
        lit(all(model.version <= best_model.version for model, _ in ranking)).alias(
            "is_latest"
        ),
        *PREDICTION_COLUMNS,
    )
    return replace_table(scores, join_path(output, "scores"))


def explain_scores(features: DataFrame, model: RiskModel, output: str) -> DataFrame:
    """Write ``explanations``: exact feature contributions to each customer's boosted margin."""
    model_metadata = {
        "model_used": lit(model.name),
        "model_version": lit(model.version),
    }
    explanations = explain_margins(features, model).withColumns(model_metadata)
    return replace_table(explanations, join_path(output, "explanations"))


def score_transactions(
    transactions: DataFrame,
    model: RiskModel,
    output: str,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    key: str = CUSTOMER_ID,
) -> DataFrame:
    """Score every customer in a transaction table. ``is_scored`` is false if a feature is null.

    Uses the model's preprocessor, or fits one on these customers if the model has none.
    """
    scores = score_customers(
        _prepare_features(transactions, model, output, snapshot, key), model
    )
    predictions = scores.select(key, "is_scored", *PREDICTION_COLUMNS)
    return replace_table(predictions, join_path(output, "scores"))


def rescore_transactions(
    transactions: DataFrame, model: RiskModel, output: str, snapshot: datetime
) -> DataFrame:
    """Score and segment customers using only a saved model version, without refitting."""
    if model.preprocessor is None or model.centres is None:
        raise MissingInputError(
            "This model was saved without preprocessing or segment centres."
        )
    scores = score_customers(
        _prepare_features(transactions, model, output, snapshot, CUSTOMER_ID), model
    )
    segmented = model.centres.assign(
        scores.filter("is_scored"), "nearest_segment"
    ).select(CUSTOMER_ID, *CLUSTER_FEATURES, "nearest_segment", *PREDICTION_COLUMNS)
    return replace_table(segmented, join_path(output, "scores"))


def _prepare_features(
    transactions: DataFrame, model: RiskModel, output: str, snapshot: datetime, key: str
) -> DataFrame:
    """Return features for all customers. Rows with a null feature are also quarantined unscaled."""
    customers = materialize(customer_rfm(transactions, snapshot, key))
    preprocessor = model.preprocessor or Preprocessor.fit(customers)
    features = preprocessor.transform(customers, key, keep_unscaled=True)
    incomplete = features.filter(~is_complete(features)).select("unscaled.*")
    replace_table(incomplete, join_path(output, "quarantine"))
    return features


def validate_request_bodies(requests: DataFrame, output: str) -> DataFrame:
    """Return each distinct request's outcome and quarantine rejected requests with their body."""
    is_rejected = col("outcome") != OK
    outcomes = materialize(
        decode_requests(requests)
        .groupBy(
            "request_id",
            "outcome",
            array_size(map_keys("features")).alias("feature_count"),
            when(is_rejected, col("body")).alias("body"),
        )
        .agg(count("*").alias("times_logged"))
    )
    rejected = outcomes.filter(is_rejected).select("request_id", "body", "outcome")
    replace_table(rejected, join_path(output, "quarantine"))
    return outcomes.select("request_id", "times_logged", "outcome", "feature_count")


def write_request_scores(
    requests: DataFrame, model: RiskModel, output: str
) -> DataFrame:
    """Write a prediction or an error for every request row."""
    responses = score_requests(requests, model).select(
        "request_id", "model_used", *PREDICTION_COLUMNS, "error_text"
    )
    return replace_table(responses, join_path(output, "responses"))


def replay_requests(requests: DataFrame, model: RiskModel, output: str) -> DataFrame:
    """Score requests and write deduplicated JSON Lines with ``request_id`` and ``response``."""
    spark = requests.sparkSession
    responses = score_requests(requests, model).select(
        "request_id", build_response().alias("response")
    )
    writer = responses.distinct().write.format("json").options(**_IGNORE_NULLS_OPTIONS)
    version_path = VersionedFolder(spark, join_path(output, "responses_json")).write(
        writer
    )
    return spark.read.json(version_path, responses.schema).select(
        "request_id",
        lit(model.version).cast("int").alias("model_version"),
        *[f"response.{name}" for name in PREDICTION_COLUMNS],
        to_json("response", _IGNORE_NULLS_OPTIONS).alias("response"),
    )
