"""Training jobs: fit classifiers on labelled customers, then evaluate and register them."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, when

from riskloom.evaluation.metrics import METRICS, OUTCOMES, evaluate
from riskloom.features.columns import feature_names
from riskloom.features.preprocessor import Preprocessor
from riskloom.models.boosting import BoostingSettings, fit_boosted_trees
from riskloom.models.kmeans import CLUSTER_FEATURES, Centres
from riskloom.models.logistic import LogisticSettings, fit_logistic
from riskloom.models.model import RiskModel, with_probabilities
from riskloom.models.scoring import predicted_class, predict_with_models
from riskloom.models.split import NUM_FOLDS, SEED, TEST_FRACTION, StratifiedSplit
from riskloom.models.tuning import C_VALUES, cross_validate
from riskloom.schemas import CUSTOMER_ID, LABEL, PARAMS_TYPE
from riskloom.session import run_concurrently
from riskloom.sources.documents import save_report
from riskloom.sources.feature_csv import read_feature_table
from riskloom.sources.files import join_path
from riskloom.sources.registry import SERVED_MODEL, ModelRegistry, serialize_params
from riskloom.sources.scratch import Workspace
from riskloom.sources.tables import Table, from_records

_RUN_RECORD_SCHEMA = ", ".join(
    [
        "run_name string, model_name string, model_type string, model_version int",
        f"params {PARAMS_TYPE.simpleString()}, train_rows bigint, test_rows bigint",
        *[f"{name} bigint" for name in OUTCOMES],
        *[f"{name} double" for name in METRICS],
        "is_best boolean",
    ]
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. ``leave_out`` lists features to exclude; ``key`` is the ID column."""

    model_name: str = SERVED_MODEL
    leave_out: tuple[str, ...] = ()
    test_share: float = TEST_FRACTION
    folds: int = NUM_FOLDS
    seed: int = SEED
    c_values: tuple[float, ...] = C_VALUES
    boosting: BoostingSettings = BoostingSettings()
    key: str = CUSTOMER_ID

    def split(self, labelled: DataFrame) -> StratifiedSplit:
        return StratifiedSplit.fit(
            labelled, self.test_share, self.folds, self.seed, self.key
        )


def train_models(
    spark: SparkSession,
    source: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    preprocessor: Preprocessor | None = None,
    centres: Centres | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Tune a logistic regression, fit boosted trees, and return a run record for each.

    Both are registered as new versions in the output's ``registry``, along with any preprocessor
    and centroids. Their records are appended to ``runs``, and ``report`` names the model with the
    higher test ROC-AUC, preferring boosted trees on a tie. Rerunning with the same ``run_name``
    adds no versions or records.
    """
    labelled = read_feature_table(spark, source, [LABEL], settings.key)
    split, run_name = settings.split(labelled), run_name or uuid.uuid4().hex
    registry = ModelRegistry(spark, join_path(output, "registry"))
    models = registry.registered_under(run_name)
    if not models:
        fitted = _fit_models(labelled, split, settings)
        bundled = [
            replace(model, preprocessor=preprocessor, centres=centres)
            for model in fitted
        ]
        models = registry.register(settings.model_name, bundled, run_name)

    test_metrics = _evaluate_on_test_set(
        labelled, split, {model.model_type: model for model in models}
    )
    metrics_by_type = {row.model: row.asDict() for row in test_metrics.collect()}
    logistic, boosted = models
    logistic_auc, boosted_auc = (
        metrics_by_type[model.model_type]["roc_auc"] or 0 for model in models
    )
    best_model = logistic if logistic_auc > boosted_auc else boosted

    def build_run_record(model: RiskModel) -> dict[str, Any]:
        return metrics_by_type[model.model_type] | {
            "run_name": run_name,
            "model_name": model.name,
            "model_type": model.model_type,
            "model_version": model.version,
            "params": serialize_params(model),
            "train_rows": split.train_rows,
            "is_best": model is best_model,
        }

    records = from_records(spark, map(build_run_record, models), _RUN_RECORD_SCHEMA)
    Table(spark, join_path(output, "runs")).append(records, run_name)
    save_report(
        spark, output, winner=best_model.model_type, winner_version=best_model.version
    )
    return records


def _fit_models(
    labelled: DataFrame, split: StratifiedSplit, settings: TrainingSettings
) -> list[RiskModel]:
    """Fit a tuned logistic regression and boosted trees on the training set only."""
    feature_cols = feature_names(labelled, settings.leave_out)
    with Workspace(labelled.sparkSession, "training") as workspace:
        train_df = workspace.store(split.train(labelled))
        return run_concurrently(
            workspace.spark,
            lambda: cross_validate(
                train_df, feature_cols, settings.c_values, settings.folds
            )[1],
            lambda: fit_boosted_trees(train_df, feature_cols, settings.boosting),
        )


def _evaluate_on_test_set(
    labelled: DataFrame, split: StratifiedSplit, models: Mapping[str, RiskModel]
) -> DataFrame:
    return evaluate(
        predict_with_models(split.test(labelled), models), ["model"], split.test_rows
    )


def tune_logistic(
    labelled: DataFrame,
    registry: ModelRegistry,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Cross-validate the logistic parameter grid, then refit, register and evaluate the best."""
    feature_cols = feature_names(labelled, settings.leave_out)
    split = settings.split(labelled)
    train_df = split.train(labelled)
    candidates, model = cross_validate(
        train_df, feature_cols, settings.c_values, settings.folds
    )
    registry.register(settings.model_name, [model])
    test_auc = (
        _evaluate_on_test_set(labelled, split, {"best": model})
        .select("roc_auc")
        .scalar()
    )

    fold_cols = [f"auc_fold_{fold}" for fold in range(settings.folds)]
    records = (
        {
            "c_value": candidate.settings.c_value,
            "penalize_intercept": candidate.settings.penalize_intercept,
            "train_rows": split.train_rows,
            **dict(zip(fold_cols, candidate.fold_aucs)),
            "mean_auc": candidate.mean_auc,
            "is_best": candidate is candidates[0],
        }
        for candidate in candidates
    )
    schema = (
        "c_value double, penalize_intercept boolean, train_rows bigint, "
        + "".join(f"{name} double, " for name in fold_cols)
        + "mean_auc double, is_best boolean"
    )
    cv_results = from_records(labelled.sparkSession, records, schema)
    return cv_results.withColumn("test_auc", when(col("is_best"), test_auc))


def train_boosted_with_holdout(
    labelled: DataFrame,
    registry: ModelRegistry,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit boosted trees on the training set, register the model, and score all customers."""
    feature_cols = feature_names(labelled, settings.leave_out)
    split = settings.split(labelled)
    model = fit_boosted_trees(split.train(labelled), feature_cols, settings.boosting)
    registry.register(settings.model_name, [model])
    scored = with_probabilities(
        split.assign(labelled).drop("fold_no"), {"probability": model}
    )
    return scored.select(
        CUSTOMER_ID,
        "split_name",
        LABEL,
        "probability",
        predicted_class().alias("predicted_class"),
    )


def measure_label_leakage(
    labelled: DataFrame, label_features: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """Evaluate logistic models with and without the features used to derive the proxy label."""
    split = StratifiedSplit.fit(labelled)
    variants = {
        "all": LogisticSettings(),
        "without_label_features": LogisticSettings(leave_out=tuple(label_features)),
    }
    fits = fit_logistic(
        split.train(labelled), feature_names(labelled), list(variants.values())
    )
    models = {name: fit.model for name, fit in zip(variants, fits)}
    num_features = [len(model.feature_names) for model in models.values()]
    feature_counts = map_from_arrays(lit(list(models)), lit(num_features))
    return _evaluate_on_test_set(labelled, split, models).select(
        col("model").alias("feature_set"),
        feature_counts[col("model")].alias("feature_count"),
        lit(split.train_rows).cast("bigint").alias("train_rows"),
        "test_rows",
        "roc_auc",
        "accuracy",
    )


def retrain_logistic(
    labelled: DataFrame,
    registry: ModelRegistry,
    preprocessor: Preprocessor | None = None,
    centres: Centres | None = None,
    model_name: str = SERVED_MODEL,
) -> RiskModel:
    """Fit the default logistic model on all customers and register it as the next version."""
    (fit,) = fit_logistic(labelled, feature_names(labelled))
    bundled = replace(fit.model, preprocessor=preprocessor, centres=centres)
    return registry.register(model_name, [bundled])[0]
