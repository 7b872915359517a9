"""Compare registered model versions on labelled customer data."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
)

from riskloom.evaluation.metrics import RATES, evaluate
from riskloom.models.model import BOOSTED, LOGISTIC, RiskModel, with_probabilities
from riskloom.models.scoring import predicted_class, predict_with_models
from riskloom.schemas import LABEL
from riskloom.sources.tables import from_records

# More models in one scan would make the generated code too large to compile quickly.
_MODELS_PER_SCAN = 8


def _compute_metrics(labelled_df: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Compute metrics per model. The ``model`` column holds its index in ``models``."""
    indexed_models = [(str(index), model) for index, model in enumerate(models)]
    prediction_dfs = [
        predict_with_models(
            labelled_df, dict(indexed_models[start : start + _MODELS_PER_SCAN])
        )
        for start in range(0, len(indexed_models), _MODELS_PER_SCAN)
    ]
    return evaluate(
        functools.reduce(DataFrame.union, prediction_dfs),
        ["model"],
        labelled_df.count(),
    )


def rank_versions(
    labelled_df: DataFrame, models: Sequence[RiskModel]
) -> list[tuple[RiskModel, float | None]]:
    """Return (model, ROC-AUC) pairs, best first. Ties favour boosted, then newer, versions."""
    auc_by_index = dict(
        _compute_metrics(labelled_df, models).select("model", "roc_auc").collect()
    )

    def sort_key(result: tuple[RiskModel, float | None]) -> tuple:
        model, auc = result
        return -1 if auc is None else auc, model.model_type == BOOSTED, model.version

    results = [
        (model, auc_by_index.get(str(index))) for index, model in enumerate(models)
    ]
    return sorted(results, key=sort_key, reverse=True)


def evaluate_versions(labelled_df: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Compute metrics for each model and flag the latest and best version per model name."""
    metrics_df = _compute_metrics(labelled_df, models)
    versions_df = from_records(
        labelled_df.sparkSession,
        (
            {
                "model": str(index),
                "model_name": model.name,
                "model_version": model.version,
                "model_type": model.model_type,
            }
            for index, model in enumerate(models)
        ),
        "model string, model_name string, model_version int, model_type string",
    )
    version = col("model_version")
    name_window = Window.partitionBy("model_name")
    best_version = max_by(version, struct("roc_auc", version)).over(name_window)
    return versions_df.join(metrics_df, "model", "left").select(
        "model_name",
        version,
        "model_type",
        coalesce("test_rows", lit(0)).alias("customer_count"),
        *[coalesce(rate, lit(0.0)).alias(rate) for rate in RATES],
        "roc_auc",
        (version == F.max(version).over(name_window)).alias("is_latest"),
        (version == best_version).alias("is_best"),
    )


def decision_changes(
    labelled_df: DataFrame, models_newest_first: Sequence[RiskModel]
) -> DataFrame:
    """Count customers by their predicted class under the previous and latest models.

    Returns an empty DataFrame if there are fewer than two models.
    """
    if len(models_newest_first) < 2:
        placeholder_model = RiskModel(LOGISTIC, feature_names=())
        return decision_changes(
            labelled_df.filter(lit(False)), [placeholder_model, placeholder_model]
        )
    new_model, old_model = models_newest_first[:2]
    return (
        with_probabilities(labelled_df, {"_old": old_model, "_new": new_model})
        .groupBy(
            predicted_class("_old").alias("old_class"),
            predicted_class("_new").alias("new_class"),
        )
        .agg(
            count("*").alias("customer_count"),
            count_if(col(LABEL) == 1).alias("high_risk_count"),
            avg("_old").alias("mean_old_probability"),
            avg("_new").alias("mean_new_probability"),
        )
    )
