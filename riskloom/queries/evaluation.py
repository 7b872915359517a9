"""Queries that evaluate past training runs and registered models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation import drift, metrics, runs, versions
from riskloom.queries.dataset import (
    LABELLED,
    PREDICTIONS,
    REQUESTS,
    RUNS,
    load,
    get_model_registry,
)
from riskloom.sources.registry import SERVED_MODEL
from riskloom.sources.scratch import new_scratch_path

_BY_RUN = ("run_id",)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, precision, recall and F1 for the high-risk class."""
    return metrics.classification_metrics(load(spark, data_dir, PREDICTIONS), _BY_RUN)


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC-AUC."""
    return metrics.roc_auc(load(spark, data_dir, PREDICTIONS), _BY_RUN)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC-AUC without ranking its predictions."""
    return metrics.approx_roc_auc(load(spark, data_dir, PREDICTIONS), _BY_RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC and precision-recall curves."""
    return metrics.roc_curve(load(spark, data_dir, PREDICTIONS), _BY_RUN)


def separation_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Gini coefficient, Kolmogorov-Smirnov statistic and optimal threshold."""
    return metrics.separation_metrics(load(spark, data_dir, PREDICTIONS), _BY_RUN)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between false rejections and false approvals across thresholds."""
    return metrics.threshold_sweep(load(spark, data_dir, PREDICTIONS), _BY_RUN)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed high-risk rate in ten bins per run."""
    return metrics.calibration_table(load(spark, data_dir, PREDICTIONS), _BY_RUN)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the experiment history with each run's model type, parameters and five test metrics."""
    records = runs.build_run_records(
        load(spark, data_dir, RUNS), load(spark, data_dir, PREDICTIONS)
    )
    return runs.add_to_history(records, new_scratch_path(spark, "run-history"))


def best_run_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each training session's best run by ROC-AUC, preferring boosting on ties."""
    return runs.select_best_runs(
        load(spark, data_dir, RUNS), load(spark, data_dir, PREDICTIONS)
    )


def evaluate_registered_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered models on the labelled customers to check if the latest is best."""
    models = get_model_registry(spark, data_dir).load_all()
    return versions.evaluate_versions(load(spark, data_dir, LABELLED), models)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decision changes between the previous and latest versions of the served model."""
    latest_models = get_model_registry(spark, data_dir).load_newest(
        SERVED_MODEL, count=2
    )
    return versions.decision_changes(load(spark, data_dir, LABELLED), latest_models)


def request_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature and probability drift of requests from the training population."""
    requests = load(spark, data_dir, REQUESTS)
    labelled = load(spark, data_dir, LABELLED)
    model = get_model_registry(spark, data_dir).load()
    return drift.report_drift(
        requests, labelled, model, new_scratch_path(spark, "drift")
    )
