"""Train/test splitting of labelled customers, classifier training and model registration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.models.logistic import build_coefficient_table
from riskloom.models.model import with_probabilities
from riskloom.models.split import StratifiedSplit
from riskloom.plans import training
from riskloom.plans.end_to_end import ScoringRun
from riskloom.queries.dataset import (
    HISTORY,
    LABELLED,
    load,
    get_table_path,
    get_model_registry,
)
from riskloom.schemas import CUSTOMER_ID, LABEL
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.scratch import new_scratch_path


def _create_empty_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_scratch_path(spark, "registry"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to an exact 80/20 train/test split, stratified by label."""
    return stratified_folds(spark, data_dir).drop("fold_no")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split with training customers assigned to three stratified folds."""
    labelled_df = load(spark, data_dir, LABELLED)
    split_df = StratifiedSplit.fit(labelled_df).assign(labelled_df)
    return split_df.select(CUSTOMER_ID, LABEL, "split_name", "fold_no")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2 logistic regression coefficients, with and without intercept regularisation."""
    return build_coefficient_table(load(spark, data_dir, LABELLED))


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logistic candidate's cross-validated ROC-AUC and the best one's test ROC-AUC."""
    return training.tune_logistic(
        load(spark, data_dir, LABELLED), _create_empty_registry(spark)
    )


def boosted_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training set and predict every customer's class and probability."""
    return training.train_boosted_with_holdout(
        load(spark, data_dir, LABELLED), _create_empty_registry(spark)
    )


def train_without_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much model performance depends on the features that define the proxy label."""
    return training.measure_label_leakage(load(spark, data_dir, LABELLED))


def train_and_register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return both models' test metrics, flagging the better model."""
    output = new_scratch_path(spark, "training")
    metrics_df = training.train_models(
        spark, get_table_path(data_dir, LABELLED), output
    )
    return metrics_df.drop("run_name", "model_name", "params")


def retrain_next_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a retrained model to a copy of the registry, and score before and after reloading it."""
    labelled_df = load(spark, data_dir, LABELLED)
    registry = _create_empty_registry(spark)
    registry.copy_from(get_model_registry(spark, data_dir))
    fitted_model = training.retrain_logistic(labelled_df, registry)
    reloaded_model = registry.load()
    models = {
        "fitted_probability": fitted_model,
        "reloaded_probability": reloaded_model,
    }
    version = lit(reloaded_model.version).alias("model_version")
    return with_probabilities(labelled_df, models).select(CUSTOMER_ID, version, *models)


def transactions_to_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from raw transactions to a risk score per customer."""
    return ScoringRun(
        spark, get_table_path(data_dir, HISTORY), new_scratch_path(spark, "run")
    ).run()


def account_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline keyed by account instead of customer, under a separate model name."""
    settings = training.TrainingSettings(model_name="account_risk", key="account_id")
    output = new_scratch_path(spark, "account-run")
    pipeline = ScoringRun(
        spark, get_table_path(data_dir, HISTORY), output, settings=settings
    )
    pipeline.run()
    return pipeline.described_scores()
