"""Tests for logistic regression, hyperparameter tuning, gradient boosting and the training job."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from riskloom.errors import MissingInputError, UnfittableDataError
from riskloom.features.columns import feature_names
from riskloom.models.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    extract_tree_nodes,
)
from riskloom.models.logistic import (
    LogisticSettings,
    build_coefficient_table,
    fit_logistic,
)
from riskloom.models.model import BOOSTED, RiskModel, with_probabilities
from riskloom.models.split import StratifiedSplit
from riskloom.plans.training import TrainingSettings, train_models, tune_logistic
from riskloom.queries import training as queries
from riskloom.queries.dataset import LABELLED, load, get_table_path
from riskloom.sources.documents import load_document
from riskloom.sources.feature_csv import write_feature_csv
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.tables import read_table
from tests.logistic_checks import (
    assert_at_minimum,
    compute_exact_margins,
    compute_margins,
)
from tests.support import collect_by_key, pairwise_auc

SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=4)


@pytest.fixture(scope="module")
def labelled(spark, sample_data):
    return load(spark, sample_data, LABELLED)


@pytest.fixture(scope="module")
def features(labelled):
    return feature_names(labelled)


@pytest.fixture(scope="module")
def frame(labelled) -> pd.DataFrame:
    return StratifiedSplit.fit(labelled).assign(labelled).toPandas()


def test_logistic_converges_for_each_configuration(spark, frame, features):
    configs = [
        LogisticSettings(0.01, penalize_intercept=True),
        LogisticSettings(10.0, held_out_fold=1),
        LogisticSettings(leave_out=("recency", "frequency")),
    ]
    train_pdf = frame.dropna()
    for config, fit in zip(
        configs, fit_logistic(spark.createDataFrame(train_pdf), features, configs)
    ):
        assert not set(config.leave_out) & set(fit.model.feature_names)
        assert_at_minimum(
            fit.model, config, train_pdf[train_pdf.fold_no != config.held_out_fold]
        )


def test_coefficients_match_mllib(labelled, features, frame):
    assembled_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        labelled
    )
    expected = LogisticRegression(
        labelCol="is_high_risk",
        regParam=1 / len(frame),
        standardization=False,
        tol=1e-12,
        maxIter=300,
    ).fit(assembled_df)
    terms = collect_by_key(
        build_coefficient_table(labelled), "penalize_intercept", "term"
    )
    actual = np.array(
        [terms[False, name]["coefficient"] for name in (*features, "intercept")]
    )
    assert len(terms) == 46
    assert actual == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-3
    )

    margin = frame[features].to_numpy() @ actual[:-1] + actual[-1]
    loss = np.sum(np.logaddexp(0, margin) - frame.is_high_risk * margin)
    penalty = actual[:-1] @ actual[:-1] / 2
    assert terms[False, "intercept"]["objective"] == pytest.approx(loss + penalty)


def test_logistic_converges_on_separable_classes_with_extreme_values(spark):
    train_pdf = pd.DataFrame({"x": [-1e4, -2.0, -0.001, 0.001, 3.0, 1e3], "same": 1.0})
    train_pdf["is_high_risk"] = (train_pdf.x > 0).astype(int)
    settings = LogisticSettings(10.0)
    (fit,) = fit_logistic(spark.createDataFrame(train_pdf), ["x", "same"], [settings])
    assert_at_minimum(fit.model, settings, train_pdf)


def test_coefficient_table_is_empty_for_single_class(labelled):
    assert build_coefficient_table(labelled.where("is_high_risk = 1")).isEmpty()


def test_logistic_rejects_null_features(labelled):
    with_nulls_df = labelled.withColumn(
        "recency", when(col("recency") < 2, col("recency"))
    )
    with pytest.raises(UnfittableDataError, match="finite"):
        fit_logistic(with_nulls_df, ["recency"])


def test_grid_search(spark, labelled, features, frame, output):
    registry = ModelRegistry(spark, output)
    result_pdf = tune_logistic(labelled, registry).toPandas()
    (best,) = result_pdf[result_pdf.is_best].itertuples()
    assert len(result_pdf) == 8 and best.mean_auc == result_pdf.mean_auc.max()
    assert result_pdf.test_auc.notna().tolist() == result_pdf.is_best.tolist()

    train_pdf = frame.dropna()
    test_pdf = frame[frame.split_name == "test"]
    settings = LogisticSettings(best.c_value, best.penalize_intercept)
    saved_model = registry.load()
    assert_at_minimum(saved_model, settings, train_pdf)
    assert (best.train_rows, saved_model.params["c"]) == (
        len(train_pdf),
        str(best.c_value),
    )
    assert best.test_auc == pytest.approx(
        pairwise_auc(test_pdf.is_high_risk, compute_margins(saved_model, test_pdf))
    )

    for row in result_pdf.itertuples():
        exact_margins = compute_exact_margins(
            frame, features, row.c_value, row.penalize_intercept
        )
        full_dataset_auc = pairwise_auc(frame.is_high_risk, exact_margins)
        assert abs(row.mean_auc - full_dataset_auc) <= 0.06
        assert not abs(row.test_auc - full_dataset_auc) > 0.06

    validation_pdf = train_pdf[train_pdf.fold_no == 2]
    (fit,) = fit_logistic(
        spark.createDataFrame(train_pdf.drop(validation_pdf.index)),
        features,
        [settings],
    )
    expected_auc = pairwise_auc(
        validation_pdf.is_high_risk, compute_margins(fit.model, validation_pdf)
    )
    assert best.auc_fold_2 == pytest.approx(expected_auc)


def test_grid_search_tie_break_prefers_smallest_c_and_penalized_intercept(
    spark, labelled, output
):
    separable_df = labelled.selectExpr(
        "customer_id", "is_high_risk", "double(is_high_risk) AS x"
    )
    best = (
        tune_logistic(separable_df, ModelRegistry(spark, output))
        .where("is_best")
        .first()
    )
    assert (best.mean_auc, best.c_value, best.penalize_intercept) == (1, 0.01, True)


def test_grid_search_raises_when_fold_is_missing_a_class(spark, labelled, output):
    imbalanced_df = labelled.where("is_high_risk = 0").union(
        labelled.where("is_high_risk = 1").limit(2)
    )
    with pytest.raises(UnfittableDataError, match="no customer of class 1"):
        tune_logistic(imbalanced_df, ModelRegistry(spark, output))


def test_excluding_label_features_lowers_auc(spark, sample_data, frame, features):
    metrics = collect_by_key(
        queries.train_without_label_features(spark, sample_data), "feature_set"
    )
    full = metrics["all"]
    reduced = metrics["without_label_features"]
    assert (full["feature_count"], reduced["feature_count"]) == (22, 18)
    assert (full["train_rows"], full["test_rows"]) == (1_600, 400)
    assert full["roc_auc"] > reduced["roc_auc"] > 0.5
    for row, feature_cols in ((full, features), (reduced, features[4:])):
        exact_margins = compute_exact_margins(frame, feature_cols)
        assert (
            abs(row["roc_auc"] - pairwise_auc(frame.is_high_risk, exact_margins))
            <= 0.08
        )
        assert (
            abs(row["accuracy"] - np.mean((exact_margins > 0) == frame.is_high_risk))
            <= 0.08
        )


def test_converted_tree_probabilities_match_mllib(spark, labelled):
    bin_edges = {"recency": [-1.0, -0.25, 0.5], "frequency": [0.0, 1.0]}
    bin_cols = {
        f"{name}_bin": sum((col(name) > edge).cast("double") for edge in feature_edges)
        for name, feature_edges in bin_edges.items()
    }
    assembler = VectorAssembler(
        inputCols=[*bin_cols, "most_used_channel_app"], outputCol="features"
    )
    boundary_df = labelled.withColumns({"recency": lit(0.5), "frequency": lit(0.0)})
    train_df, scoring_df = (
        assembler.transform(df.withColumns(bin_cols))
        for df in (labelled, labelled.union(boundary_df))
    )
    ensemble = GBTClassifier(labelCol="is_high_risk", maxIter=5).fit(train_df)
    features = (*bin_edges, "most_used_channel_app")
    model = RiskModel(
        BOOSTED,
        features,
        nodes=extract_tree_nodes(spark, ensemble, features, bin_edges),
    )
    rows = ensemble.transform(with_probabilities(scoring_df, {"ours": model})).collect()
    assert [row.ours for row in rows] == pytest.approx(
        [row.probability[1] for row in rows]
    )


def test_boosting_is_independent_of_partitioning_and_row_order(labelled, features):
    replicated_df = labelled.withColumn("copy", explode(sequence(lit(1), lit(80))))
    jittered_cols = {
        name: col(name) + F.hash("customer_id", "copy", lit(name)) / 2**32
        for name in features[:6]
    }
    train_df = replicated_df.withColumns(jittered_cols).drop("copy")
    reordered_df = train_df.repartition(8).sortWithinPartitions("recency")
    partitioned_dfs = {"four": train_df.repartition(4), "eight": reordered_df}
    models = {
        name: fit_boosted_trees(df, features, SMALL_BOOSTING_SETTINGS)
        for name, df in partitioned_dfs.items()
    }
    diff_df = with_probabilities(train_df, models).selectExpr(
        "count(*)", "max(abs(four - eight))"
    )
    assert tuple(diff_df.first()) == (160_000, pytest.approx(0, abs=1e-9))


def test_boosting_rebalances_large_partition_across_cores(spark, monkeypatch):
    partition_sizes = []
    original_fit = GBTClassifier.fit

    def fit_spy(classifier, assembled_df):
        partition_counts_df = assembled_df.groupBy(spark_partition_id()).count()
        partition_sizes.extend(row["count"] for row in partition_counts_df.collect())
        return original_fit(classifier, assembled_df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    train_df = spark.range(0, 200_000, 1, 1).selectExpr("double(id % 100) AS x")
    train_df = train_df.withColumn("is_high_risk", expr("int(x >= 70)"))
    scored_df = with_probabilities(
        train_df,
        {"probability": fit_boosted_trees(train_df, ["x"], SMALL_BOOSTING_SETTINGS)},
    )
    num_partitions = min(spark.sparkContext.defaultParallelism, 4)
    assert sum(partition_sizes) == 200_000
    assert partition_sizes == pytest.approx(
        [200_000 / num_partitions] * num_partitions, abs=1
    )
    assert scored_df.where("int(probability > 0.5) != is_high_risk").isEmpty()


def test_boosting_classifies_small_separable_dataset(spark):
    train_df = spark.range(18).selectExpr(
        "double(id) AS x", "int(id >= 17) AS is_high_risk"
    )
    scored_df = with_probabilities(
        train_df,
        {"probability": fit_boosted_trees(train_df, ["x"], SMALL_BOOSTING_SETTINGS)},
    )
    assert all(
        (row.probability > 0.5) == row.is_high_risk for row in scored_df.collect()
    )


def test_registered_models_meet_or_exceed_recency_baseline(spark, sample_data, frame):
    runs = collect_by_key(
        queries.train_and_register_models(spark, sample_data), "model_type"
    )
    baseline_auc = pairwise_auc(frame.is_high_risk, frame.recency)
    assert [runs[name]["model_version"] for name in ("logistic", "boosted")] == [1, 2]
    for run in runs.values():
        assert run["roc_auc"] >= baseline_auc
        assert sum(map(run.get, ("tp", "fp", "fn", "tn"))) == run["test_rows"] == 400


def test_boosted_trees_exceed_recency_baseline_on_holdout(spark, sample_data, frame):
    result_pdf = queries.boosted_trees_holdout(spark, sample_data).toPandas()
    test_pdf = result_pdf[result_pdf.split_name == "test"]
    assert (len(result_pdf), len(test_pdf)) == (2_000, 400)
    assert (result_pdf.predicted_class == (result_pdf.probability > 0.5)).all()
    baseline_auc = pairwise_auc(frame.is_high_risk, frame.recency)
    assert pairwise_auc(test_pdf.is_high_risk, test_pdf.probability) > baseline_auc


def test_training_job_appends_model_versions_and_run_records(
    spark, sample_data, frame, features, output
):
    source_path = get_table_path(sample_data, LABELLED)
    settings = TrainingSettings(boosting=SMALL_BOOSTING_SETTINGS)
    initial_runs = collect_by_key(
        train_models(spark, source_path, output, settings), "model_type"
    )
    registry = ModelRegistry(spark, f"{output}/registry")
    saved_model = registry.load(version=1)

    test_pdf = frame[frame.split_name == "test"]
    assert [
        initial_runs[name]["model_version"] for name in ("logistic", "boosted")
    ] == [1, 2]
    assert (
        initial_runs["logistic"]["tp"]
        == (
            (compute_margins(saved_model, test_pdf) > 0) & (test_pdf.is_high_risk == 1)
        ).sum()
    )
    assert initial_runs["logistic"]["roc_auc"] > pairwise_auc(
        frame.is_high_risk, frame.recency
    )
    (best_run,) = (run for run in initial_runs.values() if run["is_best"])
    assert best_run["roc_auc"] == max(run["roc_auc"] for run in initial_runs.values())
    expected_report = {
        "winner": best_run["model_type"],
        "winner_version": best_run["model_version"],
    }
    assert load_document(spark, f"{output}/report") == expected_report

    train_models(spark, source_path, output, replace(settings, leave_out=("recency",)))
    assert sorted(
        collect_by_key(read_table(spark, f"{output}/runs"), "model_version")
    ) == [1, 2, 3, 4]
    assert registry.load().feature_names == tuple(features[1:])
    assert registry.load(version=1) == saved_model


def test_model_selection_tie_break_prefers_boosted_trees(
    spark, labelled, tmp_path, output
):
    source_path = str(tmp_path / "perfect")
    write_feature_csv(
        labelled.withColumn("recency", col("is_high_risk") * 9.0), source_path
    )
    runs_df = train_models(
        spark, source_path, output, TrainingSettings(boosting=SMALL_BOOSTING_SETTINGS)
    )
    actual = runs_df.select("model_type", "roc_auc", "is_best").collect()
    assert actual == [("logistic", 1, False), ("boosted", 1, True)]


def test_training_job_raises_when_labelled_table_is_missing(spark, output):
    with pytest.raises(MissingInputError, match="no input"):
        train_models(spark, f"{output}/labelled", output)


def test_retrained_model_probabilities_match_after_reload(spark, small_data):
    result_pdf = queries.retrain_next_version(spark, small_data).toPandas()
    assert set(result_pdf.model_version) == {11}
    assert result_pdf.fitted_probability.equals(result_pdf.reloaded_probability)
    customers_pdf = pd.read_parquet(get_table_path(small_data, LABELLED))
    result_pdf = customers_pdf.merge(result_pdf)
    expected_probabilities = 1 / (
        1
        + np.exp(-compute_exact_margins(result_pdf, list(customers_pdf.columns[1:-1])))
    )
    assert np.abs(result_pdf.fitted_probability - expected_probabilities).max() <= 0.01
