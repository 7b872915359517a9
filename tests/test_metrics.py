"""Tests for classification metrics and the run history."""

import numpy as np
import pandas as pd
import pytest

from riskloom.evaluation import metrics
from riskloom.evaluation.runs import add_to_history
from riskloom.evaluation.versions import decision_changes
from riskloom.operators import running
from riskloom.queries import evaluation as queries
from riskloom.queries.dataset import LABELLED, load, get_model_registry
from tests.support import pairwise_auc


def create_predictions_df(spark, **runs):
    run_pdfs = [
        pd.DataFrame(
            {
                "run": name,
                "is_high_risk": labels,
                "probability": np.array(scores, float),
            }
        )
        for name, (labels, scores) in runs.items()
    ]
    df = spark.createDataFrame(pd.concat(run_pdfs)).replace(float("nan"), None)
    return df.withColumn("predicted_class", (df.probability > 0.5).cast("int")).fillna(
        {"predicted_class": 0}
    )


@pytest.fixture(scope="module")
def hard_runs():
    rng = np.random.default_rng(4)
    labels = (rng.random(4_000) < 0.3).astype(int)
    scores = 1 / (1 + np.exp(-rng.normal(labels, 1)))
    return {
        "smooth": (labels, scores),
        "tied": (labels, scores.round(1)),
        "narrow": (labels, 0.5 + scores * 1e-9),
        "inverted": (labels, 1 - scores),
        "rare": ((np.arange(4_000) < 3).astype(int), scores),
    }


def test_metrics_match_known_values(spark):
    run = ([1, 1, 0, 1, 0, 1, 0, 0], [0.9, 0.6, 0.6, 0.5, 0.4, 0.2, 0.2, 0.1])
    result_df = metrics.evaluate(create_predictions_df(spark, example=run), ["run"])
    assert result_df.select(
        *metrics.OUTCOMES, *metrics.METRICS
    ).first() == pytest.approx((2, 1, 2, 3, 0.625, 2 / 3, 0.5, 4 / 7, 0.75))


def test_degenerate_runs(spark):
    predictions_df = create_predictions_df(
        spark,
        blank=([0, 1], [None, 0]),
        one_class=([0, 0], [0.1, 0.2]),
        flat=([0, 1], [0.3, 0.3]),
    )
    expected = {"blank": 0, "one_class": None, "flat": 0.5}
    exact_df = metrics.evaluate(predictions_df, ["run"])
    assert dict(exact_df.select("run", "roc_auc").collect()) == expected
    assert exact_df.select(*metrics.RATES[1:]).distinct().collect() == [(0, 0, 0)]
    approx_df = metrics.approx_roc_auc(predictions_df, ["run"])
    assert dict(approx_df.select("run", "auc_estimate").collect()) == expected


@pytest.mark.parametrize("rows_per_slice", [300, 250_000])
def test_roc_auc_matches_pairwise_auc(spark, hard_runs, monkeypatch, rows_per_slice):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", rows_per_slice)
    result_df = metrics.evaluate(
        create_predictions_df(spark, **hard_runs), ["run"]
    ).select("run", "roc_auc")
    expected = {name: pairwise_auc(*run) for name, run in hard_runs.items()}
    assert dict(result_df.collect()) == pytest.approx(expected, abs=1e-12)


def test_approx_auc_is_within_tolerance_across_score_distributions(spark, hard_runs):
    result_df = metrics.approx_roc_auc(
        create_predictions_df(spark, **hard_runs), ["run"]
    )
    expected = {name: pairwise_auc(*run) for name, run in hard_runs.items()}
    assert dict(result_df.select("run", "auc_estimate").collect()) == pytest.approx(
        expected, abs=0.002
    )


def test_approx_auc_is_within_tolerance_on_logged_runs(spark, sample_data):
    exact = {
        run_id: values
        for run_id, *values in queries.roc_auc_by_run(spark, sample_data).collect()
    }
    for run_id, *estimated in queries.approx_roc_auc(spark, sample_data).collect():
        assert estimated == pytest.approx(exact.pop(run_id), abs=0.002)
    assert not exact


def test_add_to_history_upserts_by_run_id(spark, output):
    add_to_history(
        spark.createDataFrame([(1, 0.5), (2, 0.6)], ["run_id", "roc_auc"]), output
    )
    updates_df = spark.createDataFrame([(2, 0.7), (3, 0.8)], ["run_id", "roc_auc"])
    assert sorted(add_to_history(updates_df, output).collect()) == [
        (1, 0.5),
        (2, 0.7),
        (3, 0.8),
    ]


def test_single_model_version_has_no_decision_changes(spark, small_data):
    model = get_model_registry(spark, small_data).load()
    assert decision_changes(load(spark, small_data, LABELLED), [model]).isEmpty()
