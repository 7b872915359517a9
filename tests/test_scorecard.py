"""Tests for WoE encoding, scorecards, drift and explanations. Request bodies are synthetic."""

import itertools
import json
import math
import random
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from riskloom.evaluation.drift import report_drift
from riskloom.features.evidence import WoeEncoding
from riskloom.models.explanation import explain_margins
from riskloom.models.model import (
    BOOSTED,
    LOGISTIC,
    TreeNode,
    RiskModel,
    with_probabilities,
)
from riskloom.models.scorecard import Scorecard
from riskloom.plans.scorecard import (
    build_scorecard,
    explain_high_risk_decisions,
    fit_woe_encoding,
)
from riskloom.queries.dataset import LABELLED, load, get_model_registry
from riskloom.queries.scorecards import (
    monotone_woe_bins,
    scorecard_reasons,
    woe_scorecard,
)
from riskloom.queries.scoring import explain_boosted_scores
from riskloom.schemas import REQUESTS_SCHEMA
from riskloom.sources.tables import read_table
from tests.logistic_checks import compute_exact_margins
from tests.support import (
    assert_same_rows,
    collect_by_key,
    pairwise_auc,
    get_physical_plan,
)


@pytest.fixture
def few(spark):
    rows = [("a", 0.0, 0), ("b", 0.0, 0), ("c", 0.0, 1), ("d", 5.0, 1)]
    return spark.createDataFrame(rows, "customer_id string, x double, is_high_risk int")


def test_woe_matches_manual_calculation(spark, few, output):
    bins = collect_by_key(fit_woe_encoding(few, output), "bin_no")
    # The smoothed bin counts are 2.5 and 0.5 for low risk, and 1.5 and 1.5 for high risk.
    expected_woe = [math.log(5 / 3), math.log(1 / 3)]
    assert list(bins[0].values())[2:7] == pytest.approx([0, 0, 2, 1, expected_woe[0]])
    assert bins[1]["information_value"] == pytest.approx(
        (expected_woe[0] - expected_woe[1]) / 3
    )
    unseen_df = spark.createDataFrame([(-1.0,), (0.001,)], "x double")
    encoded_df = WoeEncoding.load(spark, f"{output}/evidence").transform(unseen_df, [])
    assert [row.x for row in encoded_df.collect()] == pytest.approx(expected_woe)


def test_monotone_bins_match_manual_calculation(spark, output):
    # High-risk counts out of ten customers per value. Value 2 breaks monotonicity; 4 ties with 3.
    high_risk_counts = {0: 1, 1: 5, 2: 3, 3: 8, 4: 8}
    rows = [
        (1.0 * x, 4.0 - x, 7.0, int(n < count))
        for x, count in high_risk_counts.items()
        for n in range(10)
    ]
    labelled_df = spark.createDataFrame(
        rows, "up double, down double, flat double, is_high_risk int"
    )
    bins_df = fit_woe_encoding(labelled_df, output, monotone=True)
    actual = bins_df.select(
        "feature", "min_value", "max_value", "high_risk_count"
    ).collect()
    assert sorted(actual) == [
        ("down", 0, 1, 16),
        ("down", 2, 3, 8),
        ("down", 4, 4, 1),
        ("flat", 7, 7, 25),
        ("up", 0, 0, 1),
        ("up", 1, 2, 8),
        ("up", 3, 4, 16),
    ]


def is_monotone(values):
    return len(set(np.sign(np.diff(values)))) <= 1


def test_monotone_bins_cover_all_customers(spark, sample_data):
    labelled_pdf = load(spark, sample_data, LABELLED).toPandas()
    bins_pdf = monotone_woe_bins(spark, sample_data).toPandas().sort_values("bin_no")
    assert set(bins_pdf.feature) == set(labelled_pdf.columns[1:-1])
    assert (bins_pdf.feature == "recency").sum() > 3
    for feature, feature_bins in bins_pdf.groupby("feature"):
        assert is_monotone(feature_bins.woe) and feature_bins.woe.is_unique
        labels = labelled_pdf.groupby(
            np.searchsorted(feature_bins.max_value, labelled_pdf[feature])
        ).is_high_risk
        assert list(feature_bins.high_risk_count) == list(labels.sum())
        assert list(feature_bins.low_risk_count) == list(labels.size() - labels.sum())


def test_monotone_scorecard_has_monotone_points(spark, sample_data, output):
    build_scorecard(load(spark, sample_data, LABELLED), output, monotone=True)
    points_pdf = read_table(spark, f"{output}/points").toPandas().sort_values("bin_no")
    assert points_pdf.groupby("feature").points.agg(is_monotone).all()
    assert read_table(spark, f"{output}/runs").first().roc_auc > 0.85


def test_scorecard_matches_exact_fit_on_training_set(spark, sample_data, output):
    labelled_df = load(spark, sample_data, LABELLED)
    scores_df = build_scorecard(labelled_df, output)
    scored_pdf = labelled_df.toPandas().merge(scores_df.toPandas())
    features = labelled_df.columns[1:-1]
    is_train = scored_pdf.split_name == "train"
    encoded_pdf = scored_pdf.copy()
    points_pdf = read_table(spark, f"{output}/points").toPandas()
    total_points = points_pdf[points_pdf.feature.isna()].points.item()
    for feature in features:
        values = np.sort(scored_pdf[feature][is_train])
        deciles = np.unique(values[np.arange(1, 10) * (len(values) - 1) // 10])
        bins = pd.Series(
            np.searchsorted(
                [0] if "most_used" in feature else deciles, scored_pdf[feature]
            )
        )
        counts = pd.crosstab(bins[is_train], scored_pdf.is_high_risk[is_train]) + 0.5
        proportions = counts / counts.sum()
        encoded_pdf[feature] = bins.map(np.log(proportions[0] / proportions[1])).fillna(
            0
        )
        total_points += bins.map(
            points_pdf[points_pdf.feature == feature].set_index("bin_no").points
        )

    expected = 1 / (
        1 + np.exp(-compute_exact_margins(encoded_pdf, features, fitted_on=is_train))
    )
    assert scored_pdf.probability.to_numpy() == pytest.approx(expected, abs=1e-4)
    odds = (1 - scored_pdf.probability) / scored_pdf.probability
    assert scored_pdf.score_points.to_numpy() == pytest.approx(
        600 + 20 * np.log2(odds / 50)
    )
    assert scored_pdf.score_points.to_numpy() == pytest.approx(total_points)
    test_pdf = scored_pdf[~is_train]
    run = read_table(spark, f"{output}/runs").first()
    assert run.roc_auc == pytest.approx(
        pairwise_auc(test_pdf.is_high_risk, test_pdf.probability)
    )

    columns = ["customer_id", "probability", "score_points"]
    rescored_df = Scorecard.load(spark, f"{output}/scorecard").score(labelled_df)
    assert_same_rows(
        rescored_df.select(columns), scores_df.select(columns), tolerance=0
    )


def test_reasons_are_ranked_by_points_below_best_bin(spark, output):
    encoding = WoeEncoding(
        dict.fromkeys("abc", [0.0]), {"a": [1, -1], "b": [-2, 1], "c": [0, -2]}
    )
    scorecard = Scorecard(encoding, 0.0, dict.fromkeys("abc", -math.log(2)), {})
    scorecard.save(spark, f"{output}/scorecard")
    rows = [("worst", 1, 0, 1), ("poor", 0, 0, 0), ("fair", 0, 1, 0)]
    customers_df = spark.createDataFrame(rows, ["customer_id", *"abc"])
    reasons = sorted(
        explain_high_risk_decisions(
            customers_df, f"{output}/scorecard", output
        ).collect()
    )
    assert [(*row[:3], round(row[3], 6)) for row in reasons] == [
        ("poor", 1, "b", 60),
        ("worst", 1, "b", 60),
        ("worst", 2, "a", 40),
        ("worst", 3, "c", 40),
    ]


def test_customers_with_reasons_match_predicted_high_risk_customers(spark, small_data):
    high_risk_df = woe_scorecard(spark, small_data).where("predicted_class = 1")
    top_reasons_df = scorecard_reasons(spark, small_data).where("reason_no = 1")
    assert_same_rows(
        top_reasons_df.select("customer_id"), high_risk_df.select("customer_id")
    )


def test_single_class_input_produces_no_scorecard(few, output):
    assert build_scorecard(few.where("is_high_risk = 0"), output).isEmpty()


def test_drift_matches_manual_calculation(spark, few, output):
    def make_request(request_id, day, features):
        return (
            request_id,
            datetime(2019, 1, day, 0, 30, tzinfo=UTC),
            json.dumps({"features": features}),
        )

    requests = [
        make_request(1, 1, {"x": 9}),
        make_request(1, 1, {"x": 9}),
        make_request(2, 1, "refused"),
    ]
    requests += [
        make_request(3 + n, 2, features)
        for n, features in enumerate([{}, {}, {"X": 1}, {"x": 5}])
    ]
    model = RiskModel(LOGISTIC, ("x",), weights=(0.25,))
    drift_df = report_drift(
        spark.createDataFrame(requests, REQUESTS_SCHEMA), few, model, output
    )
    actual_metrics = {
        (day.day, name): metrics for day, name, *metrics in drift_df.collect()
    }

    def approx_psi(actual, expected):
        a, e = (
            (np.array(counts) + 0.5) / (sum(counts) + len(counts) / 2)
            for counts in (actual, expected)
        )
        return pytest.approx(np.sum((a - e) * np.log(a / e)))

    assert actual_metrics == {
        (1, "x"): [1, 2, approx_psi([0, 1], [3, 1])],
        (1, "probability"): [1, 3, approx_psi([0, 0, 1], [3, 1, 0])],
        (2, "x"): [4, 2, 0],
        (2, "probability"): [4, 2, 0],
    }


def random_boosted_model(rng: random.Random, feature_names: str) -> RiskModel:
    def build_subtree(tree_no: int, node_no: int):
        if node_no >= 31 or rng.random() < 0.15:
            return [TreeNode(tree_no, node_no, leaf_value=rng.uniform(-1, 1))]
        split = (
            rng.choice(feature_names),
            rng.choice([-1.0, 0.0, 0.5, 1.0]),
            2 * node_no + 1,
            2 * node_no + 2,
        )
        return [
            TreeNode(tree_no, node_no, *split),
            *build_subtree(tree_no, split[2]),
            *build_subtree(tree_no, split[3]),
        ]

    nodes = [node for tree_no in range(12) for node in build_subtree(tree_no, 0)]
    return RiskModel(BOOSTED, (*feature_names, "unused"), 0.3, nodes=tuple(nodes))


def test_contributions_match_brute_force_shapley_values(spark):
    rng = random.Random(1)
    model = random_boosted_model(rng, "abcde")
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}

    def compute_margin(values):
        total = model.intercept
        for node in (node for node in model.nodes if node.node_no == 0):
            while node.feature:
                is_below_threshold = values.get(node.feature, 0) < node.threshold
                node = nodes[
                    node.tree_no, node.yes_node if is_below_threshold else node.no_node
                ]
            total += node.leaf_value
        return total

    columns = ["a", "b", "c", "d", "unused"]
    rows = [(n, *rng.choices([-2.0, -1.0, 0.0, 0.5, 3.0], k=5)) for n in range(25)]
    explanations_df = explain_margins(
        spark.createDataFrame(rows, ["customer_id", *columns]), model
    )
    assert get_physical_plan(explanations_df).count("ArrowEvalPython") == 1
    actual = collect_by_key(explanations_df, "customer_id", "feature")
    permutations = list(itertools.permutations(columns))
    for customer_id, *row in rows:
        values, shapley_values = dict(zip(columns, row)), dict.fromkeys(
            model.feature_names, 0.0
        )
        for order in permutations:
            margins = [
                compute_margin({name: values[name] for name in order[:size]})
                for size in range(6)
            ]
            for name, marginal_contribution in zip(order, np.diff(margins)):
                shapley_values[name] += marginal_contribution / len(permutations)
        for name, contribution in shapley_values.items():
            expected = [
                values.get(name, 0),
                contribution,
                compute_margin({}),
                compute_margin(values),
            ]
            assert list(actual[customer_id, name].values())[2:] == pytest.approx(
                expected, abs=1e-10
            )


def test_summed_contributions_reproduce_served_score(spark, small_data):
    explanations_pdf = explain_boosted_scores(spark, small_data).toPandas()
    assert (
        explanations_pdf.contribution[explanations_pdf.feature_value == 0] == 0
    ).all()
    margins = (
        explanations_pdf.groupby("customer_id").contribution.sum()
        + explanations_pdf.base_margin[0]
    )
    model = get_model_registry(spark, small_data).load(model_type=BOOSTED)
    scored_pdf = with_probabilities(
        load(spark, small_data, LABELLED), {"p": model}
    ).toPandas()
    expected = 1 / (1 + np.exp(-margins[scored_pdf.customer_id]))
    assert scored_pdf.p.tolist() == pytest.approx(expected.tolist())
