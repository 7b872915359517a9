"""Tests for k-means clustering and proxy labelling."""

import numpy as np
import pandas as pd
import pytest

from riskloom.errors import MissingInputError
from riskloom.models import kmeans
from riskloom.models.boosting import BoostingSettings
from riskloom.models.kmeans import CLUSTER_FEATURES, Centres
from riskloom.models.segments import rank_clusters
from riskloom.plans.features import build_features
from riskloom.plans.labels import label_customers, label_feature_file, load_centres
from riskloom.plans.training import TrainingSettings, train_models
from riskloom.queries import segments as queries
from riskloom.queries.dataset import HISTORY, LABELLED, load, get_table_path
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows

FEATURES = list(CLUSTER_FEATURES)


def create_points_df(spark, points):
    return spark.createDataFrame(
        pd.DataFrame(np.array(points, float), columns=FEATURES)
    )


def compute_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centres).sum(axis=2)


def find_best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        centres = rng.choice(points, k, replace=False)
        for _ in range(40):
            assignments = compute_squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[assignments == i].mean(axis=0) for i in np.unique(assignments)]
            )
        costs.append(compute_squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def assert_good_clustering(points: np.ndarray, segments: np.ndarray, k: int) -> None:
    means = np.array([points[segments == segment].mean(axis=0) for segment in range(k)])
    assert np.square(points - means[segments]).sum() <= 1.02 * find_best_kmeans_cost(
        points, k
    )
    assert (
        compute_squared_distances(points, means).argmin(axis=1) == segments
    ).mean() >= 0.99


def test_segments_are_near_optimal(spark, sample_data):
    customers_pdf = pd.read_parquet(get_table_path(sample_data, LABELLED))
    result_pdf = customers_pdf.merge(
        queries.kmeans_segments(spark, sample_data).toPandas()
    )
    assert len(result_pdf) == len(customers_pdf)
    assert_good_clustering(
        result_pdf[FEATURES].to_numpy(), result_pdf.segment.to_numpy(), 3
    )
    assert result_pdf.groupby("segment").recency.mean().is_monotonic_decreasing


@pytest.mark.parametrize("data", ["small_data", "sample_data"])
def test_costs_by_k(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points = pd.read_parquet(get_table_path(data_dir, LABELLED))[FEATURES].to_numpy()
    result_pdf = (
        queries.kmeans_cost_by_k(spark, data_dir)
        .toPandas()
        .sort_values(["k", "segment"])
    )
    assert result_pdf.k.unique().tolist() == [2, 3, 4, 5, 6]
    for k, segments_pdf in result_pdf.groupby("k"):
        centres = segments_pdf.filter(like="centre_").to_numpy()
        squared_distances = compute_squared_distances(points, centres)
        assignments = squared_distances.argmin(axis=1)
        assert segments_pdf.customer_count.tolist() == np.bincount(assignments).tolist()
        costs = np.bincount(assignments, squared_distances.min(axis=1))
        assert segments_pdf.segment_cost.tolist() == pytest.approx(costs)
        assert segments_pdf.segment_cost.sum() <= 1.05 * find_best_kmeans_cost(
            points, k
        )
        assert segments_pdf.centre_recency.is_monotonic_decreasing
        for segment, centre in enumerate(centres):
            assert (
                np.linalg.norm(points[assignments == segment].mean(axis=0) - centre)
                < 0.05
            )


@pytest.mark.parametrize("seed", range(4))
def test_costs_are_near_optimal_on_small_tables(spark, sample_data, seed):
    customers_pdf = pd.read_parquet(get_table_path(sample_data, LABELLED))[FEATURES]
    points = customers_pdf.sample(30, random_state=seed).to_numpy()
    result_pdf = kmeans.cost_by_k(
        create_points_df(spark, points).coalesce(1), [5, 6]
    ).toPandas()
    for k, cost in result_pdf.groupby("k").segment_cost.sum().items():
        assert cost <= 1.05 * find_best_kmeans_cost(points, k)


def test_centres_are_independent_of_partitioning(spark, sample_data):
    customers_df = load(spark, sample_data, LABELLED)
    input_dfs = (customers_df, customers_df.repartition(5))
    original, repartitioned = (kmeans.fit_centres(df, [3])[3] for df in input_dfs)
    assert np.array(original.points) == pytest.approx(np.array(repartitioned.points))


def test_k_above_distinct_point_count_is_skipped(spark):
    close_points = [(0.1, 0, 0, 0)] * 500 + [(0.1001, 0, 0, 0), (0.1002, 0, 0, 0)]
    result_pdf = kmeans.cost_by_k(
        create_points_df(spark, close_points), range(2, 7)
    ).toPandas()
    assert result_pdf.k.tolist() == [2, 2, 3, 3, 3]
    assert result_pdf.customer_count.tolist()[2:] == [1, 1, 500]


def test_extreme_outlier_does_not_collapse_other_clusters(spark):
    inliers = np.random.default_rng(3).normal(0, 0.3, (600, 4)) + np.repeat(
        [[2], [-2]], 300, axis=0
    )
    centres = kmeans.fit_centres(
        create_points_df(spark, [*inliers, (1e9, 0, 0, 0)]), [3]
    )[3]
    assert [point[0] for point in centres.points] == pytest.approx(
        [1e9, 2, -2], abs=0.1
    )


def test_fit_recovers_from_empty_initial_cluster(spark, monkeypatch):
    initial_centres = np.array([(0.0, 0, 0, 0), (9, 0, 0, 0), (500, 0, 0, 0)])
    monkeypatch.setattr(kmeans, "seed_centres", lambda *_: initial_centres[None])
    points = [(10, 0, 0, 0), (7, 0, 0, 0), (0, 0, 0, 0)]
    assert kmeans.fit_centres(create_points_df(spark, points), [3])[3] == Centres.of(
        points
    )


def test_refine_centres_breaks_ties_by_lowest_index_and_keeps_empty_clusters(spark):
    initial_centres = Centres.of([(1, 0, 0, 0), (-1, 0, 0, 0), (50, 0, 0, 0)])
    centres, iterations = kmeans.refine_centres(
        create_points_df(spark, [(0, 0, 0, 0)]), initial_centres
    )
    assert (centres.points, iterations) == (
        ((0, 0, 0, 0), *initial_centres.points[1:]),
        2,
    )


@pytest.mark.parametrize(
    "means, worst",
    [
        ([(30, 5, 900), (30, 2, 900), (30, 2, 100)], 2),
        ([(31, 99, 9999), (30, 1, 1)], 0),
    ],
)
def test_worst_cluster_is_selected_by_recency_then_tiebreakers(spark, means, worst):
    rows = [(cluster_no, *mean) for cluster_no, mean in enumerate(means)]
    clustered_df = spark.createDataFrame(
        rows, ["cluster_no", "recency", "frequency", "total_value"]
    )
    (worst_row,) = rank_clusters(clustered_df).where("is_worst").collect()
    assert worst_row.cluster_no == worst


@pytest.mark.parametrize("data", ["sample_data", "rough_data"])
def test_labelling_job_outputs(spark, request, output, data):
    data_dir = request.getfixturevalue(data)
    history_path = get_table_path(data_dir, HISTORY)
    feature_result = build_features(spark, history_path, f"{output}/built")
    result = label_customers(
        spark, f"{output}/built/features", history_path, f"{output}/labels"
    )

    labelled_df = read_table(spark, f"{output}/labels/labelled")
    assert labelled_df.columns == [*feature_result.features.columns, "is_high_risk"]
    assert_same_rows(labelled_df.drop("is_high_risk"), feature_result.features.dropna())
    quarantine_pdf = read_table(spark, f"{output}/labels/quarantine").toPandas()
    assert len(quarantine_pdf) and quarantine_pdf.isna().any(axis=1).all()

    segments_pdf = result.segments.toPandas()
    scaled_pdf = labelled_df.toPandas().merge(
        segments_pdf[["customer_id", "segment", "is_high_risk"]]
    )
    assert len(scaled_pdf) + len(quarantine_pdf) == feature_result.report["customers"]
    assert (scaled_pdf.is_high_risk == (scaled_pdf.segment == 0)).all()
    points = scaled_pdf[FEATURES].to_numpy()
    assert_good_clustering(points, scaled_pdf.segment.to_numpy(), 3)
    centres = np.array(load_centres(spark, f"{output}/labels").points)
    assert (
        compute_squared_distances(points, centres).argmin(axis=1) == scaled_pdf.segment
    ).all()
    assert segments_pdf.groupby("segment").recency.mean().is_monotonic_decreasing

    assert result.report["high_risk_count"] == scaled_pdf.is_high_risk.sum()
    assert result.report["high_risk_percent"] == pytest.approx(
        100 * scaled_pdf.is_high_risk.mean()
    )
    assert_same_rows(
        queries.label_high_risk_customers(spark, data_dir), result.segments
    )


def test_proxy_label_profile_ranks_segments_in_order(spark, small_data):
    profile_pdf = (
        queries.proxy_label_profile(spark, small_data).toPandas().sort_values("segment")
    )
    ranks = profile_pdf[["segment", "risk_rank", "is_worst"]].to_numpy().tolist()
    assert ranks == [[0, 1, True], [1, 2, False], [2, 3, False]]
    segments = (
        queries.label_high_risk_customers(spark, small_data)
        .toPandas()
        .groupby("segment")
    )
    assert profile_pdf.customer_count.tolist() == segments.size().tolist()
    for name in ("recency", "frequency", "total_value"):
        assert profile_pdf[f"mean_{name}"].tolist() == pytest.approx(
            segments[name].mean().tolist()
        )


def test_external_feature_file_can_be_labelled_and_used_for_training(
    spark, small_data, tmp_path
):
    history_path = get_table_path(small_data, HISTORY)
    input_path = tmp_path / "given.csv"
    output_path = tmp_path / "out"
    features_pdf = (
        build_features(spark, history_path, str(tmp_path / "built"))
        .features.toPandas()
        .dropna()
    )
    renames = {
        "total_value": "Total Value",
        "customer_id": "Customer.Id",
        "recency": "Recency",
    }
    input_pdf = features_pdf[list(renames)].rename(columns=renames).assign(Note="007")
    input_pdf.to_csv(input_path, index=False)

    column_mapping = {"recency": "Recency", "total_value": "Total Value"}
    paths = str(input_path), history_path, str(output_path), str(tmp_path / "labels")
    for _ in range(2):
        result = label_feature_file(spark, *paths, "Customer.Id", column_mapping)
    output_pdf = pd.concat(
        pd.read_csv(file, dtype={"Note": str}) for file in output_path.rglob("*.csv")
    )
    assert list(output_pdf.columns) == [*input_pdf.columns, "is_high_risk"] and set(
        output_pdf.Note
    ) == {"007"}
    assert sorted(output_pdf["Customer.Id"]) == sorted(input_pdf["Customer.Id"])
    assert result.report["clustered_on"] == list(column_mapping.values())
    output_pdf = output_pdf.merge(result.segments.toPandas())
    assert_good_clustering(
        output_pdf[list(column_mapping.values())].to_numpy(),
        output_pdf.segment.to_numpy(),
        3,
    )

    fast_settings = TrainingSettings(
        c_values=(1.0,), boosting=BoostingSettings(trees=1), key="Customer.Id"
    )
    assert (
        train_models(
            spark, str(output_path), str(tmp_path / "training"), fast_settings
        ).count()
        == 2
    )
    with pytest.raises(MissingInputError, match="none of recency, frequency"):
        label_feature_file(spark, *paths, "Customer.Id")
    with pytest.raises(MissingInputError, match="lacks customer_id"):
        label_feature_file(spark, *paths)


def test_labelling_requires_feature_table(spark, small_data, output):
    with pytest.raises(MissingInputError, match="no input"):
        label_customers(
            spark, f"{output}/features", get_table_path(small_data, HISTORY), output
        )
