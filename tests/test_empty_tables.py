"""Test that reports still return their fixed rows with no transactions, customers or requests."""

import pyarrow.parquet as pq
import pytest

from riskloom.queries.catalog import get_all_queries
from riskloom.queries.dataset import MODELS, RUNS, TABLES, get_table_path

ROW_COUNTS = {
    "approx_distinct_counts": 15,
    "approx_numeric_quartiles": 15,
    "box_statistics": 2,
    "build_customer_features": 0,
    "correlation_matrix": 25,
    "density_curves": 0,
    "evaluation_report": 21,
    "explain_boosted_scores": 0,
    "kmeans_cost_by_k": 0,
    "label_prevalence": 17,
    "monotone_woe_bins": 0,
    "numeric_summary": 5,
    "redundant_columns": 15,
    "request_feature_coverage": 22,
    "request_population_drift": 0,
    "scaler_statistics": 6,
    "score_with_best_version": 0,
    "stratified_folds": 0,
    "validate_transactions": 10,
    "weight_of_evidence": 0,
    "woe_scorecard": 0,
}


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        table = pq.read_table(get_table_path(small_data, name))
        pq.write_table(
            table if name in (MODELS, RUNS) else table[:0],
            get_table_path(data_dir, name),
        )
    return data_dir


@pytest.mark.parametrize("name, rows", ROW_COUNTS.items())
def test_row_count(spark, empty_data, name, rows):
    assert len(get_all_queries()[name](spark, empty_data).collect()) == rows


def test_metrics_are_zero_without_customers(spark, empty_data):
    versions_df = get_all_queries()["evaluate_registered_versions"](spark, empty_data)
    metrics_df = versions_df.select(
        "accuracy", "precision_score", "recall_score", "f1_score", "roc_auc"
    )
    assert set(metrics_df.collect()) == {(0, 0, 0, 0, None)}
