"""Tests for profiling report edge cases and the error bounds of approximate reports."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom.plans.profile import profile_transactions, validate_transactions
from riskloom.profiling import categories, correlations, numbers
from riskloom.profiling.distributions import Distributions, signed_series
from riskloom.queries import profiling as queries
from riskloom.queries.dataset import HISTORY, load, get_table_path
from riskloom.sources.tables import read_table
from tests.support import (
    collect_by_key,
    make_transaction,
    get_physical_plan,
    collect_records,
    count_shuffled_rows,
    transactions,
)


@pytest.fixture(params=["sample_data", "rough_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(data_dir) -> pd.DataFrame:
    return pd.read_parquet(get_table_path(data_dir, HISTORY))


def create_amounts_df(spark, values):
    return spark.createDataFrame(pd.DataFrame({"amount": np.array(values, float)}))


def finite_values(column: pd.Series) -> np.ndarray:
    return column[np.isfinite(column)].to_numpy()


def assert_near_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_box_statistics_histogram_and_density_for_small_series(spark):
    df = create_amounts_df(spark, [1, 2, 3, 4, 5, 6, 7, 100])
    (box_stats,) = numbers.box_statistics(df, numbers.numeric_summary(df)).collect()
    assert box_stats == ("amount", 8, 2.75, 4.5, 6.25, -2.5, 11.5, 1, 7, 1)

    distributions = Distributions(df, signed_series())
    bins = dict(distributions.histograms().select("bin_no", "row_count").collect())
    assert bins == dict.fromkeys(range(1, 51), 0) | {1: 2, 2: 2, 3: 2, 4: 1, 50: 1}
    point = collect_by_key(distributions.density_curves(points=199), "grid_x")[4.5]
    assert (point["bandwidth"], point["density"]) == pytest.approx(
        (22.431634, 0.015497), abs=1e-6
    )


def test_constant_series_has_padded_histogram_and_no_density_curve(spark):
    distributions = Distributions(create_amounts_df(spark, [3, 3, 0]), signed_series())
    bins = collect_by_key(distributions.histograms(), "bin_no")
    assert (bins[1]["bin_low"], bins[50]["bin_high"], bins[26]["row_count"]) == (
        2.5,
        3.5,
        2,
    )
    assert distributions.density_curves().isEmpty()
    assert distributions.approx_density_curves().isEmpty()


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    df = create_amounts_df(spark, [-1.5, -1, 5, 5.5, np.inf, -np.inf, np.nan])
    outliers = numbers.find_outliers(df, {"amount": (-1.0, 5.0)}, keep=[]).collect()
    assert sorted(outliers) == [("amount", -1.5, "low", -1), ("amount", 5.5, "high", 5)]
    assert numbers.find_outliers(df, {"amount": (None, None)}, keep=[]).isEmpty()


def test_outlier_filter_is_pushed_down_to_scan(spark, small_data):
    outliers_df = numbers.find_outliers(
        load(spark, small_data, HISTORY), {"amount": (-1.0, 5.0)}, keep=[]
    )
    assert "Or(LessThan(amount,-1.0),GreaterThan(amount,5.0))" in get_physical_plan(
        outliers_df
    )


def test_correlations_of_constant_and_borderline_pairs(spark):
    rows = [(0.0, 0.0, 0.1), (1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (None, 5.0, 0.7)] * 33
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(7)
    matrix_df = correlations.correlation_matrix(df).withColumn(
        "strong", correlations.is_strong()
    )
    pairs = collect_by_key(matrix_df, "column_a", "column_b")
    assert pairs["a", "b"]["correlation"] == pytest.approx(0.5)
    assert pairs["a", "b"]["strong"]
    assert (pairs["c", "a"]["pair_rows"], pairs["c", "a"]["correlation"]) == (99, None)


@pytest.mark.parametrize("rows", [0, 1, 50])
def test_constant_feature_has_null_correlation(spark, rows):
    labelled_df = spark.range(rows).selectExpr("0.1D AS x", "id % 2 AS is_high_risk")
    (pair,) = correlations.feature_correlations(labelled_df).collect()
    assert pair == ("x", "is_high_risk", None, False)


def test_top_categories_applies_partial_limit_before_window_shuffle(spark, small_data):
    plan = get_physical_plan(
        categories.top_categories(load(spark, small_data, HISTORY))
    )
    assert "row_number(), 10, Partial" in plan


def test_profile_job_writes_all_reports(spark, small_data, output):
    profile_transactions(spark, get_table_path(small_data, HISTORY), output)
    row_counts = {
        path.name: read_table(spark, str(path)).count()
        for path in Path(output).iterdir()
    }
    expected = {
        "shape": 1,
        "preview": 5,
        "columns": 15,
        "numeric_summary": 5,
        "box_statistics": 2,
    }
    expected |= {"histograms": 150, "density_curves": 600, "correlations": 25}
    assert set(row_counts) == {
        *expected,
        "top_categories",
        "missing_values",
        "outliers",
    }
    assert expected.items() <= row_counts.items() and all(row_counts.values())


def test_failing_rows_are_written_with_violated_rules(spark, output):
    rows = [
        make_transaction(transaction_id="fine"),
        *[make_transaction(transaction_id="copied", amount=float("nan"))] * 3,
        make_transaction(transaction_id="clash", batch_id="one"),
        make_transaction(transaction_id="clash", batch_id="two", txn_value=-10.0),
    ]
    counts = collect_by_key(
        validate_transactions(transactions(spark, rows), output), "rule_name"
    )
    assert [
        counts[rule]["failed_rows"] for rule in ("repeated_row", "missing_amount")
    ] == [2, 3]
    written_df = read_table(spark, f"{output}/failing_rows")
    failing_df = written_df.select("batch_id", "copies", "broken_rules")
    assert sorted(failing_df.collect()) == [
        ("B1", 3, ["missing_amount", "repeated_row"]),
        ("one", 1, ["conflicting_id"]),
        ("two", 1, ["negative_value", "value_mismatch", "conflicting_id"]),
    ]


def test_approx_quartiles_are_within_error_bounds(spark, data_dir, history):
    rows = queries.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(rows) == 15
    for column, percentile, count, estimate in rows:
        assert count == len(finite_values(history[column]))
        assert_near_quantile(estimate, finite_values(history[column]), percentile / 100)


def test_approx_box_statistics_are_within_error_bounds(spark, data_dir, history):
    finite_pdf = history[np.isfinite(history.txn_value)]
    groups = dict(
        list(finite_pdf.txn_value.groupby(finite_pdf.provider_id.fillna("nan")))
    )
    box_stats = collect_by_key(
        queries.approx_box_outliers(spark, data_dir), "provider_id"
    )
    assert set(box_stats) == set(groups)
    for provider_id, stats in box_stats.items():
        values = groups[provider_id].to_numpy()
        assert_near_quantile(stats["q1"], values, 0.25)
        assert_near_quantile(stats["q3"], values, 0.75)
        is_outlier = (values < stats["low_fence"]) | (values > stats["high_fence"])
        assert (stats["value_count"], stats["outlier_rows"]) == (
            len(values),
            is_outlier.sum(),
        )


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir, history):
    rows = queries.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 15
    for column, non_null_count, estimate in rows:
        assert non_null_count == history[column].count()
        assert estimate == pytest.approx(history[column].nunique(), rel=0.05, abs=2)


def test_approx_frequent_values_match_exact_counts(spark, data_dir, history):
    expected = []
    for column in ("customer_id", "account_id", "subscription_id", "provider_id"):
        non_null_count, counts = history[column].count(), history[column].value_counts()
        frequent = counts[100 * counts >= non_null_count]
        expected += [
            (column, value, non_null_count, count) for value, count in frequent.items()
        ]
    assert sorted(queries.approx_frequent_values(spark, data_dir).collect()) == sorted(
        expected
    )


def test_approx_densities_are_within_error_bounds(spark, data_dir):
    exact_pdf = pd.DataFrame(collect_records(queries.density_curves(spark, data_dir)))
    approx_pdf = pd.DataFrame(
        collect_records(queries.approx_density_curves(spark, data_dir))
    )
    joined_pdf = exact_pdf.merge(approx_pdf, on=["series_name", "point_no", "grid_x"])
    peaks = joined_pdf.groupby("series_name").density.transform("max")
    assert len(joined_pdf) == 600
    assert (
        (joined_pdf.density - joined_pdf.density_estimate).abs() <= 0.001 * peaks
    ).all()


def test_activity_scans_once_and_shuffles_each_customer_once(spark, tmp_path):
    timestamps = [f"2018-{n:02}-{n:02}T{n:02}:00:00Z" for n in range(1, 13)]
    rows = [
        make_transaction(customer_id=f"C{n}", transaction_start_time=timestamp)
        for n in range(100)
        for timestamp in timestamps
    ]
    transactions(spark, rows).coalesce(1).write.parquet(
        path := str(tmp_path / "payments")
    )
    activity_df = categories.activity_by_time_part(spark.read.parquet(path))
    assert get_physical_plan(activity_df).count("FileScan") == 1
    assert count_shuffled_rows(activity_df) < 2 * 100
    assert [row["customer_count"] for row in collect_records(activity_df)] == [100] * 36


def test_activity_handles_null_and_malformed_values(spark):
    earliest = "1969-01-01T00:00:00Z"
    latest = "2018-12-31T23:59:59Z"
    # The malformed timestamps and values are synthetic test data.
    rows = [
        ("A", latest, 4.0),
        ("A", latest, 4.0),
        ("a", latest, np.inf),
        ("", latest, None),
    ]
    rows += [
        (None, latest, 1.0),
        (None, earliest, np.nan),
        ("A", "soon", 9.0),
        ("B", None, 9.0),
    ]
    columns = "customer_id", "transaction_start_time", "txn_value"
    df = transactions(
        spark, [make_transaction(**dict(zip(columns, row))) for row in rows]
    )
    assert sorted(categories.activity_by_time_part(df).collect()) == [
        ("day", 1, 1, 0, 0.0, None),
        ("day", 31, 5, 3, 9.0, 3.0),
        ("hour", 0, 1, 0, 0.0, None),
        ("hour", 23, 5, 3, 9.0, 3.0),
        ("month", 1, 1, 0, 0.0, None),
        ("month", 12, 5, 3, 9.0, 3.0),
    ]
    for no_timestamps_df in (df.where("txn_value = 9"), df.limit(0)):
        assert collect_records(categories.activity_by_time_part(no_timestamps_df)) == []
