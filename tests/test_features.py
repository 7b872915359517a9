"""Tests for customer-level aggregation and fitted preprocessing."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskloom.errors import MissingInputError
from riskloom.features.columns import exact_names, feature_names, expand_indicators
from riskloom.features.preprocessor import NUMERIC_FEATURES, Preprocessor, fit_levels
from riskloom.features.rfm import (
    MODE_COLUMNS,
    RFM_INPUTS,
    customer_measures,
    customer_rfm,
    weekly_snapshots,
    with_time_parts,
)
from riskloom.features.stages import CustomerRollup, FeatureEncoder
from riskloom.operators import lookup, running
from riskloom.plans.features import build_features
from riskloom.queries.dataset import HISTORY, load
from riskloom.session import settings
from riskloom.sources.documents import load_document
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_transaction,
    get_physical_plan,
    transactions,
)

PAYMENTS = [
    ("C1", "2018-12-01T10:00:00Z", 1000, 1000, "ch_3", "airtime", 2),
    ("C1", "2018-12-10T08:30:00Z", -200, 200, "ch_2", "loans", 2),
    ("C1", "2018-12-19T23:00:00Z", 400, 400, "ch_3", "airtime", 4),
    ("C2", "2018-11-15T02:00:00Z", 500, 500, "ch_1", "tv", 1),
    ("C3", "2018-12-18T00:00:00Z", 50, 50, "ch_3", "utility", 10),
    ("C3", "2018-12-20T01:00:00Z", -50, 50, "ch_2", "airtime", 2),
    ("C4", "2018-12-20T00:00:00Z", 0, 0, None, None, 2),
    ("C5", "2018-12-05T12:00:00Z", None, float("nan"), "ch_1", "tv", 10),
    ("C5", "yesterday", 300, 300, None, "tv", 10),
    (None, "2018-12-06T00:00:00Z", 999, 999, "ch_1", "tv", 1),
]


@pytest.fixture(scope="module")
def history(spark):
    return transactions(spark, (dict(zip(RFM_INPUTS, row)) for row in PAYMENTS))


def test_customer_rfm_aggregates(history):
    actual = {key: values for key, *values in customer_rfm(history).collect()}
    assert actual == {
        "C1": pytest.approx(
            [3, 1600, 533.333333, 600, 1200, "ch_3", "airtime", "2", 0]
        ),
        "C2": [1, 500, 500, 0, 500, "ch_1", "tv", "1", 34],
        "C3": pytest.approx([2, 100, 50, 70.710678, 0, "ch_2", "airtime", "2", -1]),
        "C4": [1, 0, 0, 0, 0, "Missing", "Missing", "2", 0],
        "C5": [1, 300, 300, 0, 300, "ch_1", "tv", "10", 14],
    }


def test_rfm_prunes_columns_and_shuffles_once(spark, small_data):
    plan = get_physical_plan(customer_rfm(load(spark, small_data, HISTORY)))
    assert plan.count("Exchange") == 1
    assert "partial_" in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "batch_id" not in plan


def test_scaled_features_and_level_order(history):
    customers_df = customer_rfm(history)
    preprocessor = Preprocessor.fit(customers_df)
    features = collect_by_key(preprocessor.transform(customers_df), "customer_id")
    assert [features["C1"][name] for name in NUMERIC_FEATURES] == pytest.approx(
        [-0.696315, 1.666606, 1.017029, 0.781629, 1.986318, 1.807016], abs=1e-6
    )
    levels = [
        level.level_text
        for level in preprocessor.levels.orderBy("feature_no").collect()
    ]
    assert levels == [
        "Missing",
        "ch_1",
        "ch_2",
        "ch_3",
        "Missing",
        "airtime",
        "tv",
        "1",
        "2",
        "10",
    ]


def test_saved_scaler_chains_with_categorical_encoding(spark, history, output):
    Preprocessor.fit(customer_measures(history)).save(spark, output)
    customers_df = customer_rfm(history)
    scaler = Preprocessor.load(spark, output)
    chained = replace(
        scaler, categories=tuple(MODE_COLUMNS), levels=fit_levels(customers_df)
    )
    assert_same_rows(
        chained.transform(customers_df),
        Preprocessor.fit(customers_df).transform(customers_df),
    )


def test_unseen_level_encodes_as_zeros(spark, history):
    new_customer_df = customer_rfm(
        transactions(spark, [make_transaction(product_category="loans")])
    )
    preprocessor = Preprocessor.fit(customer_rfm(history))
    long_df = preprocessor.to_long_form(preprocessor.transform(new_customer_df))
    values = dict(long_df.select("feature", "feature_value").collect())
    assert [value for name, value in values.items() if "category" in name] == [0, 0, 0]
    assert values["most_used_pricing_2"] == 1


def test_constant_features_scale_to_zero_and_undefined_features_to_null(spark):
    rows = [
        make_transaction(customer_id=f"C{i}", amount=0.1, txn_value=-1.0)
        for i in range(50)
    ]
    customers_df = customer_rfm(transactions(spark, rows)).repartition(5)
    features_df = (
        Preprocessor.fit(customers_df).transform(customers_df).select(*NUMERIC_FEATURES)
    )
    assert features_df.distinct().collect() == [(0, 0, None, None, 0, 0)]


def test_encoding_is_unchanged_when_levels_exceed_window_and_broadcast_limits(
    history, monkeypatch
):
    def encode_features():
        preprocessor = Preprocessor.fit(customer_rfm(history))
        return preprocessor.to_long_form(preprocessor.transform(customer_rfm(history)))

    expected_df = encode_features()
    monkeypatch.setattr(running, "ROWS_PER_SLICE", 2)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
    with settings(
        history.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(encode_features(), expected_df)


def test_case_sensitive_levels_round_trip_through_storage(spark, tmp_path, output):
    channels = ["APP", "App", "app", "app~", "a.b", "`"]
    source_path = str(tmp_path / "source")
    rows = [
        make_transaction(customer_id=channel, channel_id=channel)
        for channel in channels
    ]
    transactions(spark, rows).write.parquet(source_path)
    preprocessor = build_features(spark, source_path, output).preprocessor
    stored_df = read_table(spark, f"{output}/features")
    assert {f"most_used_channel_{name}" for name in channels} < set(
        exact_names(expand_indicators(stored_df))
    )
    active_df = preprocessor.to_long_form(stored_df).filter("feature_value = 1")
    actual = (
        active_df.filter("feature LIKE '%channel%'")
        .select("customer_id", "feature")
        .collect()
    )
    assert sorted(actual) == sorted(
        (name, f"most_used_channel_{name}") for name in channels
    )


def test_feature_job_writes_all_outputs_and_overwrites_on_rerun(
    spark, history, tmp_path, output
):
    source_path = str(tmp_path / "source")
    history.write.parquet(source_path)
    build_features(spark, source_path, output)
    result = build_features(
        spark, source_path, output, datetime(2018, 12, 30, tzinfo=UTC)
    )

    assert (
        collect_by_key(read_table(spark, f"{output}/customers"), "customer_id")["C4"][
            "recency"
        ]
        == 10
    )
    preprocessor = Preprocessor.load(spark, f"{output}/preprocessor")
    assert replace(preprocessor, levels=None) == replace(
        result.preprocessor, levels=None
    )
    assert_same_rows(preprocessor.levels, result.preprocessor.levels)
    indicators = [
        level.feature for level in preprocessor.levels.orderBy("feature_no").collect()
    ]
    features_df = read_table(spark, f"{output}/features")
    assert feature_names(features_df) == [*NUMERIC_FEATURES, *indicators]
    expected_report = {
        "input_rows": 10,
        "malformed_times": 1,
        "customers": 5,
        "features": 16,
    }
    assert load_document(spark, f"{output}/report") == expected_report


def test_feature_job_reports_missing_column(spark, history, tmp_path, output):
    history.drop("channel_id").write.parquet(str(tmp_path / "source"))
    with pytest.raises(MissingInputError, match="channel_id"):
        build_features(spark, str(tmp_path / "source"), output)


def test_stages_chain_in_mllib_pipeline(history, output):
    snapshot = datetime(2019, 3, 1, tzinfo=UTC)
    Pipeline(stages=[CustomerRollup(snapshot), FeatureEncoder()]).fit(history).save(
        output
    )
    customers_df = customer_rfm(history, snapshot)
    expected_df = Preprocessor.fit(customers_df).transform(customers_df)
    assert_same_rows(PipelineModel.load(output).transform(history), expected_df)


def test_snapshot_cutoff_is_inclusive(spark):
    timestamps = [
        "2018-12-13T00:00:00Z",
        "2018-12-13T00:00:01Z",
        "2018-12-20T00:00:01Z",
    ]
    history_df = transactions(
        spark, [make_transaction(transaction_start_time=ts) for ts in timestamps]
    )
    snapshots_df = (
        weekly_snapshots(history_df)
        .orderBy("snapshot_at")
        .select("recency", "frequency")
    )
    assert snapshots_df.collect() == [(0, 1), (6, 2)]


def test_time_parts_do_not_require_dropped_columns(history):
    result_df = with_time_parts(history.select("batch_id", "transaction_start_time"))
    assert result_df.columns == [
        "transaction_start_time",
        "txn_hour",
        "txn_day",
        "txn_month",
    ]
