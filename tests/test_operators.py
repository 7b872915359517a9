"""Tests for the generic operators against NumPy and plain Python reference results."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, when

from riskloom.operators import lookup, matrix, quantiles, rollup, running
from riskloom.operators.reshape import get_finite_columns
from riskloom.queries import profiling as queries
from riskloom.queries.dataset import HISTORY, get_table_path
from riskloom.session import settings
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_records,
)

LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(1)
    return {
        "one": [4.0],
        "two": [1.0, 2.0],
        "outlier": [1, 2, 3, 4, 5, 6, 7, 100],
        "zeros": [0.0, -0.0, 0.0, -1.0, 1.0],
        "constant": [0.1] * 3_000,
        "halves": [0.0] * 5_000 + [1.0] * 5_000,
        "ties": rng.integers(0, 40, 20_001),
        "long tail": rng.lognormal(5, 3, 60_002),
        "narrow": 1e9 + rng.random(30_003),
        "sorted": np.arange(25_000),
    }


@pytest.mark.parametrize("accuracy, rows_per_slice", [(10_000, 250_000), (50, 500)])
def test_quartiles_are_exact(spark, samples, monkeypatch, accuracy, rows_per_slice):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(running, "ROWS_PER_SLICE", rows_per_slice)
    sample_pdfs = [
        pd.DataFrame({"name": name, "value": np.array(sample, float)})
        for name, sample in samples.items()
    ]
    df = spark.createDataFrame(pd.concat(sample_pdfs)).repartition(7)
    stats = collect_by_key(quantiles.describe(df, ["name"]), "name")
    for name, sample in samples.items():
        actual = [stats[name][column] for column in quantiles.QUARTILES]
        assert actual == pytest.approx(
            np.quantile(sample, [0.25, 0.5, 0.75]), rel=1e-15
        )
        assert stats[name]["value_count"] == len(sample)
    assert stats["outlier"]["std_value"] == pytest.approx(34)
    assert stats["constant"]["std_value"] == 0
    assert stats["one"]["std_value"] is None


@pytest.mark.parametrize("partitions", [1, 40])
def test_quartiles_are_exact_for_every_group_size(spark, monkeypatch, partitions):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 40)
    sizes = np.repeat(np.arange(1, 400), np.arange(1, 400))
    pdf = pd.DataFrame(
        {"size": sizes, "value": np.random.default_rng(6).random(len(sizes))}
    )
    df = spark.createDataFrame(pdf).repartition(partitions)
    result_df = (
        quantiles.describe(df, ["size"]).orderBy("size").select(*quantiles.QUARTILES)
    )
    expected_pdf = pdf.groupby("size").value.quantile([0.25, 0.5, 0.75]).unstack()
    assert np.array(result_df.collect()) == pytest.approx(
        expected_pdf.to_numpy(), rel=1e-12
    )


@pytest.mark.parametrize("rows", [[], [(None,), (float("nan"),), (float("inf"),)]])
def test_column_without_finite_values_has_zero_count_and_null_stats(spark, rows):
    df = spark.createDataFrame(rows, "x double")
    (row,) = quantiles.describe_columns(df, get_finite_columns(df)).collect()
    assert list(row) == ["x", 0] + [None] * 7


@pytest.mark.parametrize("rows_per_slice", [100, 250_000])
def test_running_totals(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", rows_per_slice)
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "group": rng.choice(np.array(["hot", "hot", "cold", None]), 3_000),
            "order": rng.permutation(3_000) - 1_500.0,
            "weight": rng.integers(0, 9, 3_000),
        }
    ).sort_values("order")
    totals_df = running.with_running_totals(
        spark.createDataFrame(pdf),
        ["group"],
        "order",
        {"so_far": "weight"},
        any_large=running.exceeds_window_limit(len(pdf)),
    )
    expected = pdf.groupby("group", dropna=False).weight.cumsum().tolist()
    assert [row.so_far for row in totals_df.orderBy("order").collect()] == expected


def test_small_lookup_is_broadcast(spark):
    lookup_df = lookup.materialize_lookup(spark.range(5).groupBy("id").count())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            spark.range(50).join(lookup_df, "id")
        )


def test_skew_join_splits_hot_key_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 500).alias("key")
    df = spark.range(0, 60_000, 1, 8).select(skewed_key, md5(col("id").cast("string")))
    with settings(spark, LOW_THRESHOLD_CONF):
        joined_df = df.join(lookup.materialize_lookup(df.groupBy("key").count()), "key")
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "query", [queries.box_statistics_by_category, queries.approx_box_outliers]
)
def test_box_statistics_use_skew_join_for_hot_key(spark, monkeypatch, tmp_path, query):
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 500).cast("string")
    columns = {
        "product_category": skewed_key,
        "provider_id": skewed_key,
        "txn_value": F.hash("id") / 7,
    }
    spark.range(0, 60_000, 1, 8).withColumns(columns).write.parquet(
        get_table_path(str(tmp_path), HISTORY)
    )
    expected = collect_records(query(spark, str(tmp_path)))
    plans = []
    materialize = lookup.materialize

    def materialize_spy(df):
        df.collect()
        plans.append(get_physical_plan(df).partition("Initial Plan")[0])
        return materialize(df)

    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    with settings(spark, LOW_THRESHOLD_CONF):
        result_df = query(spark, str(tmp_path))
    join_plans = [plan for plan in plans if "Join" in plan and "txn_value" in plan]
    assert join_plans and all("skew=true" in plan for plan in join_plans)
    assert "txn_value" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_oversized_lookup_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    rows_read = spark.sparkContext.accumulator(0)
    df = spark.range(100).mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), "id long"
    )
    assert (
        lookup.materialize_lookup(df.groupBy("id").count()).count()
        == rows_read.value
        == 100
    )


@pytest.mark.parametrize("rows, parts", [(1, 10), (7, 10), (1_000, 10), (1_000, 255)])
def test_cut_points_match_exact_quantiles(spark, monkeypatch, rows, parts):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", 300)
    values = np.random.default_rng(rows).lognormal(size=rows).round(1)
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    expected = {np.sort(values)[j * (rows - 1) // parts] for j in range(1, parts)}
    assert quantiles.compute_cut_points(df, {"x": col("x")}, parts) == {
        "x": sorted(expected)
    }


@pytest.mark.parametrize("fan_in", [3, 64])
def test_block_sums_cover_every_row(spark, monkeypatch, fan_in):
    monkeypatch.setattr(matrix, "FAN_IN", fan_in)
    df = spark.range(0, 30_000, 1, 12).where("id < 25000")
    with matrix.DistributedMatrix(df, [col("id"), lit(1)]) as dist_matrix:
        assert dist_matrix.sum_blocks(lambda block: block.sum(axis=0)).tolist() == [
            312_487_500,
            25_000,
        ]


def test_block_minima_are_merged_with_tree_aggregate(spark, monkeypatch):
    monkeypatch.setattr(matrix, "FAN_IN", 3)
    dist_matrix = matrix.DistributedMatrix(
        spark.range(0, 120, 1, 12).where("id > 34"), [col("id")]
    )
    patcher = mock.patch.object(
        RDD, "treeAggregate", autospec=True, side_effect=RDD.treeAggregate
    )
    with patcher as tree_aggregate_spy:
        minima = dist_matrix.least_of_blocks(
            lambda block: block.min(axis=0, initial=np.inf)
        )
    assert minima.tolist() == [35]
    assert [call.args[-1] for call in tree_aggregate_spy.call_args_list] == [3]


def test_block_sums_of_empty_table_are_zero(spark):
    dist_matrix = matrix.DistributedMatrix(spark.range(0), [col("id")])
    assert dist_matrix.sum_blocks(lambda block: block.T @ block).tolist() == [[0]]


@pytest.mark.parametrize("max_counters, shuffles", [(72, 1), (3, 3)])
def test_rollup_computes_modes_with_and_without_counters(
    spark, monkeypatch, max_counters, shuffles
):
    monkeypatch.setattr(rollup, "MAX_COUNTERS", max_counters)
    rows = [("tie", 10), ("tie", 2), ("nulls", None), ("nulls", None), ("nulls", 7)]
    rows += [("none", None), ("most", 9), ("most", 9), ("most", 1), (None, 3)]
    df = spark.createDataFrame(rows, "key string, code int")
    df = df.withColumn("blank", lit(None).cast("string"))
    mode_columns = {"top": "code", "nothing": "blank"}
    result_df = rollup.rollup(
        df, "key", {"rows": count("*")}, mode_columns, code_lists_from=df
    )
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == shuffles
    assert sorted(result_df.collect()) == [
        ("most", 3, "9", "Missing"),
        ("none", 1, "Missing", "Missing"),
        ("nulls", 3, "7", "Missing"),
        ("tie", 2, "2", "Missing"),
    ]
