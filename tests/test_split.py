"""Tests for the stratified train/test split and cross-validation folds."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, format_string

from riskloom.models.split import StratifiedSplit, allocate_test_sizes
from tests.support import assert_same_rows, get_physical_plan


def customers(spark, low_risk_count: int, high_risk_count: int):
    return spark.range(low_risk_count + high_risk_count).select(
        format_string("C%05d", "id").alias("customer_id"),
        (col("id") >= low_risk_count).cast("int").alias("is_high_risk"),
        "id",
    )


@given(st.integers(1, 10**12), st.integers(1, 10**12))
def test_holdout_sizes_sum_to_test_fraction_rounded_up(zeros, ones):
    test_sizes = allocate_test_sizes({0: zeros, 1: ones}, 0.2)
    expected_total = -(-(zeros + ones) // 5)
    assert sum(test_sizes.values()) == expected_total
    assert 0 <= test_sizes[0] - expected_total * zeros // (zeros + ones) <= 1


@pytest.mark.parametrize(
    "zeros, ones, held_out",
    [
        (17, 6, [4, 1]),
        (15, 0, [3, 0]),
        (9, 1, [2, 0]),
        (1, 0, [1, 0]),
        (14_000, 6_001, [2_801, 1_200]),
    ],
)
def test_split_sizes_are_exact_per_class(spark, zeros, ones, held_out):
    labelled_df = customers(spark, zeros, ones)
    split = StratifiedSplit.fit(labelled_df)
    assigned_pdf = split.assign(labelled_df).toPandas()
    for label, expected in enumerate(held_out):
        class_pdf = assigned_pdf[assigned_pdf.is_high_risk == label]
        assert (
            (class_pdf.split_name == "test").sum()
            == class_pdf.fold_no.isna().sum()
            == expected
        )
        fold_sizes = [(class_pdf.fold_no == fold).sum() for fold in range(3)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    test_ids = set(assigned_pdf.id[assigned_pdf.split_name == "test"])
    assert set(split.test(labelled_df).toPandas().id) == test_ids
    assert (
        set(split.train(labelled_df).toPandas().id) == set(assigned_pdf.id) - test_ids
    )


def test_split_depends_on_seed_but_not_partitioning_or_id_order(spark):
    labelled_df = customers(spark, 3_000, 0)
    split = StratifiedSplit.fit(labelled_df)
    shuffled_df = labelled_df.repartition(5).sortWithinPartitions(desc("id"))
    assert_same_rows(
        StratifiedSplit.fit(shuffled_df).assign(shuffled_df), split.assign(labelled_df)
    )
    assert split.test(labelled_df).toPandas().id.mean() == pytest.approx(1_500, abs=150)
    reseeded_test_df = StratifiedSplit.fit(labelled_df, seed=1).test(labelled_df)
    assert reseeded_test_df.intersect(split.test(labelled_df)).count() < 200


def test_split_assignment_does_not_shuffle(spark):
    labelled_df = customers(spark, 20, 10)
    assert "Exchange" not in get_physical_plan(
        StratifiedSplit.fit(labelled_df).assign(labelled_df)
    )
