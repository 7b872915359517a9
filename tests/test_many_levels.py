"""Tests for high-cardinality categorical encoding, using 5,000 synthetic product categories."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, substr

from riskloom.features.columns import feature_names
from riskloom.models.boosting import BoostingSettings
from riskloom.models.logistic import LogisticSettings, fit_logistic
from riskloom.models.model import with_probabilities
from riskloom.plans.end_to_end import ScoringRun
from riskloom.plans.training import TrainingSettings
from riskloom.queries.catalog import get_all_queries
from riskloom.queries.dataset import HISTORY, TABLES, get_table_path
from riskloom.queries.definitions import load_sql_definition
from riskloom.sources.tables import read_table
from tests.logistic_checks import assert_at_minimum, compute_margins
from tests.support import assert_same_rows, make_transaction, run_sql

NUM_LEVELS = 5_000


@pytest.fixture(scope="module")
def data_dir(small_data, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("levels"))
    synthetic_rows = [
        make_transaction(
            transaction_id=f"T{n}",
            customer_id=f"C{n}",
            product_category=f"Kind.{n}",
            txn_value=float(n % 97 * 50),
            transaction_start_time=f"2018-{9 + n % 4:02d}-{1 + n % 19:02d}T00:00:00Z",
        )
        for n in range(NUM_LEVELS)
    ]
    for name in TABLES:
        table = pq.read_table(get_table_path(small_data, name))
        synthetic_table = pa.Table.from_pylist(
            synthetic_rows if name == HISTORY else [], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, synthetic_table]), get_table_path(output_dir, name)
        )
    return output_dir


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory) -> ScoringRun:
    settings = TrainingSettings(c_values=(0.1,), boosting=BoostingSettings(trees=2))
    output = str(tmp_path_factory.mktemp("run"))
    return ScoringRun(
        spark, get_table_path(data_dir, HISTORY), output, settings=settings
    )


@pytest.mark.parametrize("name", ["one_hot_levels", "encode_feed_customers"])
def test_encoding_queries_match_sql_definitions(spark, data_dir, name):
    assert_same_rows(
        get_all_queries()[name](spark, data_dir),
        run_sql(data_dir, load_sql_definition(name)),
    )


def test_each_customer_has_all_features_and_correct_indicator(spark, data_dir):
    features_df = get_all_queries()["build_customer_features"](spark, data_dir)
    expected_indicator = concat(
        lit("most_used_category_Kind."), substr("customer_id", lit(2))
    )
    is_active = (col("feature_no") > 6) & (col("feature_value") == 1)
    num_rows, num_features, num_active, num_correct = features_df.agg(
        count("*"),
        F.max("feature_no"),
        count_if(is_active),
        count_if(is_active & (expected_indicator == col("feature"))),
    ).first()
    assert (
        num_features > NUM_LEVELS
        and num_rows == num_features * num_active / 3
        and num_correct == NUM_LEVELS
    )


@pytest.mark.parametrize(
    "name",
    [
        "feed_features_from_saved_stages",
        "score_customers_from_transactions",
        "rescore_with_saved_model",
        "stream_customer_risk",
    ],
)
def test_downstream_jobs_handle_high_cardinality(spark, data_dir, name):
    assert get_all_queries()[name](spark, data_dir).count() > NUM_LEVELS


def test_pipeline_predicts_holdout_labels(run):
    test_pdf = run.run().where("split_name = 'test'").toPandas()
    assert (
        len(test_pdf) > NUM_LEVELS / 5
        and (test_pdf.predicted_class == test_pdf.is_high_risk).mean() > 0.9
    )


def test_logistic_regression_converges_with_all_indicators(spark, run):
    run.run()
    labelled_df = read_table(spark, f"{run.output}/labels/labelled")
    settings = LogisticSettings()
    ((model, _),) = fit_logistic(labelled_df, feature_names(labelled_df), [settings])
    assert len(model.feature_names) > NUM_LEVELS

    categories = {
        name: col(name).feature for name in labelled_df.columns if "most_used" in name
    }
    scored_pdf = (
        with_probabilities(labelled_df, {"probability": model})
        .withColumns(categories)
        .toPandas()
    )
    one_hot_pdf = pd.get_dummies(
        scored_pdf, "", "", columns=list(categories), dtype="int8"
    )
    assert_at_minimum(model, settings, one_hot_pdf)
    odds = np.exp(compute_margins(model, one_hot_pdf))
    assert one_hot_pdf.probability.tolist() == pytest.approx(
        (odds / (1 + odds)).tolist()
    )
