"""End-to-end tests for the scoring pipeline, including resuming after an interruption."""

import functools
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from riskloom.errors import MissingInputError, RiskloomError
from riskloom.features.rfm import customer_rfm
from riskloom.models.boosting import BoostingSettings
from riskloom.plans import end_to_end, training
from riskloom.plans.end_to_end import ScoringRun
from riskloom.plans.scoring import score_transactions
from riskloom.plans.training import TrainingSettings
from riskloom.queries.dataset import FEED_SNAPSHOT, HISTORY, load, get_table_path
from riskloom.queries.training import account_risk_scores, transactions_to_risk_scores
from riskloom.sources.registry import ModelRegistry
from tests.support import assert_same_rows, stopping_at


@pytest.fixture(scope="module")
def unbroken(spark, rough_data, tmp_path_factory) -> ScoringRun:
    settings = TrainingSettings(boosting=BoostingSettings(trees=3))
    output = str(tmp_path_factory.mktemp("run"))
    pipeline = ScoringRun(
        spark, get_table_path(rough_data, HISTORY), output, settings=settings
    )
    pipeline.run()
    return pipeline


def test_holdout_customer_predictions_match_proxy_labels(spark, sample_data):
    scores_pdf = transactions_to_risk_scores(spark, sample_data).toPandas()
    customers_df = (
        load(spark, sample_data, HISTORY).select("customer_id").dropna().distinct()
    )
    assert len(scores_pdf) == scores_pdf.customer_id.nunique() == customers_df.count()

    scored_pdf = scores_pdf[scores_pdf.is_scored]
    unscored_pdf = scores_pdf[~scores_pdf.is_scored]
    test_pdf = scored_pdf[scored_pdf.split_name == "test"]
    assert len(unscored_pdf) and unscored_pdf.iloc[:, 2:].isna().all(axis=None)
    assert set(scored_pdf.model_version) == {2}
    assert len(test_pdf) == -(-len(scored_pdf) // 5)
    assert (test_pdf.predicted_class == test_pdf.is_high_risk).mean() > 0.9


def test_resumed_run_matches_uninterrupted_run(unbroken, output):
    pipeline = replace(unbroken, output=output)
    with stopping_at(end_to_end, "label_features", after=True):
        pipeline.run()
    with stopping_at(ModelRegistry, "register", after=True):
        pipeline.run()
    assert_same_rows(pipeline.run(), unbroken.run())

    def count_versions(table: str) -> int:
        return len(list(Path(output, table).glob("v*")))

    assert count_versions("features/features") == count_versions("training/runs") == 1
    assert count_versions("labels/labelled") == 2


def test_resume_fails_when_inputs_change(unbroken):
    with pytest.raises(RiskloomError, match="other inputs"):
        replace(unbroken, snapshot=FEED_SNAPSHOT).run()


def test_resume_fails_after_source_data_is_appended(
    spark, small_data, tmp_path, output
):
    history_df = load(spark, small_data, HISTORY)
    source_path = str(tmp_path / "source")
    history_df.write.parquet(source_path)
    with stopping_at(end_to_end, "label_features"):
        ScoringRun(spark, source_path, output).run()
    history_df.limit(1).write.mode("append").parquet(source_path)
    with pytest.raises(RiskloomError, match="other inputs"):
        ScoringRun(spark, source_path, output).run()


def test_scoring_by_account_matches_scoring_by_customer(
    spark, unbroken, rough_data, tmp_path
):
    source_path = str(tmp_path / "source")
    key_overrides = {
        "customer_id": lit(None).cast("string"),
        "account_id": col("customer_id"),
    }
    load(spark, rough_data, HISTORY).withColumns(key_overrides).write.parquet(
        source_path
    )
    account_settings = replace(unbroken.settings, key="account_id")
    pipeline = replace(
        unbroken,
        source=source_path,
        output=str(tmp_path / "run"),
        settings=account_settings,
    )
    assert_same_rows(
        pipeline.run().withColumnRenamed("account_id", "customer_id"), unbroken.run()
    )

    scores_df = pipeline.described_scores()
    rfm_df = customer_rfm(load(spark, rough_data, HISTORY)).withColumns(key_overrides)
    unscaled_columns = scores_df.columns[:4]
    assert_same_rows(
        scores_df.select(unscaled_columns), rfm_df.select(unscaled_columns)
    )
    assert scores_df.where("not (segment = 0) <=> (is_high_risk = 1)").isEmpty()
    with pytest.raises(MissingInputError, match="wallet_id"):
        replace(
            pipeline, name="other", settings=TrainingSettings(key="wallet_id")
        ).run()


def test_holdout_account_predictions_match_proxy_labels(
    spark, sample_data, monkeypatch
):
    make_fast_settings = functools.partial(
        TrainingSettings, boosting=BoostingSettings(trees=5)
    )
    monkeypatch.setattr(training, "TrainingSettings", make_fast_settings)
    scores_pdf = account_risk_scores(spark, sample_data).toPandas()
    accounts_df = (
        load(spark, sample_data, HISTORY).select("account_id").dropna().distinct()
    )
    assert sorted(scores_pdf.account_id) == sorted(accounts_df.toPandas().account_id)
    test_pdf = scores_pdf[scores_pdf.split_name == "test"]
    assert scores_pdf[~scores_pdf.is_scored].iloc[:, 5:].isna().all(axis=None)
    assert len(test_pdf) == -(-scores_pdf.is_scored.sum() // 5)
    assert (test_pdf.predicted_class == test_pdf.is_high_risk).mean() >= 0.85


def test_registered_model_scores_raw_transactions_standalone(
    spark, unbroken, rough_data, output
):
    model = ModelRegistry(spark, f"{unbroken.output}/training/registry").load()
    subset_df = load(spark, rough_data, HISTORY).where("customer_id LIKE 'CU%'")
    scores_df = score_transactions(subset_df, model, output)
    assert_same_rows(
        scores_df,
        unbroken.run().where("customer_id LIKE 'CU%'").select(scores_df.columns),
    )
