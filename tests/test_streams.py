"""Tests that streaming matches batch results regardless of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pandas as pd
import pytest

from riskloom.errors import MissingInputError, ModelNotFoundError, RiskloomError
from riskloom.plans.features import fit_preprocessing
from riskloom.queries.dataset import (
    EXPORT_LINES,
    FEED,
    FEED_SNAPSHOT,
    HISTORY,
    MODELS,
    REQUESTS,
    load,
    get_table_path,
)
from riskloom.queries.definitions import load_sql_definition
from riskloom.sources.tables import KeyedTable, Table, read_table
from riskloom.streaming.common import Pace
from riskloom.streaming.customers import track_customers, track_risk
from riskloom.streaming.exports import watch_exports
from riskloom.streaming.feed import alert_on_outliers, profile_feed
from riskloom.streaming.requests import monitor_requests, serve_requests
from tests.support import assert_same_rows, run_sql, stopping_at

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def check_stream(spark, rough_data, inbox, output):
    """Return a helper that streams a table in two runs and compares the sink with batch SQL.

    The first run's checkpoint commit is deleted to force a replay on restart.
    """

    def assert_matches_batch(
        start_query, table: str, sink: str, definition: str
    ) -> None:
        first_file, *remaining_files = sorted(
            Path(get_table_path(rough_data, table)).iterdir()
        )
        shutil.copy(first_file, inbox)
        start_query().awaitTermination()
        for commit in Path(output, "checkpoint", "commits").iterdir():
            commit.unlink()
        for file in remaining_files:
            shutil.copy(file, inbox)
        start_query().awaitTermination()
        expected = run_sql(rough_data, load_sql_definition(definition))
        assert_same_rows(read_table(spark, f"{output}/{sink}"), expected)

    return assert_matches_batch


@pytest.mark.parametrize(
    "job, sink, definition",
    [
        (serve_requests, "responses", "serve_request_stream"),
        (monitor_requests, "hours", "stream_hourly_scoring"),
    ],
)
def test_request_streams_match_batch(
    spark, rough_data, inbox, output, check_stream, job, sink, definition
):
    def start_query():
        return job(
            spark,
            inbox,
            get_table_path(rough_data, MODELS),
            output,
            pace=ONE_FILE_PER_BATCH,
        )

    check_stream(start_query, REQUESTS, sink, definition)


def test_customer_table_matches_batch(spark, inbox, output, check_stream):
    def start_query():
        return track_customers(spark, inbox, output, pace=ONE_FILE_PER_BATCH)

    check_stream(start_query, HISTORY, "customers", "stream_customer_rfm")


def test_feed_profile_matches_batch(spark, inbox, output, check_stream):
    def start_query():
        return profile_feed(spark, inbox, output, ONE_FILE_PER_BATCH)

    check_stream(start_query, FEED, "profile", "stream_numeric_profile")


def test_outlier_alerts_reuse_initial_iqr_fences_after_restart(
    spark, rough_data, inbox, output, check_stream
):
    history_paths = iter(
        [get_table_path(rough_data, HISTORY), get_table_path(rough_data, FEED)]
    )

    def start_query():
        return alert_on_outliers(
            spark, next(history_paths), inbox, output, ONE_FILE_PER_BATCH
        )

    check_stream(start_query, FEED, "alerts", "stream_outlier_alerts")


def test_customer_risk_matches_batch(
    spark, rough_data, inbox, tmp_path, output, check_stream
):
    history_path = get_table_path(rough_data, HISTORY)
    models_path = get_table_path(rough_data, MODELS)
    fit_preprocessing(load(spark, rough_data, HISTORY), str(tmp_path))

    def start_query():
        preprocessor_path = str(tmp_path / "preprocessor")
        return track_risk(
            spark,
            history_path,
            inbox,
            models_path,
            output,
            FEED_SNAPSHOT,
            preprocessor_path,
            pace=ONE_FILE_PER_BATCH,
        )

    shutil.copy(min(Path(get_table_path(rough_data, FEED)).iterdir()), inbox)
    with stopping_at(KeyedTable, "upsert", after=True):
        start_query().awaitTermination()
    check_stream(start_query, FEED, "scores", "stream_customer_risk")


def test_exports_are_ingested_exactly_once(spark, sample_data, inbox, output):
    lines_pdf = pd.read_parquet(get_table_path(sample_data, EXPORT_LINES)).sort_values(
        "line_no"
    )
    files = list(lines_pdf.groupby("file_name").line_text)

    def write_and_ingest(new_files: list, trigger: Pace) -> None:
        for file_name, lines in new_files:
            Path(inbox, file_name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        watch_exports(spark, inbox, output, pace=trigger).awaitTermination()

    with stopping_at(Table, "write", after=True, call=2):
        write_and_ingest(files[:3], ONE_FILE_PER_BATCH)
    with stopping_at(Table, "adopt", after=True):
        write_and_ingest([], ONE_FILE_PER_BATCH)
    write_and_ingest(files[3:], Pace())

    expected = run_sql(sample_data, load_sql_definition("ingest_transaction_csv"))
    assert_same_rows(read_table(spark, f"{output}/transactions"), expected)
    outcomes = run_sql(sample_data, load_sql_definition("csv_quarantine_report"))
    rejected_count = sum(
        row["line_count"] for row in outcomes if row["outcome"].startswith("bad")
    )
    assert read_table(spark, f"{output}/quarantine").count() == rejected_count


def test_resuming_output_with_new_checkpoint_raises(spark, small_data, output):
    profile_feed(spark, get_table_path(small_data, FEED), output).awaitTermination()
    Path(output, "checkpoint").rename(Path(output, "mislaid"))
    with pytest.raises(RiskloomError, match="another checkpoint"):
        profile_feed(spark, get_table_path(small_data, FEED), output)


def test_stream_with_trigger_interval_stays_active(spark, small_data, inbox, output):
    models_path = get_table_path(small_data, MODELS)
    query = serve_requests(
        spark, inbox, models_path, output, pace=Pace("100 milliseconds")
    )
    try:
        staged_file = Path(
            shutil.copy(get_table_path(small_data, REQUESTS), Path(inbox, ".arriving"))
        )
        staged_file.rename(staged_file.with_name("requests.parquet"))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert read_table(spark, f"{output}/responses").count() == 200


def test_serving_fails_to_start_without_model(spark, small_data, inbox, output):
    with pytest.raises(ModelNotFoundError):
        serve_requests(
            spark,
            inbox,
            get_table_path(small_data, MODELS),
            output,
            model_name="unknown",
        )
    with pytest.raises(MissingInputError):
        serve_requests(spark, inbox, f"{output}/registry", output)
    assert not spark.streams.active
