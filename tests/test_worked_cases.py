"""Tests for report queries on a small synthetic dataset with hand-calculated expected values."""

import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.queries import dataset
from riskloom.queries.catalog import get_all_queries
from tests.support import make_transaction, collect_records

TIME_COLUMN = "transaction_start_time"
# A is inactive, B is average and C is active, so each forms its own cluster. D has no valid timestamp.
HISTORY_COLUMNS = (
    "transaction_id",
    "customer_id",
    "account_id",
    TIME_COLUMN,
    "amount",
    "txn_value",
)
HISTORY_COLUMNS += "channel_id", "fraud_result"
HISTORY = [
    ("T3", "A", "X", "2018-09-01T05:00:00Z", -1.0, 1.0, "web", 1),
    ("T1", "B", "X", "2018-11-01T05:00:00Z", 30.0, 30.0, "app", 0),
    ("T2", "B", "X", "2018-11-01T07:00:00Z", -20.0, 20.0, "app", None),
    *[("T4", "C", "Y", "2018-12-19T07:00:00Z", 900.0, 900.0, "app", 0)] * 4,
    (None, "D", "Z", "soon", math.nan, None, None, 0),
    ("T5", None, None, None, 0.0, 0.0, "nan", 1),
]
FEED = [
    {"feed_offset": 1, "transaction_id": "T3", "customer_id": "E", "channel_id": "ussd"}
]
FEED[0] |= {TIME_COLUMN: "2018-09-01T05:00:00Z", "txn_value": 1.0}
PREDICTIONS = [
    (1, 1, 1.0),
    (1, 1, 0.5),
    (1, 0, 0.5),
    (1, 0, None),
    (2, 1, 0.3),
    (2, 0, 0.3),
]
PREDICTIONS += [(3, 1, 0.6), (3, 0, 0.6)]
RUNS = [(1, 1, "logistic"), (4, 1, "boosted"), (2, 2, "boosted"), (3, 2, "logistic")]
MODELS = [(1, "m", 1, [1.0]), (2, "m", 2, [-1.0])]


def make_records(columns, rows, **defaults):
    return [defaults | dict(zip(columns, row)) for row in rows]


@pytest.fixture(scope="module")
def ask(spark, small_data, tmp_path_factory):
    tables = {
        dataset.HISTORY: make_records(HISTORY_COLUMNS, HISTORY, **make_transaction()),
        dataset.FEED: [make_transaction(**row) for row in FEED],
        dataset.PREDICTIONS: make_records(
            ("run_id", "is_high_risk", "probability"), PREDICTIONS
        ),
        dataset.RUNS: make_records(("run_id", "session_id", "model_type"), RUNS),
        dataset.LABELLED: make_records(
            ("recency", "is_high_risk"), [(2, 1), (1, 0), (-1, 0), (-2, 0)]
        ),
        dataset.DEFINITIONS: make_records(
            ("variable_name", "meaning"),
            [(" Amount", "m"), ("amount", "m"), ("old", None), (None, "x")],
        ),
        dataset.MODELS: make_records(
            ("model_id", "model_name", "model_version", "weights"),
            MODELS,
            **dict(
                model_type="logistic",
                feature_names=["recency"],
                intercept=0.0,
                nodes=[],
            ),
        ),
    }
    data_dir = str(tmp_path_factory.mktemp("worked"))
    for table_name, rows in tables.items():
        source_schema = pq.read_schema(dataset.get_table_path(small_data, table_name))
        nullable_schema = pa.schema(
            field.with_nullable(True) for field in source_schema
        )
        pq.write_table(
            pa.Table.from_pylist(rows, nullable_schema),
            dataset.get_table_path(data_dir, table_name),
        )

    def run_query(
        query_name: str, condition: str = "true", *columns: str
    ) -> set[tuple]:
        rows = collect_records(
            get_all_queries()[query_name](spark, data_dir)
            .filter(condition)
            .select(*columns or "*")
        )
        row_values = (row.values() for row in rows)
        distinct_rows = {
            tuple(round(v, 3) if isinstance(v, float) else v for v in row)
            for row in row_values
        }
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run_query


def test_account_rollup(ask):
    assert ask("account_rollup") == {
        ("X", 3, datetime(2018, 11, 1, 7, tzinfo=UTC), 51, 9, 17, 14.731, "B", "P1"),
        ("Y", 4, datetime(2018, 12, 19, 7, tzinfo=UTC), 3600, 3600, 900, 0, "C", "P1"),
        ("Z", 0, None, 0, 0, None, None, "D", "P1"),
    }


def test_debits_and_credits(ask):
    assert ask("customer_debits_and_credits") == {
        ("A", 0, 1, 0, 0, -1, None, -1),
        ("B", 1, 1, 0, 30, -20, 30, -20),
        ("C", 4, 0, 0, 3600, 0, 900, None),
        ("D", 0, 0, 1, 0, 0, None, None),
    }


def test_activity_by_time_part(ask):
    assert ask("activity_by_time_part", "time_part != 'month'") == {
        ("hour", 5, 2, 2, 31, 15.5),
        ("hour", 7, 5, 2, 3620, 724),
        ("day", 1, 3, 2, 51, 17),
        ("day", 19, 4, 1, 3600, 900),
    }


def test_fraud_rate_by_category(ask):
    assert ask("fraud_rate_by_category", "column_name = 'channel_id'") == {
        ("channel_id", "web", 1, 1, 1, 1, 1),
        ("channel_id", "app", 6, 5, 0, 0, 0),
        ("channel_id", "nan", 2, 2, 1, 0.5, 0),
    }


def test_feed_category_shift(ask):
    assert ask("feed_category_shift", "column_name = 'channel_id'") == {
        ("channel_id", "web", 1, 0, 0.111, 0, False),
        ("channel_id", "app", 6, 0, 0.667, 0, False),
        ("channel_id", "nan", 2, 0, 0.222, 0, False),
        ("channel_id", "ussd", 0, 1, 0, 1, True),
    }


def test_fraud_by_proxy_label(ask):
    assert ask("fraud_by_proxy_label") == {
        ("high", 1, 1, 1, 1, 1),
        ("low", 2, 0, 6, 0, 0),
        ("unlabelled", 1, 0, 2, 1, 0.5),
    }


def test_segment_migration(ask):
    # A's only transaction is reassigned to the new customer E, and D remains unranked.
    assert ask("segment_migration") == {
        (1, 0, 1),
        (0, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (0, 0, 1),
    }


def test_best_run_per_session(ask):
    assert ask("best_run_per_session") == {
        (1, 1, "logistic", 0.875, 2),
        (2, 2, "boosted", 0.5, 2),
    }


def test_roc_curve(ask):
    assert ask("roc_curve", "run_id = 1") == {
        (1, 1.0, 1, 0, 0.5, 0, 1),
        (1, 0.5, 2, 1, 1, 0.5, 0.667),
        (1, 0.0, 2, 2, 1, 1, 0.5),
    }


def test_separation_by_run(ask):
    assert ask("separation_by_run", "run_id < 3") == {
        (1, 0.75, 0.5, 1.0),
        (2, 0, 0, 0.3),
    }


def test_threshold_sweep(ask):
    assert ask("threshold_sweep", "run_id < 3 and threshold_percent in (25, 50)") == {
        (1, 25, 2, 1, 0, 1, 0.75, 0.667, 1, 0.8),
        (1, 50, 1, 0, 1, 2, 0.75, 1, 0.5, 0.667),
        (2, 25, 1, 1, 0, 0, 0.5, 0.5, 1, 0.667),
        (2, 50, 0, 0, 1, 1, 0.5, 0, 0, 0),
    }


def test_calibration_table(ask):
    assert ask("calibration_table", "run_id = 1") == {
        (1, 9, 1, 1, 1, 1),
        (1, 5, 2, 1, 0.5, 0.5),
    }


def test_evaluate_registered_versions(ask):
    assert ask("evaluate_registered_versions") == {
        ("m", 1, "logistic", 4, 0.75, 0.5, 1, 0.667, 1, False, True),
        ("m", 2, "logistic", 4, 0.25, 0, 0, 0, 0, True, False),
    }


def test_data_dictionary(ask):
    assert ask("data_dictionary", "is_listed or column_name = 'channel_id'") == {
        ("amount", "m", True, "double", 8),
        ("old", None, True, None, None),
        ("channel_id", None, False, "string", 8),
    }


def test_transaction_preview(ask):
    actual = ask(
        "transaction_preview", "true", "row_no", "transaction_id", "total_rows"
    )
    assert actual == {
        (1, "T1", 9),
        (2, "T2", 9),
        (3, "T3", 9),
        (4, "T4", 9),
        (5, "T4", 9),
    }


def test_missing_values(ask):
    columns = sorted(HISTORY_COLUMNS)
    assert ask("missing_values") == {
        (column, 1, 0.111, rank) for rank, column in enumerate(columns, 1)
    }


def test_top_categories(ask):
    assert ask("top_categories", "column_name in ('channel_id', 'fraud_result')") == {
        ("channel_id", 1, "app", 6),
        ("channel_id", 2, "nan", 2),
        ("channel_id", 3, "web", 1),
        ("fraud_result", 1, "0", 6),
        ("fraud_result", 2, "1", 2),
        ("fraud_result", 3, "nan", 1),
    }
