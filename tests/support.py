"""Test helpers for building small DataFrames and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from riskloom.queries.dataset import TABLES, get_table_path
from riskloom.schemas import FEED_SCHEMA, TRANSACTIONS_SCHEMA
from riskloom.sources.tables import from_records


def make_transaction(**overrides) -> dict:
    """Return a valid transaction record with any column overrides applied."""
    return {
        "transaction_id": "T1",
        "batch_id": "B1",
        "account_id": "A1",
        "subscription_id": "S1",
        "customer_id": "C1",
        "currency_code": "XTS",
        "country_code": 999,
        "provider_id": "P1",
        "product_category": "airtime",
        "channel_id": "app",
        "amount": 10.0,
        "txn_value": 10.0,
        "transaction_start_time": "2018-12-01T00:00:00Z",
        "pricing_strategy": 2,
        "fraud_result": 0,
    } | overrides


def transactions(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return from_records(spark, rows, TRANSACTIONS_SCHEMA)


def create_feed_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    defaults = {"delivered_at": datetime(2019, 1, 1, tzinfo=UTC)}
    return from_records(spark, (defaults | dict(row) for row in rows), FEED_SCHEMA)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    rows = collect_records(df)
    rows_by_key = {
        tuple(row[name] for name in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the standard tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = get_table_path(data_dir, name)
            file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Compare DataFrames or lists of records, ignoring row order and floating-point noise."""
    actual_rows, expected_rows = (_sort_rows(rows) for rows in (actual, expected))
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert list(left) == list(right)
        assert all(_is_close(left[name], right[name], tolerance) for name in left), (
            left,
            right,
        )


def _sort_rows(rows) -> list[dict]:
    def normalize_timestamp(value):
        is_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_aware else value

    rows = collect_records(rows) if isinstance(rows, DataFrame) else rows
    rows = [
        {name: normalize_timestamp(value) for name, value in row.items()}
        for row in rows
    ]
    float_cols = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for name, value in row.items() if name not in float_cols
        ]
        float_values = [row[name] for name in sorted(float_cols)]
        return exact_values, [
            "" if number is None else f"{number + 0:.6e}" for number in float_values
        ]

    return sorted(rows, key=sort_key)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def pairwise_auc(labels, scores) -> float:
    """Compute ROC-AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((margins > 0) + (margins == 0) / 2))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and count the shuffle records written. The plan must have no joins or unions."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    row_count = 0
    while True:
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        if node.children().isEmpty():
            return row_count
        node = node.children().head()


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(owner, name: str, after: bool = False, call: int = 1) -> Iterator[None]:
    """Inject a crash before or after the nth call to a function and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(owner, name, inject_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield
