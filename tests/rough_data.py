"""Build a copy of the sample tables with synthetic data quality issues for testing."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.queries.dataset import (
    FEED,
    HISTORY,
    PREDICTIONS,
    REQUESTS,
    TABLES,
    get_table_path,
)
from riskloom.schemas import TRANSACTIONS_SCHEMA

_EDGE_CASE_AMOUNTS = (math.inf, -math.inf, math.nan, 0.0, -0.0, -1.0, 0.01)
_EDGE_CASE_VALUES = {
    "transaction_id": ("", "shared", "Shared"),
    "customer_id": ("", " ", "CU1", "cu1", "客"),
    "account_id": ("", "shared"),
    "product_category": (
        "",
        "nan",
        "Missing",
        "a.b",
        "A.B",
        "back`tick",
        "${env:HOME}",
        "😀",
        "ｚ",
    ),
    "channel_id": ("APP", "App", "app ", "line\nbreak"),
    "amount": _EDGE_CASE_AMOUNTS,
    "txn_value": _EDGE_CASE_AMOUNTS,
    "transaction_start_time": (
        "2018-12-20T00:00:00Z",
        "2018-12-13T00:00:00Z",
        "2018-12-13T00:00:01Z",
        "2018-11-04T03:45:00Z",
        "2018-02-29T00:00:00Z",
        "2018-12-01T24:00:00Z",
        "2018-12-01T10:00:60Z",
        "2018-12-01T10:00:00Z\n",
        " 2018-12-01T10:00:00Z",
    ),
    "pricing_strategy": (0, 9, 10, 99),
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Inject nulls, edge cases, duplicates and customer skew, then shuffle rows across files."""
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(get_table_path(source_dir, name))
        rows = table.to_pylist()
        if name in (HISTORY, FEED):
            rows = [_corrupt_row(row, rng) for row in rows]
        if name in (HISTORY, REQUESTS, PREDICTIONS):
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
        rng.shuffle(rows)
        table_dir = Path(get_table_path(str(target_dir), name))
        table_dir.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(part_table, table_dir / f"{part}.parquet")
    return str(target_dir)


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    draw = rng.random()
    if draw < 0.33:
        row["customer_id"] = "reseller"
    elif draw < 0.45:
        row["customer_id"] = f"walk-in {rng.randrange(150)}"
    for name in TRANSACTIONS_SCHEMA.names:
        if rng.random() < 0.03:
            row[name] = None
        elif name in _EDGE_CASE_VALUES and rng.random() < 0.12:
            row[name] = rng.choice(_EDGE_CASE_VALUES[name])
    return row
