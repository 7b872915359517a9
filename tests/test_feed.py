"""Tests for upserting feed deliveries into the transaction and customer tables."""

import pytest
from pyspark.sql.functions import col

from riskloom.features.rfm import customer_rfm
from riskloom.plans.feed import CustomerView, TransactionStore, merge_transactions
from riskloom.queries.dataset import FEED, HISTORY, load
from riskloom.queries.definitions import load_sql_definition
from riskloom.sources import tables
from riskloom.sources.tables import KeyedTable, read_table
from tests.support import (
    assert_same_rows,
    create_feed_df,
    make_transaction,
    collect_records,
    run_sql,
    stopping_at,
    transactions,
)


@pytest.fixture
def history(spark):
    id_pairs = [
        ("T1", "leaver"),
        ("T1", "other leaver"),
        ("T2", "stayer"),
        (None, "stayer"),
    ]
    return transactions(
        spark, (make_transaction(transaction_id=t, customer_id=c) for t, c in id_pairs)
    )


@pytest.fixture
def corrections(spark):
    rows = [
        (9, "T1", "newcomer"),
        (3, "T1", "overruled"),
        (4, "T3", None),
        (5, None, "ignored"),
    ]
    columns = ("feed_offset", "transaction_id", "customer_id")
    return create_feed_df(
        spark, (make_transaction(**dict(zip(columns, row))) for row in rows)
    )


def collect_frequencies(customers_df) -> dict[str, int]:
    return dict(customers_df.select("customer_id", "frequency").collect())


def test_highest_offset_replaces_all_rows_with_same_id(
    spark, history, corrections, output
):
    store = TransactionStore(spark, output)
    store.create(history)
    store.merge(corrections, "monday")
    stored_df = read_table(spark, f"{output}/transactions")
    actual = stored_df.select(
        "transaction_id", "customer_id", "feed_offset", "change_kind"
    ).collect()
    assert set(actual) == {
        ("T1", "newcomer", 9, "updated"),
        ("T2", "stayer", None, "kept"),
        (None, "stayer", None, "kept"),
        ("T3", None, 4, "inserted"),
    }
    assert [
        row.feed_offset for row in read_table(spark, f"{output}/quarantine").collect()
    ] == [5]
    assert_same_rows(
        stored_df.select(history.columns), merge_transactions(history, corrections)
    )


def test_out_of_order_and_replayed_deliveries_produce_same_tables(
    spark, rough_data, output, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 500)
    view = CustomerView(spark, output)
    feed_df = load(spark, rough_data, FEED)
    view.create(load(spark, rough_data, HISTORY))
    for delivery, remainder in enumerate([2, 0, 1, 0]):
        view.apply(
            feed_df.filter(col("feed_offset") % 3 == remainder), f"piece-{delivery}"
        )
    tables_by_query = {
        "upsert_transaction_feed": view.store,
        "refresh_customer_rfm": view,
    }
    for name, table in tables_by_query.items():
        assert_same_rows(table.read(), run_sql(rough_data, load_sql_definition(name)))
    assert list(view.store.deliveries()) == [
        f"piece-{delivery}" for delivery in range(4)
    ]


@pytest.mark.parametrize(
    "call, next_delivery", [(1, "monday"), (2, "monday"), (2, "tuesday")]
)
def test_interrupted_refresh_completes_on_resume(
    spark, history, corrections, output, call, next_delivery
):
    CustomerView(spark, output).create(history)
    with stopping_at(KeyedTable, "upsert", call=call):
        CustomerView(spark, output).apply(corrections, "monday")
    assert_same_rows(read_table(spark, f"{output}/customers"), customer_rfm(history))

    resumed_view = CustomerView(spark, output)
    resumed_view.create(history)
    resumed_view.apply(
        corrections if next_delivery == "monday" else create_feed_df(spark, []),
        next_delivery,
    )
    assert collect_frequencies(resumed_view.read()) == {"stayer": 2, "newcomer": 1}


def test_only_affected_customers_are_written(spark, history, corrections, output):
    view = CustomerView(spark, output)
    view.create(history)
    view.apply(corrections, "monday")
    written_df = (
        spark.read.parquet(f"{output}/customers/*monday")
        .select("customer_id")
        .distinct()
    )
    assert {row.customer_id for row in written_df.collect()} == {
        "leaver",
        "newcomer",
        "other leaver",
    }


def test_small_delivery_avoids_full_history_scan(
    spark, sample_data, output, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 150)
    history_df = load(spark, sample_data, HISTORY)
    view = CustomerView(spark, output)
    view.create(history_df)
    scans, read_full = [], KeyedTable._read_full

    def read_full_spy(*args):
        scans.append(read_full(*args))
        return scans[-1]

    monkeypatch.setattr(KeyedTable, "_read_full", read_full_spy)
    delivery_df = create_feed_df(
        spark, collect_records(load(spark, sample_data, FEED).dropna().limit(10))
    )
    view.apply(delivery_df, "monday")
    assert (
        len(scans) == 2
        and sum(scan.count() for scan in scans) < 0.35 * history_df.count()
    )
    assert_same_rows(
        view.read(), customer_rfm(merge_transactions(history_df, delivery_df))
    )
