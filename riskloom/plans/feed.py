"""Incrementally update the transaction table and its derived tables from feed deliveries."""

from collections.abc import Callable, Reversible
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from riskloom.features.rfm import DEFAULT_SNAPSHOT, RFM_INPUTS, customer_rfm
from riskloom.operators.lookup import lookup_keys
from riskloom.schemas import CUSTOMER_ID, TRANSACTION_ID, TRANSACTIONS_SCHEMA
from riskloom.session import run_concurrently
from riskloom.sources.files import join_path
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import KeyedTable, Table
from riskloom.sources.versions import Kind


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the row with the highest ``feed_offset`` for each non-null transaction ID."""
    latest = max_by(
        struct(*TRANSACTIONS_SCHEMA.names, "feed_offset"), "feed_offset"
    ).alias("newest")
    return (
        feed.filter(isnotnull(TRANSACTION_ID))
        .groupBy(TRANSACTION_ID)
        .agg(latest)
        .select("newest.*")
    )


def merge_transactions(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the history like ``TransactionStore``, without storing the history."""
    latest = materialize(get_latest_records(feed).drop("feed_offset"))
    return history.join(latest, TRANSACTION_ID, "left_anti").unionByName(latest)


def _open_transaction_table(
    spark: SparkSession, path: str, sought_by: str
) -> KeyedTable:
    return KeyedTable(
        spark, path, [TRANSACTION_ID], sought_by=sought_by, sole_writer=True
    )


class TransactionStore:
    """Persistent transaction table that upserts feed rows by transaction ID.

    The row with the highest ``feed_offset`` replaces all rows with the same ID, so the result is
    independent of how the feed is batched into deliveries, their order, and replays. A merge reads
    only the buckets of the incoming IDs and atomically writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._rows = _open_transaction_table(
            spark, join_path(output, "transactions"), sought_by=TRANSACTION_ID
        )
        self._quarantine = Table(
            spark, join_path(output, "quarantine"), sole_writer=True
        )
        self._replaced = Table(spark, join_path(output, "replaced"), sole_writer=True)

    def create(self, history: DataFrame) -> None:
        """Initialize the table from ``history`` if it does not exist."""
        change_metadata = {
            "feed_offset": lit(None).cast("bigint"),
            "change_kind": lit("kept"),
        }
        self._rows.create(
            history.select(TRANSACTIONS_SCHEMA.names).withColumns(change_metadata)
        )

    def read(self) -> DataFrame:
        """Read all rows. ``change_kind`` is kept, updated (ID was in the history) or inserted."""
        return self._rows.read()

    def deliveries(self) -> Reversible[str]:
        """Return the names of the merged deliveries, oldest first."""
        return self._rows.tagged().keys()

    def merge(self, feed: DataFrame, delivery: str) -> None:
        """Merge a named delivery idempotently, quarantining rows with a null transaction ID."""
        if self._rows.has(delivery):
            return
        self._quarantine.append(feed.filter(isnull(TRANSACTION_ID)), delivery)
        with lookup_keys(feed.select(TRANSACTION_ID)) as ids:
            matched = self._rows.read(ids).select(
                TRANSACTION_ID, CUSTOMER_ID, "feed_offset", "change_kind"
            )
            path = self._replaced.write(
                matched.distinct().write.format("parquet"), Kind.PART, delivery
            )
            existing = (
                self.spark.read.schema(matched.schema)
                .parquet(path)
                .groupBy(TRANSACTION_ID)
                .agg(
                    F.max("feed_offset").alias("stored_offset"),
                    bool_or(col("change_kind") != "inserted").alias("was_in_history"),
                )
            )
            change_kind = when(col("was_in_history"), "updated").otherwise("inserted")
            changes = (
                get_latest_records(feed)
                .join(existing, TRANSACTION_ID, "left")
                .filter(
                    isnull("stored_offset")
                    | (col("feed_offset") > col("stored_offset"))
                )
                .select(
                    *TRANSACTIONS_SCHEMA.names,
                    "feed_offset",
                    change_kind.alias("change_kind")
                )
            )
            self._rows.upsert(changes, delivery)

    def added_by(self, delivery: str) -> DataFrame:
        """Return the rows upserted by a merged delivery."""
        return self._rows.upserted(self._rows.tagged()[delivery])

    def touched_customers(self, delivery: str) -> DataFrame:
        """Return the customer ID of each row a delivery upserted or matched by transaction ID."""
        path = self._replaced.tagged()[delivery].path
        matched = self.spark.read.schema(self._rows.schema).parquet(path)
        return (
            self.added_by(delivery)
            .select(CUSTOMER_ID)
            .union(matched.select(CUSTOMER_ID))
        )


class CustomerView:
    """Incrementally maintained materialized view of a transaction store, one row per customer.

    It holds the unscaled customer table, optionally transformed row by row with ``derive``. The
    aggregation's input columns are duplicated in ``payments``, bucketed by customer, so that a
    delivery reads only the buckets of the affected customers.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        snapshot: datetime = DEFAULT_SNAPSHOT,
        name: str = "customers",
        derive: Callable[[DataFrame], DataFrame] = lambda customers: customers,
    ):
        self.store = TransactionStore(spark, output)
        self._payments = _open_transaction_table(
            spark, join_path(output, "payments"), sought_by=CUSTOMER_ID
        )
        self._rows = KeyedTable(
            spark, join_path(output, name), [CUSTOMER_ID], sole_writer=True
        )
        self._snapshot = snapshot
        self._derive = derive

    def create(self, history: DataFrame) -> None:
        """Create any missing transaction, payment and customer tables from ``history``."""

        def create_customers() -> None:
            if not self._rows.exists():
                self._rows.create(self._derive(customer_rfm(history, self._snapshot)))

        run_concurrently(
            self.store.spark,
            lambda: self.store.create(history),
            lambda: self._payments.create(history.select(TRANSACTION_ID, *RFM_INPUTS)),
            create_customers,
        )

    def read(self) -> DataFrame:
        return self._rows.read()

    def apply(self, feed: DataFrame, delivery: str) -> None:
        """Merge a delivery, then upsert or delete only the affected customers.

        Each table tracks its committed deliveries. Any delivery that an interrupted run merged but
        did not propagate to the customer table is also applied here.
        """
        self.store.merge(feed, delivery)
        backlog = takewhile(
            lambda name: not self._rows.has(name), reversed(self.store.deliveries())
        )
        for pending in reversed(list(backlog)):
            upserted = self.store.added_by(pending)
            self._payments.upsert(upserted.select(TRANSACTION_ID, *RFM_INPUTS), pending)
            with lookup_keys(self.store.touched_customers(pending)) as affected_keys:
                payments = self._payments.read(affected_keys)
                customers = customer_rfm(payments, self._snapshot, look_ahead=False)
                self._rows.upsert(
                    self._derive(customers), pending, replacing=affected_keys
                )
