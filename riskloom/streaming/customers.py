"""Streaming jobs that maintain tables with one row per customer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.errors import MissingInputError
from riskloom.features.preprocessor import Preprocessor
from riskloom.features.rfm import DEFAULT_SNAPSHOT, customer_rfm
from riskloom.models.scoring import PREDICTION_COLUMNS, score_customers
from riskloom.plans.feed import CustomerView
from riskloom.schemas import CUSTOMER_ID, FEED_SCHEMA, TRANSACTIONS_SCHEMA
from riskloom.sources.registry import SERVED_MODEL, ModelRegistry
from riskloom.sources.tables import read_table
from riskloom.streaming.common import (
    Pace,
    batch_tag,
    read_parquet_stream,
    start,
    upsert_into_table,
)


def track_customers(
    spark: SparkSession,
    source: str,
    output: str,
    snapshot: datetime = DEFAULT_SNAPSHOT,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain unscaled RFM features in ``customers`` from a stream of new transactions."""
    customers_df = customer_rfm(
        read_parquet_stream(spark, source, TRANSACTIONS_SCHEMA, pace), snapshot
    )
    return upsert_into_table(customers_df, output, "customers", [CUSTOMER_ID], pace)


def track_risk(
    spark: SparkSession,
    history: str,
    feed: str,
    registry: str,
    output: str,
    snapshot: datetime,
    preprocessor: str | None = None,
    model_name: str = SERVED_MODEL,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain customer risk scores in ``scores`` from a feed of new and corrected transactions.

    A correction retracts an earlier row, which streaming state does not support. Each micro-batch
    is therefore merged into the stored transactions, and the affected customers are rescored. The
    model and its preprocessor, or the one saved at ``preprocessor``, are loaded once.
    """
    model = ModelRegistry(spark, registry).load(model_name)
    fitted_preprocessor = (
        Preprocessor.load(spark, preprocessor) if preprocessor else model.preprocessor
    )
    if fitted_preprocessor is None:
        raise MissingInputError(f"The model {model_name} needs a saved preprocessor.")

    def score_batch(customers_df: DataFrame) -> DataFrame:
        scored_df = score_customers(
            fitted_preprocessor.transform(customers_df, keep_unscaled=True), model
        )
        return scored_df.select(CUSTOMER_ID, "unscaled.frequency", *PREDICTION_COLUMNS)

    feed_df = read_parquet_stream(spark, feed, FEED_SCHEMA, pace)
    scores_view = CustomerView(spark, output, snapshot, "scores", score_batch)
    scores_view.create(read_table(spark, history, TRANSACTIONS_SCHEMA.names))
    writer = feed_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: scores_view.apply(batch_df, batch_tag(batch_id))
    )
    return start(spark, writer, output, pace)
