"""Helpers for joining a large table to a derived lookup that may be too large to broadcast."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.session import cached, settings, get_unset_defaults
from riskloom.sources.scratch import materialize

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 16 * 2**20

_FORCE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Spark's default 10 MB threshold would shuffle the full history to look up a million keys.
_KEY_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "64m"}
_COALESCE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def force_skew_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Force skew join optimization within the context, even if an aggregation follows the join.

    Both sides must be shuffled for the join itself, so materialize aggregates before joining them.
    """
    return settings(spark, _FORCE_SKEW_JOIN_CONF)


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Eagerly compute a lookup table for use as the small side of a join.

    With lazy evaluation, its size would be known only after Spark had shuffled the large side. The
    table is broadcast if it is within the row and byte limits. Otherwise it is written to shared
    storage, resulting in a shuffle join. AQE splits that join's skewed partitions across tasks
    unless an aggregation on the join key follows. In that case, pass the aggregated result to
    ``aggregate_with_skew_handling``.
    """
    with settings(table.sparkSession, _COALESCE_CACHE_CONF), cached(table):
        head = table.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
            return materialize(table)
    return broadcast(
        table.sparkSession.createDataFrame(head.combine_chunks(), table.schema)
    )


def aggregate_with_skew_handling(
    aggregated_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Handle skew in an aggregate over a join with a ``materialize_lookup`` result."""
    if not lookup_df.inputFiles():
        return aggregated_df
    with force_skew_join(aggregated_df.sparkSession):
        return materialize(aggregated_df)


@contextmanager
def lookup_keys(keys: DataFrame) -> Iterator[DataFrame]:
    """Yield the distinct non-null join keys for filtering a large table within the context.

    The keys are cached eagerly, so Spark uses their actual size to decide whether to broadcast.
    AQE splits a skewed partition only if both join sides are freshly shuffled and, unless forced,
    no aggregation on the join key follows. The keys are therefore rebalanced and skew join
    optimization is forced.
    """
    spark = keys.sparkSession
    rebalanced_df = keys.dropna().distinct().hint("rebalance")
    conf = _FORCE_SKEW_JOIN_CONF | get_unset_defaults(spark, _KEY_BROADCAST_CONF)
    with settings(spark, conf), cached(rebalanced_df):
        rebalanced_df.write.format("noop").mode("append").save()
        yield rebalanced_df
