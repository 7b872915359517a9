"""Sources, triggers and sinks shared by the streaming jobs."""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.errors import RiskloomError
from riskloom.session import settings, get_unset_defaults
from riskloom.sources.documents import load_document, save_document
from riskloom.sources.files import FileSystem, join_path, require_path
from riskloom.sources.tables import KeyedTable
from riskloom.sources.versions import VersionedFolder

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes all available input and
    stops. ``files_per_batch`` limits the micro-batch size regardless of the backlog.
    """

    interval: str | None = None
    files_per_batch: int = 1_000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a reader that accepts files of any age, overriding Spark's one-week default."""
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return spark.readStream.options(**options)


def read_parquet_stream(
    spark: SparkSession, source: str, schema: StructType, trigger_settings: Pace
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    require_path(spark, source)
    if not FileSystem(spark, source).is_folder(source):
        # The file source requires a directory or a glob, so convert the file name to a glob.
        source = re.sub(r"[^/]+$", r"{\g<0>}", source)
    return trigger_settings.reader(spark).schema(schema).parquet(source)


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical rows by key, no matter how late the duplicates arrive.

    In a streaming query, Spark shuffles every duplicate to the task that owns its key.
    Deduplicating within each Arrow batch first limits the skew from heavily repeated rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, trigger_settings: Pace
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in its output directory.

    A new checkpoint would restart batch IDs at 0, and new batches would be mistaken for replays.
    An output directory therefore accepts only the query that first wrote to it.
    """
    checkpoint_dir = join_path(output, "checkpoint")
    query_id_path = join_path(output, "stream")
    fs = FileSystem(spark, output)
    metadata_path = join_path(checkpoint_dir, "metadata")
    if has_query_id := VersionedFolder(spark, query_id_path).exists():
        checkpoint_query_id = (
            fs.exists(metadata_path) and json.loads(fs.read_text(metadata_path))["id"]
        )
        if checkpoint_query_id != load_document(spark, query_id_path)["id"]:
            raise RiskloomError(
                f"{output} was written by a stream with another checkpoint."
            )
    trigger = (
        {"processingTime": trigger_settings.interval}
        if trigger_settings.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
    if not has_query_id:
        save_document(spark, query_id_path, {"id": query.id})
    return query


def batch_tag(batch_id: int) -> str:
    """Return a micro-batch's idempotency tag, which tables use to skip replayed batches."""
    return f"batch-{batch_id}"


def append_to_table(
    df: DataFrame, output: str, table_name: str, trigger_settings: Pace
) -> StreamingQuery:
    """Append every row exactly once to a Parquet table in the output directory."""
    writer = df.writeStream.format("parquet").option(
        "path", join_path(output, table_name)
    )
    return start(df.sparkSession, writer, output, trigger_settings)


def upsert_into_table(
    agg_df: DataFrame,
    output: str,
    table_name: str,
    key: Sequence[str],
    trigger_settings: Pace,
) -> StreamingQuery:
    """Upsert each micro-batch's updated rows into a keyed table in the output directory.

    Late data is never dropped, so state never expires. Unless the session configures a state store
    provider, RocksDB is used so that state size is not limited by the executor heap.
    """
    spark = agg_df.sparkSession
    table = KeyedTable(spark, join_path(output, table_name), key, sole_writer=True)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_tag(batch_id)):
            # The batch is already committed, but must still be computed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_tag(batch_id))

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    with settings(spark, get_unset_defaults(spark, _ROCKSDB_STATE_STORE_CONF)):
        return start(spark, writer, output, trigger_settings)
