"""Streaming ingestion of CSV exports from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.plans.ingest import ExportSink, HeaderNames
from riskloom.sources.exports import (
    TEXT_OPTIONS,
    with_file_blocks,
    with_line_order,
    parse_lines,
)
from riskloom.sources.files import require_path
from riskloom.sources.versions import Kind
from riskloom.streaming.common import Pace, batch_tag, start


def watch_exports(
    spark: SparkSession,
    source: str,
    output: str,
    header_names: HeaderNames = None,
    pace: Pace = Pace(),
    iso_timestamps: bool = False,
) -> StreamingQuery:
    """Append each file's valid lines to ``transactions`` and rejected lines to ``quarantine``.

    Files must arrive atomically, for example by being renamed into the directory. Each file is
    parsed using its own header and processed exactly once.
    """
    require_path(spark, source)
    sink = ExportSink(spark, output)

    def ingest_batch(blocks_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(with_line_order(blocks_df), header_names, iso_timestamps)
        sink.write(parsed, Kind.PART, batch_tag(batch_id))

    text_df = pace.reader(spark).text(source, **TEXT_OPTIONS)
    return start(
        spark,
        with_file_blocks(text_df, source).writeStream.foreachBatch(ingest_batch),
        output,
        pace,
    )
