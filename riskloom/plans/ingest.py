"""Ingest CSV exports into a typed transaction table.

Output folder: ``transactions`` holds the accepted lines, ``quarantine`` the rejected ones.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when
from pyspark.sql.types import StructType

from riskloom.functions.times import parse_iso_time
from riskloom.schemas import TRANSACTION_TIME, TRANSACTION_ID, TRANSACTIONS_SCHEMA
from riskloom.sources.documents import save_report
from riskloom.sources.exports import (
    ACCEPTED,
    REJECTION_REASONS,
    parse_lines,
    read_csv_lines,
)
from riskloom.sources.files import FileSystem, join_path
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import Table, replace_table
from riskloom.sources.versions import Kind

HeaderNames = Mapping[str, str] | None


def ingest_folder(
    spark: SparkSession,
    source: str,
    output: str,
    header_names: HeaderNames = None,
    iso_times: bool = False,
) -> DataFrame:
    """Ingest a CSV file with a header, or all files under a folder, overwriting previous output."""
    return ingest_lines(read_csv_lines(spark, source), output, header_names, iso_times)


def ingest_lines(
    lines: DataFrame,
    output: str,
    header_names: HeaderNames = None,
    iso_times: bool = False,
) -> DataFrame:
    """Ingest raw CSV lines, including their headers, and return the written table."""
    sink = ExportSink(lines.sparkSession, output)
    schema = sink.write(parse_lines(lines, header_names, iso_times), Kind.FULL)
    return sink.transactions.read(schema)


class ExportSink:
    """Sink that routes parsed export lines to the transaction and quarantine tables."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self.transactions = Table(
            spark, join_path(output, "transactions"), sole_writer=True
        )
        self.quarantine = Table(
            spark, join_path(output, "quarantine"), sole_writer=True
        )

    def write(
        self, parsed: DataFrame, kind: Kind, tag: str | None = None
    ) -> StructType:
        """Write the lines unless ``tag`` is already committed, and return the transaction schema.

        A single write partitioned by outcome parses each line once without caching. The accepted
        partition then becomes the new table version, so only the few rejected lines are copied.
        """
        fs = FileSystem(self._spark, self._output)
        outcome = col("outcome")
        # Store a rejected line's text in the ID column to avoid an extra column in accepted files.
        id_or_line = when(outcome == ACCEPTED, col(TRANSACTION_ID)).otherwise(
            col("line_text")
        )
        df = parsed.withColumn(TRANSACTION_ID, id_or_line)
        df = df.select("file_name", *TRANSACTIONS_SCHEMA.names, outcome)
        schema = df.drop("outcome").schema
        if self.transactions.has(tag):
            return schema

        staging_path = join_path(self._output, f"_staging-{uuid.uuid4().hex}")
        try:
            df.write.partitionBy("outcome").parquet(staging_path + "/lines")
            staged = self._spark.read.schema(df.schema).parquet(staging_path + "/lines")
            if not self.quarantine.has(tag):
                rejected = staged.filter(outcome.isin(*REJECTION_REASONS))
                lines = rejected.select(
                    "file_name", col(TRANSACTION_ID).alias("line_text"), outcome
                )
                self.quarantine.write(lines.write.format("parquet"), kind, tag)
            accepted_path = join_path(staging_path, "lines", f"outcome={ACCEPTED}")
            if not fs.exists(accepted_path):
                staged.drop("outcome").limit(0).write.parquet(accepted_path)
            self.transactions.adopt(accepted_path, kind, tag)
        finally:
            fs.delete(staging_path)
        return schema


def audit_export_lines(
    lines: DataFrame, output: str, header_names: HeaderNames = None
) -> DataFrame:
    """Count lines by file and outcome, and quarantine rejected lines with their line numbers."""
    rejected_text = when(col("outcome").isin(*REJECTION_REASONS), col("line_text"))
    parsed = parse_lines(lines, header_names).withColumn("line_text", rejected_text)
    outcomes = materialize(parsed.drop(*TRANSACTIONS_SCHEMA.names))
    replace_table(
        outcomes.filter(isnotnull("line_text")), join_path(output, "quarantine")
    )
    return outcomes.groupBy("file_name", "outcome").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def normalize_times(
    df: DataFrame, output: str, time_col: str = TRANSACTION_TIME
) -> DataFrame:
    """Parse ``time_col`` into ``start_time``, add ``time_status``, and write the ``times`` table.

    Accepts any format supported by ``parse_iso_time``. The ``report`` counts rows by status: read,
    missing or malformed.
    """
    status = when(isnull(time_col), "missing").when(isnull("start_time"), "malformed")
    parsed = df.withColumn("start_time", parse_iso_time(col(time_col)))
    normalized = parsed.withColumn("time_status", status.otherwise("read"))
    normalized = replace_table(normalized, join_path(output, "times"))
    counts = dict.fromkeys(("read", "missing", "malformed"), 0)
    counts.update(normalized.groupBy("time_status").count().collect())
    save_report(df.sparkSession, output, **counts)
    return normalized
