"""Parsing of transaction CSV exports with per-file headers and possibly malformed lines.

Exports are loaded as a DataFrame of lines with ``file_name``, ``line_no`` and ``line_text``, so a
large file can be split across many tasks and only the headers are broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType

from riskloom.errors import MissingInputError
from riskloom.features.columns import name_columns
from riskloom.functions.csv_fields import (
    parse_decimal,
    parse_integer,
    split_fields,
    nullify_tokens,
)
from riskloom.functions.times import parse_instant, parse_iso_time
from riskloom.operators.lookup import materialize_lookup
from riskloom.schemas import TRANSACTION_TIME, TRANSACTIONS_SCHEMA
from riskloom.sources.files import FileSystem, require_path
from riskloom.sources.scratch import materialize

LINE_COLUMNS = ("file_name", "line_no", "line_text")
ACCEPTED = "accepted"
REJECTION_REASONS = ("bad_shape", "bad_number", "bad_time")

# Maps each transaction column to its header name in camel-case exports.
CAMEL_CASE_HEADERS = {
    **{name: name.title().replace("_", "") for name in TRANSACTIONS_SCHEMA.names},
    "txn_value": "Value",
}

# Lines end in LF or CRLF. A carriage return anywhere else is part of the line.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_NUMBER_PARSERS = {IntegerType(): parse_integer, DoubleType(): parse_decimal}


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file, or of all files under a directory.

    ``line_no`` only orders the lines within each file block, which avoids an extra pass. Use
    ``read_numbered_csv_lines`` when actual line numbers are needed.
    """
    require_path(spark, path)
    text_df = spark.read.text(path, **TEXT_OPTIONS)
    if not text_df.inputFiles():
        raise MissingInputError(f"There are no CSV files at {path}.")
    return with_line_order(with_file_blocks(text_df, path))


def with_file_blocks(text_df: DataFrame, base_dir: str) -> DataFrame:
    """Tag each text source row with its file name, relative to ``base_dir``, and block offset."""
    root = (
        FileSystem(text_df.sparkSession, base_dir).uri_path(base_dir).rstrip("/") + "/"
    )
    uri_path = regexp_replace("_metadata.file_path", r"^[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
    relative_path = when(path.startswith(root), substr(path, lit(len(root) + 1)))
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return text_df.select(
        coalesce(relative_path, substring_index(path, "/", -1)).alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        line_without_cr.alias("line_text"),
    )


def with_line_order(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` in read order per block. The input must come directly from the scan."""
    return lines_df.withColumn("line_no", monotonically_increasing_id())


def read_numbered_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_csv_lines``, with ``line_no`` as the 1-based line number per file."""
    lines_df = materialize(
        read_csv_lines(spark, path).withColumnRenamed("line_no", "read_no")
    )
    blocks_df = lines_df.groupBy("file_name", "block_start").agg(
        count("*").alias("lines"), F.max("read_no").alias("last_read_no")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = materialize_lookup(
        blocks_df.withColumn("shift", last_line_no - col("last_read_no"))
    )
    return lines_df.join(offsets_df, ["file_name", "block_start"]).select(
        "file_name", (col("read_no") + col("shift")).alias("line_no"), "line_text"
    )


def read_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the data dictionary: a CSV of variable names and descriptions, with a header row."""
    require_path(spark, path)
    schema = "variable_name string, meaning string"
    return spark.read.csv(path, schema, header=True, multiLine=True, escape='"')


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    first_blocks_df = (
        lines_df.filter("block_start = 0")
        if "block_start" in lines_df.columns
        else lines_df
    )
    headers_df = first_blocks_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    return headers_df.withColumn("names", split_fields(col("header")))


def _split_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split lines into ``fields`` and set ``outcome`` for header, skipped and malformed lines."""
    text = col("line_text")
    matches_header = text == col("header")
    outcome = (
        when(matches_header & (col("line_no") == col("header_line_no")), "header")
        .when(matches_header | (text == ""), "skipped")
        .when(array_size("fields") == array_size("names"), None)
        .otherwise("bad_shape")
    )
    split_df = lines_df.join(materialize_lookup(headers_df), "file_name").withColumn(
        "fields", split_fields(text)
    )
    return split_df.withColumn("outcome", outcome)


def _with_field_values(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split the lines and add ``texts``, an array of each requested column's raw value or null."""
    indices = [array_position("names", name).cast("int") - 1 for name in column_names]
    split_df = _split_lines(
        lines_df, _extract_headers(lines_df).withColumn("places", array(*indices))
    )
    # One lambda for all columns keeps the generated code small enough for the JVM to compile.
    ordered_values = transform(
        "places", lambda index: nullify_tokens(get("fields", index))
    )
    return split_df.withColumn("texts", ordered_values)


def parse_lines(
    lines_df: DataFrame,
    header_names: Mapping[str, str] | None = None,
    iso_times: bool = False,
) -> DataFrame:
    """Parse every line into typed transaction columns and an ``outcome``.

    Columns are matched to the file's header by exact name, or through the ``header_names``
    mapping. Missing columns are null and unknown ones are ignored. The outcome is the first match
    among ``header``, ``skipped`` (empty line or repeated header), ``bad_shape`` (unclosed quote or
    wrong field count), ``bad_number``, ``bad_time`` and ``accepted``.
    With ``iso_times``, timestamps may also use offsets, fractional seconds and other ISO formats.
    """
    headers = [
        (header_names or {}).get(name, name) for name in TRANSACTIONS_SCHEMA.names
    ]
    split_df = _with_field_values(lines_df, headers)
    raw_values = {
        name: get("texts", index)
        for index, name in enumerate(TRANSACTIONS_SCHEMA.names)
    }
    numeric_values = {
        field.name: _NUMBER_PARSERS[field.dataType](raw_values[field.name])
        for field in TRANSACTIONS_SCHEMA
        if field.dataType in _NUMBER_PARSERS
    }
    parse_time = parse_iso_time if iso_times else parse_instant
    parsed_values = (
        raw_values
        | numeric_values
        | {TRANSACTION_TIME: parse_time(raw_values[TRANSACTION_TIME])}
    )
    parsed_df = split_df.withColumns(parsed_values)

    def has_parse_error(name: str) -> Column:
        return isnull(name) & raw_values[name].isNotNull()

    parse_outcome = (
        when(greatest(*map(has_parse_error, numeric_values)), "bad_number")
        .when(has_parse_error(TRANSACTION_TIME), "bad_time")
        .otherwise(ACCEPTED)
    )
    outcome = coalesce("outcome", parse_outcome).alias("outcome")
    return parsed_df.select(*LINE_COLUMNS, outcome, *TRANSACTIONS_SCHEMA.names)


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Count each column's null, integer, decimal and text fields, and infer its type.

    All well-formed records are counted. If a header repeats a name, only the first one is used.
    """
    deduplicated_names = transform(
        "names",
        lambda name, index: when(array_position("names", name) == index + 1, name),
    )
    split_df = _split_lines(
        lines_df, _extract_headers(lines_df).withColumn("names", deduplicated_names)
    )
    is_header = col("outcome").eqNullSafe("header")
    named_fields = when(is_header | isnull("outcome"), arrays_zip("names", "fields"))
    fields_df = split_df.select(
        is_header.alias("is_header"), inline(named_fields).alias("column_name", "field")
    )

    field = col("field")
    field_kind = (
        when(col("is_header"), "file_count")
        .when(nullify_tokens(field).isNull(), "null_fields")
        .when(parse_integer(field, "bigint").isNotNull(), "integer_fields")
        .when(parse_decimal(field).isNotNull(), "decimal_fields")
        .otherwise("text_fields")
    )
    count_columns = (
        "file_count",
        "null_fields",
        "integer_fields",
        "decimal_fields",
        "text_fields",
    )
    inferred_type = (
        when(col("text_fields") > 0, "string")
        .when((col("integer_fields") > 0) & (col("decimal_fields") == 0), "bigint")
        .otherwise("double")
    )
    return (
        fields_df.filter(isnotnull("column_name"))
        .select("column_name", field_kind.alias("kind"))
        .groupBy("column_name")
        .agg(*[count_if(col("kind") == name).alias(name) for name in count_columns])
        .withColumn("inferred_type", inferred_type)
    )


def parse_typed_records(lines_df: DataFrame) -> DataFrame:
    """Parse records from arbitrary CSV files with headers, casting columns to their inferred types.

    Columns are sorted by name. A column missing from a file is null in that file's rows.
    """
    column_types = dict(
        sorted(
            infer_column_types(lines_df)
            .select("column_name", "inferred_type")
            .collect()
        )
    )
    if not column_types:
        raise MissingInputError("None of the CSV files has a readable header.")
    records_df = _with_field_values(lines_df, list(column_types)).filter(
        isnull("outcome")
    )
    columns = {
        name: get("texts", index).cast(column_types[name])
        for index, name in enumerate(column_types)
    }
    return records_df.select(name_columns(columns))
