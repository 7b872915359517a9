"""Feature and labelled tables as CSV with headers, for tools that do not support Parquet."""

import csv
import functools
from collections import defaultdict
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskloom.errors import MissingInputError
from riskloom.features.columns import exact_names, name_columns, expand_indicators
from riskloom.functions.names import column
from riskloom.schemas import CUSTOMER_ID, LABEL
from riskloom.session import settings
from riskloom.sources.files import FileSystem, escape_glob
from riskloom.sources.tables import read_table
from riskloom.sources.versions import VersionedFolder, publish

# Use RFC 4180 quoting without trimming so that IDs and names round-trip unchanged.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# IDs may contain line breaks, so files are not splittable. Cap their size, as one task reads each.
_MAX_ROWS_PER_FILE = 250_000


def write_feature_csv(df: DataFrame, path: str, key: str | None = CUSTOMER_ID) -> None:
    """Publish a DataFrame as a directory of CSV files, with one column per indicator.

    The ``key`` column comes first and the label last, if present. Other columns keep their order.
    """
    spark = df.sparkSession
    column_names = sorted(df.columns, key=lambda name: (name != key, name == LABEL))
    wide_df = expand_indicators(df.select(*map(column, column_names)))
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        writer = wide_df.toDF(*exact_names(wide_df)).write.format("csv")
        options = {
            "header": True,
            "maxRecordsPerFile": _MAX_ROWS_PER_FILE,
            **_CSV_OPTIONS,
        }
        publish(spark, writer.options(**options), path)


def read_feature_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    key: str = CUSTOMER_ID,
    numbers: Collection[str] | None = None,
) -> DataFrame:
    """Read a CSV feature table with a string key, an integer label and double features.

    Each file is parsed using its own header, and missing columns are null. If ``numbers`` is
    given, only those columns are features and the others remain strings. A value that cannot be
    parsed as its type raises an error instead of becoming null.
    """
    files_by_header = _group_files_by_header(spark, path)
    for header in files_by_header:
        if missing_columns := sorted({key, *required} - set(header)):
            raise MissingInputError(
                f"The CSV table at {path} lacks {', '.join(missing_columns)}."
            )

    def get_column_type(name: str) -> str:
        is_numeric = name != key and (numbers is None or name in numbers)
        return "int" if name == LABEL else "double" if is_numeric else "string"

    # Use positional aliases, since Spark cannot distinguish names that differ only in case.
    column_names = dict.fromkeys(name for header in files_by_header for name in header)
    aliases = {name: f"_field_{index}" for index, name in enumerate(column_names)}

    def read_file_group(header: Sequence[str]) -> DataFrame:
        schema = ", ".join(
            f"{aliases[name]} {get_column_type(name)}" for name in header
        )
        options = {
            "header": True,
            "multiLine": True,
            "maxColumns": 2 * len(header),
            **_CSV_OPTIONS,
        }
        return spark.read.csv(
            files_by_header[header], schema, mode="FAILFAST", **options
        )

    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    columns = {name: col(alias) for name, alias in aliases.items()}
    # The CSV reader cannot distinguish empty strings from nulls, and keys are never null.
    columns[key] = coalesce(columns[key], lit(""))
    return functools.reduce(
        union_by_name, map(read_file_group, files_by_header)
    ).select(name_columns(columns))


def read_feature_table(
    spark: SparkSession, path: str, required: Sequence[str] = (), key: str = CUSTOMER_ID
) -> DataFrame:
    """Read a feature or labelled table from CSV or Parquet, with the key as a string."""
    if any(file.endswith((".csv", ".csv.gz")) for file in _files(spark, path)):
        return read_feature_csv(spark, path, required, key)
    return read_table(spark, path, (key, *required)).withColumn(
        key, column(key).cast("string")
    )


def _files(spark: SparkSession, path: str) -> list[str]:
    paths = VersionedFolder(spark, path).data_paths()
    return sorted(map(unquote, spark.read.text(paths).inputFiles()))


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header, reading only the first few bytes of each."""
    files = _files(spark, path)
    fs = FileSystem(spark, path)

    def read_header(file: str) -> tuple[str, ...]:
        with closing(fs.read_lines(file)) as lines:
            return tuple(next(csv.reader(lines), ()))

    files_by_header = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for file, header in zip(files, pool.map(read_header, files)):
            if header:
                files_by_header[header].append(escape_glob(file))
    if not files_by_header:
        raise MissingInputError(f"There are no CSV files at {path}.")
    return files_by_header
