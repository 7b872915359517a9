"""Jobs that profile a table or validate transactions against data quality rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from riskloom.features.columns import exact_names
from riskloom.features.rfm import DEFAULT_SNAPSHOT
from riskloom.operators.reshape import get_finite_columns
from riskloom.profiling import (
    categories,
    correlations,
    distributions,
    numbers,
    overview,
    quality,
)
from riskloom.schemas import CUSTOMER_ID, MONEY_COLUMNS, TRANSACTION_ID
from riskloom.session import run_concurrently
from riskloom.sources.exports import read_csv_lines, parse_typed_records
from riskloom.sources.files import join_path
from riskloom.sources.scratch import Workspace
from riskloom.sources.tables import from_records, read_table, replace_table

_ID_COLUMNS = (TRANSACTION_ID, CUSTOMER_ID)
_CSV_PROFILE_SCHEMA = (
    "column_name string, inferred_type string, total_rows bigint, missing_rows bigint, "
    "mean_value double, std_value double, min_value double, q1 double, median_value double, "
    "q3 double, max_value double, outlier_rows bigint, top_value string, top_rows bigint"
)


def profile_transactions(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write one table per report to the output folder and return one summary row per column.

    Reports are grouped so that shared statistics are computed once. The groups run concurrently.
    """
    required_cols = (*_ID_COLUMNS, *MONEY_COLUMNS, *categories.KEY_CATEGORIES)
    writer = _ReportWriter(read_table(spark, source, required_cols), output)
    profile, (summary, box_stats), top_values, _, _ = run_concurrently(
        spark,
        writer.write_overview,
        writer.write_money,
        writer.write_categories,
        writer.write_distributions,
        writer.write_correlations,
    )
    column_stats = (
        summary.select("column_name", "mean_value", "median_value"),
        top_values,
        box_stats.select("column_name", "outlier_rows"),
    )
    for stats in column_stats:
        profile = profile.join(stats, "column_name", "left")
    return profile


def profile_csv_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Profile a CSV file with a header, or all files under a folder, inferring the schema."""
    return profile_csv_lines(read_csv_lines(spark, source), output)


def profile_csv_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write the reports for each column's inferred type and return one summary row per column.

    If two column names differ only in case, the later one gets a tilde suffix in the reports.
    """
    spark = lines.sparkSession
    with Workspace(spark, "profile") as workspace:
        table = workspace.store(parse_typed_records(lines))
        writer = _ReportWriter(table, output)
        categorical_cols = [
            name for name, data_type in table.dtypes if data_type != "double"
        ]
        tasks = [writer.write_overview]
        if categorical_cols:
            tasks.append(lambda: writer.write_categories(categorical_cols))
        if get_finite_columns(table):
            tasks += [
                writer.write_numbers,
                writer.write_histograms,
                writer.write_correlations,
            ]
        profile, *column_stats = filter(None, run_concurrently(spark, *tasks))

    for stats in column_stats:
        profile = profile.join(stats, "column_name", "left")
    original_name = get(lit(exact_names(table)), col("column_no") - 1)
    profile = profile.withColumns(
        {"column_name": original_name, "inferred_type": col("data_type")}
    )
    empty_profile = from_records(spark, [], _CSV_PROFILE_SCHEMA)
    return empty_profile.unionByName(profile, allowMissingColumns=True).select(
        empty_profile.columns
    )


class _ReportWriter:
    def __init__(self, table: DataFrame, output: str):
        self._table = table
        self._output = output

    def _write(self, name: str, report: DataFrame) -> DataFrame:
        return replace_table(report, join_path(self._output, name))

    def write_overview(self) -> DataFrame:
        column_info = self._write("columns", overview.column_info(self._table))
        shape_aggs = (
            F.max("total_rows").alias("total_rows"),
            count("*").alias("total_columns"),
        )
        self._write("shape", column_info.agg(*shape_aggs))
        self._write("missing_values", overview.missing_values(column_info))
        self._write("preview", overview.preview(self._table))
        return column_info

    def write_numbers(self) -> DataFrame:
        summary = self._write("numeric_summary", numbers.numeric_summary(self._table))
        box_stats = self._write(
            "box_statistics", numbers.box_statistics(self._table, summary)
        )
        return summary.join(
            box_stats.select("column_name", "outlier_rows"), "column_name"
        )

    def write_money(self) -> tuple[DataFrame, DataFrame]:
        summary = self._write("numeric_summary", numbers.numeric_summary(self._table))
        money_summary = summary.filter(col("column_name").isin(*MONEY_COLUMNS))

        def write_box_stats() -> DataFrame:
            return self._write(
                "box_statistics", numbers.box_statistics(self._table, money_summary)
            )

        def write_outliers() -> None:
            fences = numbers.fit_fences(money_summary)
            self._write(
                "outliers", numbers.find_outliers(self._table, fences, _ID_COLUMNS)
            )

        box_stats, _ = run_concurrently(
            self._table.sparkSession, write_box_stats, write_outliers
        )
        return summary, box_stats

    def write_categories(
        self, columns: Sequence[str] = categories.KEY_CATEGORIES
    ) -> DataFrame:
        top_values = self._write(
            "top_categories", categories.top_categories(self._table, columns)
        )
        modes = top_values.filter(col("rank_no") == 1).select(
            "column_name", "value_text", "row_count"
        )
        return modes.toDF("column_name", "top_value", "top_rows")

    def write_histograms(self) -> None:
        numeric_dists = distributions.Distributions(
            self._table, get_finite_columns(self._table)
        )
        self._write("histograms", numeric_dists.histograms(logged=()))

    def write_distributions(self) -> None:
        money_dists = distributions.Distributions(
            self._table, distributions.money_series()
        )
        self._write("histograms", money_dists.histograms())
        self._write("density_curves", money_dists.density_curves())

    def write_correlations(self) -> None:
        matrix = correlations.correlation_matrix(self._table)
        self._write(
            "correlations", matrix.withColumn("is_strong", correlations.is_strong())
        )


def validate_transactions(
    transactions: DataFrame, output: str, snapshot: datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Write ``failing_rows`` with the rules they violate and return violation counts per rule."""
    failing_rows = quality.failing_rows(transactions, snapshot)
    return quality.count_rule_violations(
        replace_table(failing_rows, join_path(output, "failing_rows")), transactions
    )
