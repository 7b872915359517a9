"""Training run history and selection of the best run per session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
)

from riskloom.evaluation.metrics import METRICS, evaluate, roc_auc
from riskloom.models.model import BOOSTED
from riskloom.sources.tables import KeyedTable


def format_params() -> Column:
    """Format the ``params`` array as ``name=setting`` pairs sorted by name, with nulls as None."""

    def format_entry(entry: Column) -> Column:
        return concat(entry["param"], lit("="), coalesce(entry["setting"], lit("None")))

    return array_join(transform(sort_array("params"), format_entry), ";")


def build_run_records(runs_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Return each run's parameters and test metrics. Metrics are null if it has no predictions."""
    return runs_df.join(evaluate(predictions_df, ["run_id"]), "run_id", "left").select(
        "run_id",
        "session_id",
        "model_type",
        format_params().alias("params_text"),
        coalesce("test_rows", lit(0)).alias("test_rows"),
        *METRICS,
    )


def add_to_history(
    records_df: DataFrame, path: str, key_cols: tuple[str, ...] = ("run_id",)
) -> DataFrame:
    """Upsert run records, keeping the latest per run, and return the full history."""
    history_table = KeyedTable(records_df.sparkSession, path, key_cols)
    history_table.upsert(records_df)
    return history_table.read()


def select_best_runs(runs_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Select the run with the highest ROC-AUC in each session, ranking nulls last.

    Ties are broken by preferring a boosted model, then the latest start time, then the highest id.
    """
    sort_key = struct("roc_auc", col("model_type") == BOOSTED, "started_at", "run_id")
    return (
        runs_df.join(roc_auc(predictions_df, ["run_id"]), "run_id", "left")
        .groupBy("session_id")
        .agg(
            max_by(struct("run_id", "model_type", "roc_auc"), sort_key).alias("best"),
            count("*").alias("run_count"),
        )
        .select("session_id", "best.*", "run_count")
    )
