"""Binary classification metrics, computed for multiple models or runs at once.

Predictions contain the ``is_high_risk`` label, ``predicted_class`` and ``probability``, and
``group_cols`` identifies each run. Class 1 is positive. A null probability is scored as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from riskloom.functions.numbers import ratio_or_zero, sum_or_zero
from riskloom.operators.lookup import aggregate_with_skew_handling, materialize_lookup
from riskloom.operators.running import exceeds_window_limit, with_running_totals
from riskloom.operators.sketches import coalesce_for_sketching
from riskloom.schemas import LABEL

OUTCOMES = ("tp", "fp", "fn", "tn")
RATES = ("accuracy", "precision_score", "recall_score", "f1_score")
METRICS = (*RATES, "roc_auc")

# Number of quantiles per class and sketch accuracy used to approximate ROC-AUC.
# The error is below 1 / _APPROX_AUC_POINTS + 2 / _APPROX_AUC_ACCURACY.
_APPROX_AUC_POINTS = 1_000
_APPROX_AUC_ACCURACY = 5_000


def _score() -> Column:
    return coalesce("probability", lit(0.0))


def _class_counts() -> list[Column]:
    label = col(LABEL)
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def _outcome_counts() -> list[Column]:
    actual = col(LABEL) == 1
    predicted = col("predicted_class") == 1
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        count_if(condition).alias(name) for name, condition in zip(OUTCOMES, conditions)
    ]


def _with_rates(confusion_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, OUTCOMES)
    return confusion_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1. Undefined metrics are 0."""
    return _with_rates(predictions_df.groupBy(*group_cols).agg(*_outcome_counts()))


def _with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str], max_group_rows: int
) -> DataFrame:
    """Add cumulative class counts for rows at or above each distinct score."""
    total_cols = {"positives_so_far": "positives", "negatives_so_far": "negatives"}
    keyed_df = counts_df.withColumn("falling_score", 0.0 - col("score"))
    return with_running_totals(
        keyed_df,
        group_cols,
        "falling_score",
        total_cols,
        exceeds_window_limit(max_group_rows),
    )


def _ranked_scores(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    max_run_rows: int | None,
    *extra_counts: Column,
) -> DataFrame:
    counts_df = predictions_df.groupBy(*group_cols, _score().alias("score")).agg(
        *_class_counts(), *extra_counts
    )
    return _with_cumulative_counts(
        counts_df,
        group_cols,
        predictions_df.count() if max_run_rows is None else max_run_rows,
    )


def _concordant_pair_ratio() -> Column:
    """Return an aggregate for the fraction of concordant positive-negative pairs; ties count half.

    Pair counts use decimals because doubles would lose precision on large runs, so runs with equal
    scores would no longer tie.
    """
    count_type = "decimal(19, 0)"
    doubled_positives_above = 2 * col("positives_so_far") - col("positives")
    doubled_concordant_pairs = F.sum(
        col("negatives").cast(count_type) * doubled_positives_above.cast(count_type)
    )
    return try_divide(
        doubled_concordant_pairs.cast("double"),
        2.0 * F.sum("positives") * F.sum("negatives"),
    )


def _aggregate_runs(
    ranked_df: DataFrame, group_cols: Sequence[str], *extra_counts: str
) -> DataFrame:
    return ranked_df.groupBy(*group_cols).agg(
        *[
            F.sum(name).alias(name)
            for name in ("positives", "negatives", *extra_counts)
        ],
        when(every(col("score") == 0), 0.0)
        .otherwise(_concordant_pair_ratio())
        .alias("roc_auc"),
    )


def roc_auc(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    max_run_rows: int | None = None,
) -> DataFrame:
    """Compute the class counts and exact ``roc_auc`` for each run.

    The AUC is 0 if all scores are 0; otherwise it is null if only one class is present.
    Pass ``max_run_rows``, a known upper bound on rows per run, to avoid a count action.
    """
    return _aggregate_runs(
        _ranked_scores(predictions_df, group_cols, max_run_rows), group_cols
    )


def evaluate(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    max_run_rows: int | None = None,
) -> DataFrame:
    """Compute ``classification_metrics``, ``roc_auc`` and the ``test_rows`` count in one scan."""
    ranked_df = _ranked_scores(
        predictions_df, group_cols, max_run_rows, *_outcome_counts()
    )
    metrics_df = _with_rates(_aggregate_runs(ranked_df, group_cols, *OUTCOMES))
    return metrics_df.withColumn("test_rows", col("positives") + col("negatives"))


def approx_roc_auc(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC to within 0.002 in one scan, shuffling only a sketch per run and class."""
    quantile_levels = [
        (i + 0.5) / _APPROX_AUC_POINTS for i in range(_APPROX_AUC_POINTS)
    ]
    levels_array = expr(f"array({', '.join(f'{level}D' for level in quantile_levels)})")
    grouped_by_class = coalesce_for_sketching(predictions_df).groupBy(
        *group_cols, LABEL
    )
    sketches_df = grouped_by_class.agg(
        count("*").alias("class_rows"),
        every(_score() == 0).alias("is_blank"),
        percentile_approx(_score(), levels_array, _APPROX_AUC_ACCURACY).alias(
            "quantiles"
        ),
    )

    def get_class_size(label: int) -> Column:
        return F.max(when(col(LABEL) == label, col("class_rows")).otherwise(0))

    counts_df = (
        sketches_df.repartition(*group_cols)
        .withColumn("score", explode("quantiles"))
        .groupBy(*group_cols, "score")
        .agg(
            *_class_counts(),
            get_class_size(1).alias("positive_rows"),
            get_class_size(0).alias("negative_rows"),
            every("is_blank").alias("is_blank"),
        )
    )
    return (
        _with_cumulative_counts(counts_df, group_cols, 2 * _APPROX_AUC_POINTS)
        .groupBy(*group_cols)
        .agg(
            F.max("positive_rows").alias("positives"),
            F.max("negative_rows").alias("negatives"),
            when(every("is_blank"), 0.0)
            .otherwise(_concordant_pair_ratio())
            .alias("auc_estimate"),
        )
    )


def roc_curve(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return a ROC and precision-recall point per distinct score, counting rows at or above it."""
    tp = col("positives_so_far")
    fp = col("negatives_so_far")
    points_df = _ranked_scores(predictions_df, group_cols, None).drop(
        "positives", "negatives"
    )
    class_sizes_df = materialize_lookup(
        predictions_df.groupBy(*group_cols).agg(*_class_counts())
    )
    return points_df.join(class_sizes_df, list(group_cols)).select(
        *group_cols,
        "score",
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "positives").alias("true_positive_rate"),
        try_divide(fp, "negatives").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision_score"),
    )


def separation_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the Gini coefficient and Kolmogorov-Smirnov statistic for runs with both classes.

    The KS statistic is the maximum absolute difference between the true and false positive rates
    across inclusive score thresholds. ``ks_cutoff`` is the highest threshold with that difference.
    """
    count_type = "decimal(18, 0)"
    total_positives = col("ones")
    total_negatives = col("zeros")
    class_sizes_df = materialize_lookup(
        predictions_df.groupBy(*group_cols)
        .agg(*_class_counts())
        .toDF(*group_cols, "ones", "zeros")
    )
    points_df = _ranked_scores(predictions_df, group_cols, None).join(
        class_sizes_df, list(group_cols)
    )
    # Compare gaps as integers so that equal gaps tie exactly.
    tp = col("positives_so_far").cast(count_type)
    fp = col("negatives_so_far").cast(count_type)
    scaled_gap = F.abs(
        tp * total_negatives.cast(count_type) - fp * total_positives.cast(count_type)
    )
    grouped_by_run = points_df.filter(
        (total_positives > 0) & (total_negatives > 0)
    ).groupBy(*group_cols)
    metrics_df = grouped_by_run.agg(
        (2 * _concordant_pair_ratio() - 1).alias("gini"),
        F.max(scaled_gap.cast("double") / total_positives / total_negatives).alias(
            "ks_statistic"
        ),
        max_by("score", struct(scaled_gap, "score")).alias("ks_cutoff"),
    )
    return aggregate_with_skew_handling(metrics_df, class_sizes_df)


def threshold_sweep(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    threshold_percents: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute ``classification_metrics`` per threshold, predicting 1 for scores strictly above it.

    Rows are pre-aggregated by the number of thresholds exceeded, so only the counts are exploded.
    """
    threshold_percents = sorted(threshold_percents)
    num_exceeded = sum(
        (_score() > percent / 100).cast("int") for percent in threshold_percents
    )
    counts_df = predictions_df.groupBy(*group_cols, num_exceeded.alias("passed")).agg(
        *_class_counts()
    )
    thresholds = posexplode(lit(threshold_percents)).alias("place", "threshold_percent")
    is_above = col("passed") > col("place")
    positives = col("positives")
    negatives = col("negatives")
    return _with_rates(
        counts_df.select("*", thresholds)
        .groupBy(*group_cols, "threshold_percent")
        .agg(
            sum_or_zero(when(is_above, positives)).alias("tp"),
            sum_or_zero(when(is_above, negatives)).alias("fp"),
            sum_or_zero(when(~is_above, positives)).alias("fn"),
            sum_or_zero(when(~is_above, negatives)).alias("tn"),
        )
    )


def calibration_table(
    predictions_df: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed high-risk rate per equal-width probability bin."""
    bin_index = least(floor(num_bins * col("probability")), lit(num_bins - 1)).cast(
        "int"
    )
    return (
        predictions_df.filter(isnotnull("probability"))
        .groupBy(*group_cols, bin_index.alias("band_no"))
        .agg(
            count("*").alias("row_count"),
            count_if(col(LABEL) == 1).alias("high_risk_rows"),
            avg("probability").alias("mean_probability"),
            avg(LABEL).alias("observed_rate"),
        )
    )
