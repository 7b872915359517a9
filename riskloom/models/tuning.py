"""Hyperparameter tuning for logistic regression using cross-validation."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from riskloom.errors import UnfittableDataError
from riskloom.evaluation.metrics import roc_auc
from riskloom.models.logistic import LogisticSettings, fit_logistic
from riskloom.models.model import RiskModel, with_probabilities
from riskloom.models.split import NUM_FOLDS
from riskloom.schemas import LABEL

C_VALUES = (0.01, 0.1, 1.0, 10.0)


@dataclass(frozen=True)
class Candidate:
    """A hyperparameter combination and its ROC-AUC on each fold."""

    settings: LogisticSettings
    fold_aucs: tuple[float, ...]

    @property
    def mean_auc(self) -> float:
        return fmean(self.fold_aucs)


def cross_validate(
    train_df: DataFrame,
    features: Sequence[str],
    c_values: Sequence[float] = C_VALUES,
    num_folds: int = NUM_FOLDS,
) -> tuple[list[Candidate], RiskModel]:
    """Return candidates by descending mean exact ROC-AUC, and the best refitted on all folds.

    Each C is evaluated with and without an intercept penalty. Ties go to the smaller C, then to
    the penalised intercept. ``train_df`` must have a ``fold_no`` column. All candidates are
    refitted in the same passes as the fold models, which is cheaper than ten extra passes to refit
    only the best one.
    """
    train_rows = _check_folds(train_df, num_folds)
    grid = [
        LogisticSettings(c, penalize)
        for c in sorted(c_values)
        for penalize in (True, False)
    ]
    fold_grid = [
        replace(params, held_out_fold=fold)
        for fold in range(num_folds)
        for params in grid
    ]
    fits = dict(
        zip(fold_grid + grid, fit_logistic(train_df, features, fold_grid + grid))
    )

    models = {
        f"_probability_{index}": fits[params].model
        for index, params in enumerate(fold_grid)
    }
    out_of_fold_probs = F.slice(
        array(*models), col("fold_no") * len(grid) + 1, len(grid)
    )
    predictions_df = with_probabilities(train_df, models).select(
        LABEL,
        "fold_no",
        posexplode(out_of_fold_probs).alias("candidate", "probability"),
    )
    group_cols = ["candidate", "fold_no"]
    scores = (
        roc_auc(predictions_df, group_cols, train_rows)
        .select(*group_cols, "roc_auc")
        .collect()
    )
    aucs = {(index, fold): auc for index, fold, auc in scores}
    candidates = [
        Candidate(params, tuple(aucs[index, fold] for fold in range(num_folds)))
        for index, params in enumerate(grid)
    ]
    candidates.sort(key=lambda candidate: -candidate.mean_auc)
    return candidates, fits[candidates[0].settings].model


def _check_folds(train_df: DataFrame, num_folds: int) -> int:
    """Validate that each fold contains both classes, and return the total row count."""
    counts = train_df.groupBy("fold_no", LABEL).count().collect()
    sizes = {(fold, label): size for fold, label, size in counts}
    for fold, label in product(range(num_folds), (0, 1)):
        if (fold, label) not in sizes:
            raise UnfittableDataError(f"Fold {fold} has no customer of class {label}.")
    return sum(sizes.values())
