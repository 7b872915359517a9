"""L2-regularised logistic regression for many settings at once, on any number of features.

The objective is C times the summed log loss plus half the squared weights. MLlib cannot penalise
the intercept, and it scans the data a hundred times or more for each setting. Here all settings
share each pass, and categorical columns stay sparse. Besides the gradient, a pass aggregates a
Hessian block for the highest-curvature features and only the diagonal for the rest, so the result
size is linear in the feature count. L-BFGS approximates the omitted entries. When the block covers
all coefficients, this is Newton's method.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, nvl

from riskloom.errors import SingleClassError, UnfittableDataError
from riskloom.features.columns import (
    category_columns,
    feature_columns,
    feature_names,
    with_indicator_values,
)
from riskloom.models.model import LOGISTIC, RiskModel
from riskloom.operators.matrix import DistributedMatrix
from riskloom.schemas import LABEL
from riskloom.sources.tables import from_records

MAX_ITERATIONS = 1_000
# A fit has converged when the next step would reduce the objective by less than this fraction.
TOLERANCE = 1e-12

# These two limits only affect the number of passes needed to converge.
_MAX_HESSIAN_FEATURES = 64
_LBFGS_HISTORY_SIZE = 20
_NO_FOLD = -1


@dataclass(frozen=True)
class LogisticSettings:
    """Settings for one fit. Rows whose ``fold_no`` equals ``held_out_fold`` are excluded."""

    c_value: float = 1.0
    penalize_intercept: bool = False
    leave_out: tuple[str, ...] = ()
    held_out_fold: int | None = None


class LogisticFit(NamedTuple):
    model: RiskModel
    objective: float


class _LossAggregates(NamedTuple):
    """Counts, loss and derivatives summed over one fit's training rows at given coefficients."""

    rows: float
    positives: float
    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    coupled_hessian: np.ndarray


def fit_logistic(
    labelled_df: DataFrame,
    features: Sequence[str],
    settings: Sequence[LogisticSettings] = (LogisticSettings(),),
    max_iterations: int = MAX_ITERATIONS,
) -> list[LogisticFit]:
    """Fit one model per setting, without feature scaling or class weights."""
    uses_folds = any(setting.held_out_fold is not None for setting in settings)
    fold = col("fold_no") if uses_folds else lit(0)
    numeric_cols = feature_columns(labelled_df)
    names_by_index = dict(enumerate(features))
    dense_indices = [
        index for index, name in names_by_index.items() if name in numeric_cols
    ]
    sparse_indices = {
        name: index
        for index, name in names_by_index.items()
        if name not in numeric_cols
    }
    indexed_df = with_indicator_values(labelled_df, "_active", sparse_indices, "int")
    # Indicators outside the feature list map to a zero-weight padding index after the intercept.
    category_slots = range(len(category_columns(labelled_df)))
    active_indices = [
        nvl(get("_active", slot), lit(len(features) + 1)) for slot in category_slots
    ]
    dense_values = [numeric_cols[names_by_index[index]] for index in dense_indices]
    columns = [col(LABEL), fold, *dense_values, lit(1.0), *active_indices]

    states = [_OptimizerState(setting, features) for setting in settings]
    coupled_indices = np.arange(len(features) + 1)[-_MAX_HESSIAN_FEATURES:]
    with DistributedMatrix(indexed_df, columns) as matrix:
        while pending := [
            s for s in states if not s.is_done and s.iterations < max_iterations
        ]:
            totals = _aggregate_loss(
                matrix,
                np.array([*dense_indices, len(features)]),
                coupled_indices,
                pending,
            )
            for state, aggregates in zip(pending, totals):
                state.advance(aggregates, coupled_indices)
            coupled_indices = np.sort(
                np.argsort(totals[0].diagonal)[-_MAX_HESSIAN_FEATURES:]
            )
    return [state.result(max_iterations) for state in states]


def build_coefficient_table(labelled_df: DataFrame, c_value: float = 1.0) -> DataFrame:
    """Return coefficients with and without an intercept penalty; empty for single-class data."""
    settings = [LogisticSettings(c_value, penalize) for penalize in (False, True)]
    try:
        fits = fit_logistic(labelled_df, feature_names(labelled_df), settings)
    except SingleClassError:
        fits = []
    records = (
        {
            "penalize_intercept": setting.penalize_intercept,
            "term": term,
            "coefficient": coefficient,
            "objective": objective,
        }
        for setting, (model, objective) in zip(settings, fits)
        for term, coefficient in zip(
            (*model.feature_names, "intercept"), (*model.weights, model.intercept)
        )
    )
    schema = (
        "penalize_intercept boolean, term string, coefficient double, objective double"
    )
    return from_records(labelled_df.sparkSession, records, schema)


class _OptimizerState:
    """Optimizer state for one fit. The last coefficient is the intercept."""

    def __init__(self, settings: LogisticSettings, features: Sequence[str]):
        self.settings = settings
        self.features = [name for name in features if name not in settings.leave_out]
        self.used = np.array(
            [name not in settings.leave_out for name in features] + [True]
        )
        self.penalty = np.append(
            np.ones(len(features)), float(settings.penalize_intercept)
        )
        self.best = np.zeros(len(features) + 1)
        self.objective = np.inf
        self.step = np.zeros_like(self.best)
        self.expected_gain = np.inf
        self.iterations = 0
        self.gradient: np.ndarray | None = None
        num_uncoupled = max(len(self.best) - _MAX_HESSIAN_FEATURES, 0)
        self.history = deque(maxlen=min(num_uncoupled, _LBFGS_HISTORY_SIZE))

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.step

    @property
    def is_done(self) -> bool:
        return self.expected_gain < TOLERANCE * self.objective

    def advance(self, aggregates: _LossAggregates, coupled_indices: np.ndarray) -> None:
        """Accept an improving trial and compute the next step; otherwise halve the step size."""
        if aggregates.positives in (0, aggregates.rows):
            raise SingleClassError("A logistic model needs customers of both classes.")
        self.iterations += 1
        trial, c_value = self.trial, self.settings.c_value
        objective = c_value * aggregates.loss + self.penalty @ np.square(trial) / 2
        if not objective < self.objective:
            self.step, self.expected_gain = self.step / 2, self.expected_gain / 2
            return
        gradient = (c_value * aggregates.gradient + self.penalty * trial) * self.used
        if (
            self.gradient is not None
            and (grad_diff := gradient - self.gradient) @ self.step > 0
        ):
            self.history.append((self.step, grad_diff))
        self.best, self.objective, self.gradient = trial, objective, gradient
        self.step = -self._over_hessian(gradient, aggregates, coupled_indices)
        self.expected_gain = -gradient @ self.step / 2

    def _over_hessian(
        self,
        vector: np.ndarray,
        aggregates: _LossAggregates,
        coupled_indices: np.ndarray,
    ) -> np.ndarray:
        """Apply the L-BFGS two-loop recursion, preconditioned with the partial Hessian."""
        alphas = []
        for step, grad_diff in reversed(self.history):
            alphas.append(step @ vector / (step @ grad_diff))
            vector = vector - alphas[-1] * grad_diff
        c_value = self.settings.c_value
        is_used = self.used[coupled_indices]
        solution = vector / (c_value * aggregates.diagonal + self.penalty)
        hessian = c_value * aggregates.coupled_hessian + np.diag(
            self.penalty[coupled_indices]
        )
        reduced_hessian = hessian[np.ix_(is_used, is_used)]
        solution[coupled_indices[is_used]] = np.linalg.solve(
            reduced_hessian, vector[coupled_indices[is_used]]
        )
        for step, grad_diff in self.history:
            solution += (
                alphas.pop() - grad_diff @ solution / (step @ grad_diff)
            ) * step
        return solution

    def result(self, max_iterations: int) -> LogisticFit:
        *weights, intercept = self.best[self.used].tolist()
        params = {
            "c": str(self.settings.c_value),
            "penalty": "l2",
            "penalize_intercept": str(self.settings.penalize_intercept).lower(),
            "max_iter": str(max_iterations),
        }
        model = RiskModel(
            LOGISTIC, tuple(self.features), intercept, tuple(weights), params=params
        )
        return LogisticFit(model, float(self.objective))


def _aggregate_loss(
    matrix: DistributedMatrix,
    dense_indices: np.ndarray,
    coupled_indices: np.ndarray,
    states: Sequence[_OptimizerState],
) -> list[_LossAggregates]:
    """Compute the loss and derivatives at each state's trial coefficients in a single pass.

    Each row holds the label, the fold, the values at ``dense_indices``, and the indices of the
    active indicators.
    """
    trials = np.array([state.trial for state in states])
    folds = [state.settings.held_out_fold for state in states]
    held_out_folds = [_NO_FOLD if fold is None else fold for fold in folds]
    width = trials.shape[1]

    def unpack_block(block: np.ndarray) -> tuple[np.ndarray, ...]:
        values = block[:, 2 : 2 + len(dense_indices)]
        active_indices = block[:, 2 + len(dense_indices) :].T.astype(np.intp)
        coupled_values = np.zeros((len(block), len(coupled_indices)))
        coupled_values[:, np.isin(coupled_indices, dense_indices)] = values[
            :, np.isin(dense_indices, coupled_indices)
        ]
        return (
            block[:, 0],
            values,
            active_indices,
            coupled_values + (active_indices[..., None] == coupled_indices).sum(axis=0),
        )

    def sum_by_feature(
        weights: np.ndarray, values: np.ndarray, active_indices: np.ndarray
    ) -> np.ndarray:
        totals = sum(
            (np.bincount(indices, weights, width + 1) for indices in active_indices),
            np.zeros(width + 1),
        )
        totals[dense_indices] = weights @ values
        return totals[:width]

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        train_by_fold = {
            fold: unpack_block(block[block[:, 1] != fold])
            for fold in set(held_out_folds)
        }
        aggregates = []
        for coefficients, fold in zip(trials, held_out_folds):
            labels, values, active_indices, coupled_values = train_by_fold[fold]
            margins = values @ coefficients[dense_indices] + np.append(coefficients, 0)[
                active_indices
            ].sum(axis=0)
            exp_neg_abs = np.exp(-np.abs(margins))
            probabilities = np.where(margins > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
            loss = np.sum(np.log1p(exp_neg_abs) + ((margins > 0) - labels) * margins)
            gradient = sum_by_feature(probabilities - labels, values, active_indices)
            bernoulli_std = np.sqrt(exp_neg_abs) / (1 + exp_neg_abs)
            diagonal = sum_by_feature(
                np.square(bernoulli_std), np.square(values), active_indices
            )
            weighted_values = coupled_values * bernoulli_std[:, None]
            hessian = weighted_values.T @ weighted_values
            aggregates.append(
                np.r_[
                    len(labels), labels.sum(), loss, gradient, diagonal, hessian.ravel()
                ]
            )
        return np.array(aggregates)

    totals = matrix.sum_blocks(aggregate_block)
    if not np.isfinite(totals).all():
        raise UnfittableDataError(
            "A logistic model needs finite features and labels, without nulls."
        )
    scalar_totals, gradients, diagonals, hessians = np.split(
        totals, [3, 3 + width, 3 + 2 * width], axis=1
    )
    per_fit_totals = zip(
        scalar_totals,
        gradients,
        diagonals,
        hessians.reshape(-1, len(coupled_indices), len(coupled_indices)),
    )
    return [
        _LossAggregates(*scalars, *derivatives)
        for scalars, *derivatives in per_fit_totals
    ]
