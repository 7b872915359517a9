"""Independent NumPy checks of logistic models."""

import numpy as np
import pandas as pd
import pytest

from riskloom.models.logistic import LogisticSettings
from riskloom.models.model import RiskModel


def compute_margins(model: RiskModel, pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(model.feature_names)].to_numpy() @ model.weights + model.intercept


def assert_at_minimum(
    model: RiskModel, settings: LogisticSettings, pdf: pd.DataFrame
) -> None:
    """Assert that the gradient is near zero, which implies a minimum as the objective is convex."""
    residuals = (
        np.exp(-np.logaddexp(0, -compute_margins(model, pdf)))
        - pdf.is_high_risk.to_numpy()
    )
    design_matrix = pdf[list(model.feature_names)].assign(one=1).to_numpy()
    penalty = [*model.weights, model.intercept * settings.penalize_intercept]
    assert settings.c_value * residuals @ design_matrix + penalty == pytest.approx(
        0, abs=2e-3
    )


def compute_exact_margins(
    pdf, features, c_value=1.0, penalize_intercept=False, fitted_on=None
):
    """Find the exact minimiser with Newton's method and return the margin for each row."""
    design_matrix = pdf[features].assign(one=1).to_numpy(float)
    sample_weights = c_value * (
        np.ones(len(pdf)) if fitted_on is None else fitted_on.to_numpy(float)
    )
    penalty = np.diag([1.0] * len(features) + [penalize_intercept])
    coefficients = np.zeros(len(penalty))
    for _ in range(25):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
        gradient = (
            sample_weights * (probs - pdf.is_high_risk.to_numpy()) @ design_matrix
        )
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs)) @ design_matrix
        )
        coefficients -= np.linalg.solve(
            hessian + penalty, gradient + penalty @ coefficients
        )
    return design_matrix @ coefficients
