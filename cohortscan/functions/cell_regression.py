"""Logistic regression on sample and case counts grouped by predictor values."""

import numpy as np

_MAX_STEPS = 60
_TOLERANCE = 1e-9
_MAX_CONDITION_NUMBER = 1e12


def fit_grouped_logistic(
    design: np.ndarray, totals: np.ndarray, cases: np.ndarray
) -> np.ndarray:
    """Fit a model per row of counts; return the last coefficients and standard errors as two rows.

    Both are NaN unless the maximum likelihood estimate is finite and unique. The information
    matrix is singular from the start with collinear columns, and becomes singular under separation.
    """
    coefficients = np.zeros((len(totals), design.shape[1]))
    fits = np.full((2, len(totals)), np.nan)
    active = np.arange(len(totals))
    for _ in range(_MAX_STEPS):
        prob = (1 + np.tanh(coefficients[active] @ design.T / 2)) / 2
        information = design.T * (totals[active] * prob * (1 - prob))[:, None] @ design
        eigenvalues = np.linalg.eigvalsh(information)
        invertible = eigenvalues[:, 0] * _MAX_CONDITION_NUMBER > np.maximum(
            eigenvalues[:, -1], 1
        )
        active = active[invertible]
        covariance = np.linalg.inv(information[invertible])
        score = (cases[active] - totals[active] * prob[invertible]) @ design
        step = np.einsum("nij,nj->ni", covariance, score)
        step_size = np.abs(step).max(1)
        coefficients[active] += step / np.maximum(1, step_size / 2)[:, None]
        converged = step_size < _TOLERANCE
        fits[:, active[converged]] = coefficients[active[converged], -1], np.sqrt(
            covariance[converged, -1, -1]
        )
        active = active[~converged]
        if not active.size:
            break
    return fits
