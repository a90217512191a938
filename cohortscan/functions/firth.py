"""Firth-penalised estimates of the frequency-only model, as vectorized Arrow UDFs.

The unpenalised model has a closed form (see ``logistic``); the penalised model is fitted
iteratively, one batch of variants at a time. The objective is ``L + ln|Q| / 2`` with
``Q = M0*M2 - cross*M1^2``, where ``Mc`` sums ``weight * p*(1-p) * g^c`` over the genotypes ``g``.

Arrays have one column per variant. The rows of ``variants`` are the case count, total sample count,
case allele frequency and pooled allele frequency; the rows of ``point`` are alpha and beta.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscan.functions.logistic import N_TOTAL

# The standard penalty (Firth 1993) uses the determinant of the information matrix: genotypes 0 to
# 2, weighted by frequency, and a cross factor of 1. Legacy result files were produced with the
# following unweighted genotypes, cross factor and iteration limit instead.
LEGACY_GENOTYPES = (0, 1, 2, 3)
LEGACY_CROSS_FACTOR = 4
LEGACY_STEPS = 21

MAX_STEPS = 200
_MAX_STEP_SIZE = 3.0
_NULL_MODEL_ALPHA = "ln(try_divide(n_cases, n_controls))"


def _moments(terms: np.ndarray, max_order: int) -> np.ndarray:
    """Return moments up to ``max_order``: row ``c`` sums ``terms[g] * g^c`` over the genotypes."""
    return (
        np.vander(np.arange(len(terms), dtype=float), max_order + 1, increasing=True).T
        @ terms
    )


def _evaluate_penalised_likelihood(
    point: np.ndarray, variants: np.ndarray, legacy: bool
) -> tuple[np.ndarray, ...]:
    """Return the objective, sign of Q, gradient, information and penalty Hessian per variant.

    The two symmetric matrices are stored as (alpha, alpha), (alpha, beta), (beta, beta) entries.
    """
    n_cases, n_total, freq_cases, freq = variants
    counts = n_total * np.array([(1 - freq) ** 2, 2 * freq * (1 - freq), freq**2])
    observed = np.array([n_cases, 2 * n_cases * freq_cases])
    log_odds = point[0] + np.outer(LEGACY_GENOTYPES if legacy else (0, 1, 2), point[1])
    min_odds = np.exp(-np.abs(log_odds))
    prob = np.where(log_odds > 0, 1, min_odds) / (1 + min_odds)
    variance = min_odds / (1 + min_odds) ** 2

    weights, cross = (
        (variance, LEGACY_CROSS_FACTOR) if legacy else (counts * variance, 1)
    )
    # The moments M, and their first and second derivatives with respect to alpha.
    m = _moments(weights, 2)
    d = _moments(weights * (1 - 2 * prob), 3)
    dd = _moments(weights * (1 - 6 * variance), 4)

    def bilinear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return x[0] * y[2] + x[2] * y[0] - 2 * cross * x[1] * y[1]

    # Differentiating with respect to beta raises a moment's order by one, hence the shifted slices.
    twice_q = bilinear(m, m)
    penalty_grad = np.array([bilinear(m, d), bilinear(m, d[1:])]) / twice_q
    penalty_hess = np.array(
        [
            (bilinear(m, dd[i + j :]) + bilinear(d[i:], d[j:])) / twice_q
            - 2 * penalty_grad[i] * penalty_grad[j]
            for i, j in ((0, 0), (0, 1), (1, 1))
        ]
    )
    softplus = np.maximum(log_odds[:3], 0) + np.log1p(min_odds[:3])
    objective = (
        (observed * point).sum(0)
        - (counts * softplus).sum(0)
        + np.log(np.abs(twice_q)) / 2
    )
    gradient = observed - _moments(counts * prob[:3], 1) + penalty_grad
    return (
        objective,
        np.sign(twice_q),
        gradient,
        _moments(counts * variance[:3], 2),
        penalty_hess,
    )


def _determinant(matrix: np.ndarray) -> np.ndarray:
    return matrix[0] * matrix[2] - matrix[1] ** 2


def _adjugate_times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return matrix[[2, 0]] * vector - matrix[1] * vector[::-1]


def _compute_ascent_step(
    gradient: np.ndarray, information: np.ndarray, penalty_hess: np.ndarray
) -> np.ndarray:
    """Return a clipped step: Newton where the objective is concave, Fisher scoring elsewhere."""
    curvature = information - penalty_hess
    concave = (curvature[0] > 0) & (_determinant(curvature) > 0)
    curvature = np.where(concave, curvature, information)
    step = _adjugate_times(curvature, gradient) / _determinant(curvature)
    return step / np.maximum(1, np.abs(step).max(0) / _MAX_STEP_SIZE)


def _append_standard_error(
    point: np.ndarray, eval_point: np.ndarray, variants: np.ndarray
) -> np.ndarray:
    """Append a row with beta's standard error, using unpenalised information at ``eval_point``."""
    information = _evaluate_penalised_likelihood(eval_point, variants, legacy=False)[3]
    return np.vstack([point, np.sqrt(information[0] / _determinant(information))])


def _maximize_with_step_halving(
    variants, point, legacy: bool, tolerance: float, max_steps: int
) -> np.ndarray:
    """Maximize the objective from ``point``, halving any step that lowers it or flips Q's sign."""
    roundoff = 1e-14 * variants[1]
    threshold = np.maximum(tolerance, roundoff)
    objective, q_sign, *derivatives = _evaluate_penalised_likelihood(
        point, variants, legacy
    )
    step = _compute_ascent_step(*derivatives)
    for _ in range(max_steps):
        active = np.flatnonzero(np.abs(step).max(0) > threshold)
        if not active.size:
            break
        trial = point[:, active] + step[:, active]
        new_objective, new_q_sign, *derivatives = _evaluate_penalised_likelihood(
            trial, variants[:, active], legacy
        )
        slack = roundoff[active] * (1 + np.abs(trial).sum(0))
        accepted = (new_objective >= objective[active] - slack) & (
            new_q_sign == q_sign[active]
        )
        point[:, active[accepted]] = trial[:, accepted]
        objective[active[accepted]] = new_objective[accepted]
        step[:, active] = np.where(
            accepted, _compute_ascent_step(*derivatives), step[:, active] / 2
        )
    optimum = np.where(np.abs(step).max(0) <= threshold, point + step, np.nan)
    return _append_standard_error(optimum, optimum, variants)


def _run_legacy_iterations(
    variants, point, tolerance: float, max_steps: int
) -> np.ndarray:
    """Take undamped legacy steps from ``point``, with the penalty Hessian's diagonal swapped.

    A variant whose estimate becomes non-finite is restarted, closer to zero each time.
    """
    n_cases, n_total = variants[:2]
    restart_point = np.log([n_cases / (n_total - n_cases), 1 + n_total / n_cases])
    n_restarts = np.zeros_like(n_cases)
    previous = np.full_like(point, np.inf)
    for _ in range(max_steps):
        active = np.flatnonzero(np.abs(point - previous).max(0) > tolerance)
        if not active.size:
            break
        previous[:, active] = point[:, active]
        _, _, gradient, information, penalty_hess = _evaluate_penalised_likelihood(
            point[:, active], variants[:, active], True
        )
        direction = _adjugate_times(information - penalty_hess[::-1], gradient)
        point[:, active] += direction / _determinant(information - penalty_hess)
        diverged = active[~np.isfinite(point[:, active]).all(0)]
        n_restarts[diverged] += 1
        point[:, diverged] = restart_point[:, diverged] / [
            2 * n_restarts[diverged],
            2 ** n_restarts[diverged],
        ]
    return _append_standard_error(point, previous, variants)


def _build_solver_column(solver, start: tuple[str, str], condition: str) -> Column:
    """Wrap ``solver`` as a struct column of alpha, beta and se, all null if any is non-finite."""

    @F.arrow_udf("alpha double, beta double, se double")
    def firth_fit(*columns: pa.Array) -> pa.Array:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns], float
        )
        valid = np.isfinite(values).all(0)
        fit = np.full((3, len(valid)), np.nan)
        with np.errstate(all="ignore"):
            fit[:, valid] = solver(values[:4, valid], values[4:, valid])
        failed = ~np.isfinite(fit).all(0)
        fields = [pa.array(row, mask=failed) for row in fit]
        return pa.StructArray.from_arrays(fields, ["alpha", "beta", "se"])

    inputs = (
        "n_cases",
        f"IF({condition}, {N_TOTAL}, NULL)",
        "freq_cases",
        "pooled_freq",
        *start,
    )
    return firth_fit(*map(F.expr, inputs))


def fit_standard_firth(
    condition: str, tolerance: float, max_steps: int = MAX_STEPS
) -> Column:
    """Return the Firth estimate for rows that satisfy the SQL ``condition``.

    The solver is initialized from the allelic odds ratio, with 0.5 added to each allele count.
    """

    def log_ratio_sql(case_freq: str, control_freq: str) -> str:
        return " - ".join(
            f"ln(try_divide(2D * {count_col} * ({freq}) + 0.5D, 2D * {count_col} + 1))"
            for count_col, freq in (
                ("n_cases", case_freq),
                ("n_controls", control_freq),
            )
        )

    ref = log_ratio_sql("1 - freq_cases", "1 - freq_controls")
    alt = log_ratio_sql("freq_cases", "freq_controls")
    solver = partial(
        _maximize_with_step_halving,
        legacy=False,
        tolerance=tolerance,
        max_steps=max_steps,
    )
    return _build_solver_column(
        solver, (f"{_NULL_MODEL_ALPHA} + 2 * ({ref})", f"{alt} - ({ref})"), condition
    )


def legacy_maximum(
    condition: str, tolerance: float, max_steps: int = MAX_STEPS
) -> Column:
    """Maximize the legacy objective, starting from the unpenalised fit in ``alpha`` and ``beta``.

    The legacy Q can change sign, so the search preserves the sign it has at the unpenalised fit.
    """
    solver = partial(
        _maximize_with_step_halving,
        legacy=True,
        tolerance=tolerance,
        max_steps=max_steps,
    )
    return _build_solver_column(solver, ("alpha", "beta"), condition)


def fit_legacy_truncated(
    condition: str, tolerance: float, max_steps: int = LEGACY_STEPS
) -> Column:
    """Return the legacy estimate after at most ``max_steps`` iterations, converged or not."""
    linear_beta = (
        "try_divide(freq_cases - freq_controls, pooled_freq * (1 - pooled_freq))"
    )
    start = (
        _NULL_MODEL_ALPHA,
        f"least({linear_beta}, ln(2 + try_divide(n_controls, n_cases)))",
    )
    solver = partial(_run_legacy_iterations, tolerance=tolerance, max_steps=max_steps)
    return _build_solver_column(solver, start, condition)
