"""Upper-tail probability of a weighted sum of independent 1-df chi-square variables.

The tail probability is a contour integral of the moment generating function. When the contour
passes through the saddlepoint and curves towards the positive real axis, the integrand decays
quickly with little oscillation (Rice 1980). The trapezoid rule is then accurate even for tiny p.
"""

import numpy as np

_STEP = 0.1
_NODES = np.arange(0, 40, _STEP)
# Hyperbolic contour, steep enough to avoid the singularities on the real axis.
_CONTOUR = (np.cosh(_NODES) - 1) / 2 + 1j * np.sinh(_NODES)
_CONTOUR_DERIVATIVE = np.sinh(_NODES) / 2 + 1j * np.cosh(_NODES)
_WEIGHTS_PER_BATCH = 2048


def _find_saddlepoint(
    weights: np.ndarray, counts: np.ndarray, upper_tail: bool
) -> float:
    """Minimize the integrand for a statistic of 1, on the chosen side of its pole at 0."""
    low, high = (0, 0.5 / weights.max()) if upper_tail else (-counts.sum() / 2 - 1, 0)
    for _ in range(45):
        mid = (low + high) / 2
        is_increasing = counts @ (weights / (1 - 2 * mid * weights)) > 1 + 1 / mid
        low, high = (low, mid) if is_increasing else (mid, high)
    return mid


def mixture_log10p(statistic: float, weights: np.ndarray) -> float:
    """Return -log10 P(weighted sum > ``statistic``), ignoring non-positive weights."""
    weights = weights[weights > 0]
    if not len(weights) or statistic <= 1e-24 * weights.max():
        return 0.0
    weights, counts = np.unique(weights / statistic, return_counts=True)
    # For a statistic below the mean, the lower tail is the small one, so integrate that instead.
    upper_tail = counts @ weights <= 1
    saddle = _find_saddlepoint(weights, counts, upper_tail)
    scale = (
        2 * counts @ (weights / (1 - 2 * saddle * weights)) ** 2 + saddle**-2
    ) ** -0.5
    t = saddle + scale * _CONTOUR
    exponent = -t
    for start in range(0, len(weights), _WEIGHTS_PER_BATCH):
        batch = slice(start, start + _WEIGHTS_PER_BATCH)
        exponent -= np.log(1 - 2 * t[:, None] * weights[batch]) @ counts[batch] / 2
    terms = (np.exp(exponent - exponent[0]) * scale * _CONTOUR_DERIVATIVE / t).imag
    log_tail = exponent[0].real + np.log(
        abs(terms.sum() - terms[0] / 2) * _STEP / np.pi
    )
    return float(
        -(log_tail if upper_tail else np.log1p(-np.exp(log_tail))) / np.log(10)
    )
