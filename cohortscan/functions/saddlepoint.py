"""Saddlepoint approximation of tail probabilities for a score that sums residuals over carriers.

With few carriers or few cases, the normal approximation is poor. Treating residuals as independent
draws from their empirical distribution (Bi et al. 2020) gives cumulants from genotype counts alone.
"""

import math

import numpy as np

# Below this |z|, the normal approximation is as accurate and the saddlepoint method is unstable.
NORMAL_APPROX_THRESHOLD = 2.0
_BISECTIONS = 24
_ROWS_PER_BATCH = 512


def _log_normal_tail(z: float) -> float:
    if z < 30:
        return math.log(math.erfc(z / math.sqrt(2)) / 2)
    return -z * z / 2 - math.log(z * math.sqrt(2 * math.pi))


def _log_upper_tail(z, counts, values, probs) -> np.ndarray:
    centred_dosages = np.arange(3) - (counts @ np.arange(3) / counts.sum(1))[:, None]
    terms = centred_dosages[:, :, None] * values
    terms /= np.sqrt((counts * (terms**2 @ probs)).sum(1))[:, None, None]

    def evaluate_cgf(t: np.ndarray) -> list[np.ndarray]:
        max_exponent = t[:, None] * terms.max(2)
        tilted = probs * np.exp(t[:, None, None] * terms - max_exponent[:, :, None])
        mass = tilted.sum(2)
        mean = (tilted * terms).sum(2) / mass
        variance = (tilted * terms**2).sum(2) / mass - mean**2
        return [
            (counts * part).sum(1)
            for part in (max_exponent + np.log(mass), mean, variance)
        ]

    low, high = np.full((2, len(z)), [[-8.0], [8.0]])
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        below_target = evaluate_cgf(np.exp(mid))[1] < z
        low = np.where(below_target, mid, low)
        high = np.where(below_target, high, mid)
    t = np.exp(high)
    cgf, _, curvature = evaluate_cgf(t)
    w = np.sqrt(2 * (t * z - cgf))
    adjusted_z = w + np.log(t * np.sqrt(np.maximum(curvature, 1e-300)) / w) / w
    # At the boundary of the support, the approximation fails and the Chernoff bound becomes exact.
    return np.minimum(list(map(_log_normal_tail, adjusted_z)), -w * w / 2)


def two_sided_log10p(
    z: np.ndarray, counts: np.ndarray, values: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return the two-sided -log10 p-value for each standardized score in ``z``.

    ``counts`` holds sample counts by variant and dosage. Residuals take the given ``values`` with
    probabilities ``probs``.
    """
    values, log10p = values - values @ probs, np.zeros(len(z))
    for start in range(0, len(z), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        tails = (
            _log_upper_tail(abs(z[batch]), counts[batch], v, probs)
            for v in (values, -values)
        )
        log10p[batch] = np.maximum(-np.logaddexp(*tails) / math.log(10), 0)
    return log10p
