"""Logistic mixed model for a batch of complete families, given its fixed effects and variance.

With design X, sparse kinship K and ``r = y - mu``, ``logit(mu) = X a + tau * K r``. Results are
derived from products with ``S``, the inverse of ``diag(1 / (mu * (1 - mu))) + tau * K``. These use
conjugate gradients, so memory is linear in kinship edges rather than quadratic in family size.

Families are independent, so one column of a product can hold a different vector for each family.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np

_CELLS_AT_ONCE = 1 << 21
_TOLERANCE = 1e-11
_MOST_STEPS = 2000


def _index_within_group(labels: np.ndarray) -> np.ndarray:
    return np.arange(len(labels)) - labels.searchsorted(labels)


class Families:
    """Mixed model solver for members sorted by ``family``.

    ``edges`` has two rows of member indices, with one column and one ``kinship`` value per edge.
    Each member has a row in ``design`` and represents ``sample_counts`` identical samples, which
    allows unrelated samples to be aggregated.
    """

    def __init__(
        self,
        family: np.ndarray,
        is_case: np.ndarray,
        design: np.ndarray,
        sample_counts: np.ndarray,
        edges: np.ndarray,
        kinship: np.ndarray,
    ):
        self.family = family
        self.outcome = is_case.astype(float)[:, None]
        self._design, self._copies = design, sample_counts
        indices = np.arange(len(family))
        rows, columns = np.hstack([edges, edges[::-1], [indices, indices]])
        order = np.argsort(rows, kind="stable")
        self._starts = rows[order].searchsorted(indices)
        self._columns = columns[order]
        self._entries = np.concatenate([kinship, kinship, np.ones(len(indices))])[
            order, None
        ]

    def _column_chunks(self, n_columns: int, depth: int = 1) -> Iterator[slice]:
        width = max(1, _CELLS_AT_ONCE // (depth * len(self._columns)))
        return (
            slice(start, min(start + width, n_columns))
            for start in range(0, n_columns, width)
        )

    def _kinship_times(self, vectors: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self._entries * vectors[self._columns], self._starts)

    def _solve(
        self, mu: np.ndarray, tau: np.ndarray | float, rhs: np.ndarray
    ) -> np.ndarray:
        """Compute ``S @ rhs`` using the conjugate gradient method."""
        sqrt_weights = np.sqrt(mu * (1 - mu))
        direction = residual = sqrt_weights * rhs
        solution = np.zeros(residual.shape)
        sq_norm = np.square(residual).sum(0)
        threshold = _TOLERANCE**2 * sq_norm
        for _ in range(_MOST_STEPS):
            if not (active := sq_norm > threshold).any():
                return sqrt_weights * solution
            matvec = direction + tau * sqrt_weights * self._kinship_times(
                sqrt_weights * direction
            )
            step = active * sq_norm / np.where(active, (direction * matvec).sum(0), 1)
            solution = solution + step * direction
            residual = residual - step * matvec
            sq_norm, prev_sq_norm = np.square(residual).sum(0), sq_norm
            direction = (
                residual + sq_norm / np.where(active, prev_sq_norm, 1) * direction
            )
        raise ArithmeticError("the kinship matrix is too far from positive definite")

    def probabilities(
        self, fixed_effects: np.ndarray, tau: np.ndarray | float
    ) -> np.ndarray:
        """Fit each member's ``mu`` by Newton's method, one column per row of ``fixed_effects``."""
        fixed_predictor = self._design @ np.atleast_2d(fixed_effects).T
        random_effects = np.zeros(fixed_predictor.shape)
        for _ in range(_MOST_STEPS):
            mu = 1 / (1 + np.exp(-fixed_predictor - random_effects))
            residual = tau * self._kinship_times(self.outcome - mu) - random_effects
            if np.abs(residual).max() < _TOLERANCE:
                return mu
            step = self._solve(mu, tau, residual) / (mu * (1 - mu))
            random_effects += step / np.maximum(np.abs(step).max(0), 1)
        raise ArithmeticError("the families' effects don't converge")

    def moments(self, fixed_effects: np.ndarray, taus: np.ndarray) -> np.ndarray:
        """Return ``A'KA`` stacked above ``X'A`` for each parameter pair, where ``A = [r, SX]``."""
        results = []
        weighted_xt = self._design.T * self._copies
        for chunk in self._column_chunks(len(taus), len(weighted_xt)):
            mu = self.probabilities(fixed_effects[chunk], taus[chunk])
            sx = (
                self._solve(mu, taus[chunk], column[:, None])
                for column in self._design.T
            )
            a_matrix = np.array([self.outcome - mu, *sx])
            ka = np.array([*map(self._kinship_times, a_matrix)]).transpose(2, 0, 1)
            results.append(
                np.hstack([ka * self._copies @ a_matrix.T, weighted_xt @ a_matrix.T])
            )
        return np.concatenate(results)

    def traces(
        self,
        fixed_effects: np.ndarray,
        taus: np.ndarray,
        shard: int = 0,
        n_shards: int = 1,
    ) -> np.ndarray:
        """Return the trace of ``SK`` for each parameter pair, or one shard's partial sum of it."""
        member_idx = _index_within_group(self.family)
        shard_idx = np.arange(shard, member_idx.max() + 1, n_shards)
        results = np.zeros(len(taus))
        for i, tau in enumerate(taus):
            mu = self.probabilities(fixed_effects[i], tau)
            for chunk in self._column_chunks(len(shard_idx)):
                unit_vectors = member_idx[:, None] == shard_idx[chunk]
                diagonal = unit_vectors * self._solve(
                    mu, tau, self._kinship_times(unit_vectors)
                )
                results[i] += self._copies @ diagonal.sum(1)
        return results

    def residual_histogram(
        self, fixed_effects: np.ndarray, tau: float, n_bins: int
    ) -> np.ndarray:
        """Return sample counts and sums of residuals ``r`` in equal-width bins from -1 to 1."""
        residuals = (self.outcome - self.probabilities(fixed_effects, tau))[:, 0]
        weights = (self._copies, self._copies * residuals)
        return np.array(
            [np.histogram(residuals, n_bins, (-1, 1), weights=w)[0] for w in weights]
        )

    def variant_sums(
        self,
        fixed_effects: np.ndarray,
        tau: float,
        member: np.ndarray,
        variant: np.ndarray,
        g: np.ndarray,
    ) -> np.ndarray:
        """Return ``g'r``, ``g'Sg`` and ``g'SX`` per zero-indexed variant, given carrier dosages."""
        mu = self.probabilities(fixed_effects, tau)
        n_variants = variant.max() + 1
        family = self.family.searchsorted(self.family)[member]
        pair_keys, inverse = np.unique(
            family * n_variants + variant, return_inverse=True
        )
        column = _index_within_group(pair_keys // n_variants)[inverse]
        sg = np.zeros(len(g))
        for chunk in self._column_chunks(column.max() + 1):
            rows = np.flatnonzero((chunk.start <= column) & (column < chunk.stop))
            indices = member[rows], column[rows] - chunk.start
            dosages = np.zeros((len(mu), chunk.stop - chunk.start))
            dosages[indices] = g[rows]
            sg[rows] = self._solve(mu, tau, dosages)[indices]
        sx = (column[member] for column in self._solve(mu, tau, self._design).T)
        factors = chain([(self.outcome - mu)[member, 0], sg], sx)
        return np.array([np.bincount(variant, g * factor) for factor in factors])
