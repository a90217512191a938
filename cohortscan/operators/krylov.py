"""Matrix-free linear algebra for a symmetric markers-by-markers matrix.

Each matrix product is one pass over the samples, and costs about the same for one vector as for
hundreds. Every method therefore multiplies a block of vectors, as wide as the memory budget allows.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

MatrixMultiply = Callable[[np.ndarray], np.ndarray]

_BLOCK_CELLS = 1_000_000
_MIN_WIDTH = 16
# Convergence is checked from this iteration onwards. Fewer passes give a poor preconditioner.
_LEAST_DEPTH = 8


def block_width(size: int) -> int:
    """Return the number of vectors of length ``size`` to multiply per pass."""
    return min(size, max(_MIN_WIDTH, _BLOCK_CELLS // max(size, 1)))


def _random_block(size: int, width: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((size, width))


def _orthonormalize_against(basis: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return orthonormal vectors that extend the orthonormal ``basis`` to span ``directions``."""
    return np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]


def leading_eigenpairs(
    multiply: MatrixMultiply, size: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their eigenvectors.

    Each pass expands the search subspace with the residuals of the leading Ritz vectors.
    """
    width = min(size, count + block_width(size))
    values = np.zeros(0)
    basis = np.zeros((size, 0))
    products = np.zeros((size, 0))
    residuals = _random_block(size, width)
    while np.linalg.norm(residuals[:, -count:]) > 1e-9 * values.max(initial=1):
        new_block = _orthonormalize_against(basis, residuals)
        basis = np.hstack([basis, new_block])
        products = np.hstack([products, multiply(new_block)])
        values, rotation = np.linalg.eigh(basis.T @ products)
        values = values[-4 * width :]
        rotation = rotation[:, -4 * width :]
        basis = basis @ rotation
        products = products @ rotation
        residuals = (products - basis * values)[:, -width:]
    return values[::-1][:count], basis[:, ::-1][:, :count]


@dataclass(frozen=True)
class Spectrum:
    """Block Krylov approximation of the spectrum of a positive semi-definite matrix.

    Attributes:
        values, vectors: The matrix's eigenpairs within the Krylov subspace (Ritz pairs).
        counts: The number of true eigenvalues each of ``values`` represents, by Lanczos quadrature.
    """

    multiply: MatrixMultiply
    values: np.ndarray
    vectors: np.ndarray
    counts: np.ndarray

    @property
    def is_complete(self) -> bool:
        """Whether the subspace is the full space, so ``multiply`` needs no pass over samples."""
        return len(self.values) == len(self.vectors)

    @classmethod
    def of(
        cls, multiply: MatrixMultiply, start: np.ndarray, tolerance: float = 0.02
    ) -> "Spectrum":
        """Build the Krylov subspace from random probes and the columns of ``start``.

        The counts are used to estimate log determinants. Unless they are exact, the subspace grows
        until another pass changes that estimate by at most a tenth of ``tolerance`` in relative
        terms, and the probe count doubles until its relative standard error is within ``tolerance``.
        """
        width = block_width(len(start))
        while True:
            spectrum, error = cls._from_probes(multiply, start, width, tolerance / 10)
            if error <= tolerance:
                return spectrum
            width = min(2 * width, len(start))

    @classmethod
    def _from_probes(
        cls, multiply: MatrixMultiply, start: np.ndarray, width: int, tolerance: float
    ) -> tuple["Spectrum", float]:
        size, last_mean = len(start), np.inf
        basis = products = np.zeros((size, 0))
        directions = np.hstack([_random_block(size, width), start])
        for depth in itertools.count():
            # Once the subspace is invariant, it contains every relevant eigenvector.
            residuals = directions - basis @ (basis.T @ directions)
            is_invariant = np.linalg.norm(residuals) <= 1e-6 * np.linalg.norm(products)
            if is_invariant or depth >= _LEAST_DEPTH - 1:
                values, rotation = np.linalg.eigh(basis.T @ products)
                values = np.maximum(values, 0)
                probe_weights = np.square(rotation[:width])
                if basis.shape[1] == size:
                    multiply = partial(np.matmul, products @ basis.T)
                if is_invariant:
                    return (
                        cls(multiply, values, basis @ rotation, np.ones(len(values))),
                        0,
                    )
                estimates = probe_weights @ np.log1p(
                    values / (probe_weights @ values).mean()
                )
                if abs(estimates.mean() - last_mean) <= tolerance * (
                    last_mean := estimates.mean()
                ):
                    error = estimates.std(ddof=1) / np.sqrt(width) / last_mean
                    return (
                        cls(
                            multiply,
                            values,
                            basis @ rotation,
                            size * probe_weights.mean(0),
                        ),
                        error,
                    )
            new_block = _orthonormalize_against(basis, directions)
            directions = multiply(new_block)
            basis = np.hstack([basis, new_block])
            products = np.hstack([products, directions])

    def _roughly_solve(self, rhs: np.ndarray, penalty: float) -> np.ndarray:
        projections = self.vectors.T @ rhs
        base_scale = 1 / (np.median(self.values) + penalty)
        correction = 1 / (self.values + penalty) - base_scale
        return base_scale * rhs + self.vectors @ (correction[:, None] * projections)

    def solve(
        self,
        rhs: np.ndarray,
        penalty: float,
        mask: np.ndarray | bool = True,
        tolerance=1e-9,
    ) -> np.ndarray:
        """Solve ``(matrix + penalty * I) x = rhs`` for each column, by conjugate gradients.

        The spectrum is the preconditioner. Where a column of ``mask`` is false, that marker is
        excluded from that column's system.
        """
        residuals = rhs * mask
        solution, direction = np.zeros((2, *rhs.shape))
        threshold = tolerance * np.linalg.norm(residuals, axis=0)
        prev_rho = np.ones(rhs.shape[1])
        while (active := np.linalg.norm(residuals, axis=0) > threshold).any():
            preconditioned = (self._roughly_solve(residuals, penalty) * mask)[:, active]
            rho = (preconditioned * residuals[:, active]).sum(0)
            direction[:, active] = active_direction = (
                preconditioned + rho / prev_rho[active] * direction[:, active]
            )
            product = self.multiply(active_direction) + penalty * active_direction
            step = rho / (active_direction * product).sum(0)
            solution[:, active] += step * active_direction
            residuals[:, active] -= step * product
            residuals *= mask
            prev_rho[active] = rho
        return solution
