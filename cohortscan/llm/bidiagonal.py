"""Compute leading singular vectors by Golub-Kahan-Lanczos bidiagonalisation.

The matrix X is accessed only through matrix products. A right vector v gives the next left vector u
from Xv, and u gives the next right vector from X'u. Each is orthogonalised against all earlier
ones, so U'XV is a small bidiagonal matrix whose SVD converges to the truncated SVD of X.

Vectors are processed in blocks (Golub, Luk and Overton 1981). This takes far fewer passes over X,
and a single vector would find only one direction of a repeated singular value. A block size of one
gives the classical method.

A left vector has one entry per row of X, so it is never materialized. It is represented by the
coefficient vector w with u = Xw, from which each task recomputes its own rows of u. This is
accurate only if X is well conditioned, so X is damped by stacking a small multiple of the identity
under it, as in LSQR. Damping preserves the right singular vectors and shifts every squared singular
value by a known amount.
"""

from collections.abc import Callable

import numpy as np

# For a block W with U = XW, one pass over X returns U'U and X'U.
Products = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# Both are relative to the matrix's Frobenius norm.
_DAMPING = 0.03
_NEGLIGIBLE = 1e-14


def _orthogonalise(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Orthogonalise ``block`` against ``basis``. The second pass removes rounding errors."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    return block


def _next_right_block(
    basis: np.ndarray, residual: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """Return an orthonormal basis of ``residual``, adding random directions if rank deficient."""
    block_size = min(residual.shape[1], len(basis) - basis.shape[1])
    directions, singular_values, _ = np.linalg.svd(residual, full_matrices=False)
    directions = np.where(
        singular_values > threshold, directions, rng.normal(size=residual.shape)
    )
    return np.linalg.qr(_orthogonalise(basis, directions[:, :block_size])).Q


def bidiagonalise(
    products: Products,
    n_cols: int,
    norm: float,
    k: int,
    block_size: int,
    tolerance: float,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the right basis V and bidiagonal B of damped X, given the Frobenius ``norm`` of X.

    Stops when the top ``k`` singular triplets have residuals of at most ``tolerance`` times the
    largest singular value, or when V spans all ``n_cols`` dimensions.
    """
    rng = np.random.default_rng(seed)
    shift = (_DAMPING * norm) ** 2
    # For each left vector u = Xw so far, coeffs stores w and images stores X'u.
    basis = coeffs = images = np.zeros((n_cols, 0))
    bidiagonal = np.zeros((0, 0))
    residual = np.zeros((n_cols, min(block_size, n_cols)))
    previous = slice(0, 0)
    while True:
        block = _next_right_block(basis, residual, _NEGLIGIBLE * norm, rng)
        coupling = images[:, previous].T @ block
        block_coeffs = block - coeffs[:, previous] @ coupling
        # Since U'(Xw) = (X'U)'w, new left vectors can be reorthogonalised before they are computed.
        for _ in range(2):
            block_coeffs -= coeffs @ (images.T @ block_coeffs)
        gram, image = products(block_coeffs)
        diagonal = np.linalg.cholesky(
            gram + shift * block_coeffs.T @ block_coeffs, upper=True
        )
        diagonal_inv = np.linalg.inv(diagonal)
        image = (image + shift * block_coeffs) @ diagonal_inv

        current = slice(previous.stop, previous.stop + block.shape[1])
        bidiagonal = np.pad(bidiagonal, (0, block.shape[1]))
        bidiagonal[previous, current], bidiagonal[current, current] = coupling, diagonal
        basis = np.hstack([basis, block])
        images = np.hstack([images, image])
        coeffs = np.hstack([coeffs, block_coeffs @ diagonal_inv])
        residual = _orthogonalise(basis, image)
        previous = current

        svd = np.linalg.svd(bidiagonal)
        errors = np.linalg.norm(residual @ svd.U[current, :k], axis=0)
        if (
            current.stop == n_cols
            or current.stop >= k
            and errors.max() <= tolerance * svd.S[0]
        ):
            return basis, bidiagonal


def leading_singular_vectors(
    products: Products,
    n_cols: int,
    norm: float,
    k: int,
    block_size: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` singular values in descending order, and their right vectors as columns.

    Numerically zero values are dropped. Each vector's largest-magnitude entry is positive.
    """
    basis, bidiagonal = bidiagonalise(products, n_cols, norm, k, block_size, tolerance)
    svd = np.linalg.svd(bidiagonal)
    squared_values = svd.S[:k] ** 2 - (_DAMPING * norm) ** 2
    squared_values = squared_values[squared_values > _NEGLIGIBLE * norm**2]
    vectors = basis @ svd.Vh[: len(squared_values)].T
    largest_entries = vectors[np.abs(vectors).argmax(0), np.arange(len(squared_values))]
    return np.sqrt(squared_values), vectors * np.sign(largest_entries)
