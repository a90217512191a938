"""Test Krylov methods against dense linear algebra on a matrix much larger than the block size."""

import numpy as np
import pytest

from cohortscan.operators import krylov


@pytest.fixture
def matrix(monkeypatch) -> np.ndarray:
    monkeypatch.setattr(krylov, "_BLOCK_CELLS", 1)
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(2000, 900)) + rng.normal(size=(2000, 1))
    return factors.T @ factors


def test_leading_eigenpairs_match_dense_reference(matrix):
    eigenvalues, eigenvectors = krylov.leading_eigenpairs(matrix.__matmul__, 900, 3)
    np.testing.assert_allclose(eigenvalues, np.linalg.eigvalsh(matrix)[:-4:-1])
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-3
    )


def test_masked_solve_and_log_determinant_match_dense_reference(matrix):
    rhs = np.random.default_rng(2).normal(size=(900, 1))
    spectrum = krylov.Spectrum.of(matrix.__matmul__, rhs)
    marker_masks = np.arange(900)[:, None] % 3 != np.arange(4)
    solutions = spectrum.solve(np.repeat(rhs, 4, 1), 500, marker_masks)
    for column, mask in zip(solutions.T, marker_masks.T):
        system = matrix[np.ix_(mask, mask)] + 500 * np.eye(mask.sum())
        np.testing.assert_allclose(
            column[mask], np.linalg.solve(system, rhs[mask, 0]), atol=1e-10
        )
        assert not column[~mask].any()
    assert len(spectrum.values) < 200
    expected = np.linalg.slogdet(np.eye(900) + matrix / 500).logabsdet
    assert np.log1p(spectrum.values / 500) @ spectrum.counts == pytest.approx(
        expected, rel=0.02
    )


def test_tighter_tolerance_improves_log_determinant_accuracy(matrix):
    expected = np.linalg.slogdet(np.eye(900) + matrix / 500).logabsdet
    for tolerance in (2e-3, 1e-9):
        spectrum = krylov.Spectrum.of(matrix.__matmul__, np.ones((900, 1)), tolerance)
        actual = np.log1p(spectrum.values / 500) @ spectrum.counts
        assert actual == pytest.approx(expected, rel=3 * tolerance)
