"""Single-machine reference implementations for testing the distributed methods."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def greedy_prune(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Greedily prune ``nodes`` in order, mapping each removed node to its first kept neighbour."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    independent_set, removed = [], {}
    for node in nodes:
        kept_neighbours = [
            other for other in independent_set if other in neighbours[node]
        ]
        if kept_neighbours:
            removed[node] = kept_neighbours[0]
        else:
            independent_set.append(node)
    return removed


def logistic_regression(design: np.ndarray, outcome: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression and return the last coefficient and its standard error.

    The design matrix has one row per sample.
    """
    coefficients = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        covariance = np.linalg.inv(design.T @ (design * (probs * (1 - probs))[:, None]))
        coefficients += covariance @ design.T @ (outcome - probs)
    return coefficients[-1], np.sqrt(covariance[-1, -1])


def mixed_model_chi2(dosages: np.ndarray, outcome: np.ndarray, chromosomes: np.ndarray):
    """Run exact leave-one-chromosome-out mixed-model score tests using dense kinship matrices."""
    (n, m), means = dosages.shape, dosages.mean(0)
    y = outcome - outcome.mean()
    z = (dosages - means) / np.sqrt(means * (1 - means / 2) * m)
    eigenvalues, eigenvectors = np.linalg.eigh(z @ z.T)

    def deviance(variance_ratio: float) -> float:
        weighted_rss = (
            (y @ eigenvectors) ** 2 / (1 + variance_ratio * eigenvalues)
        ).sum()
        return np.log1p(variance_ratio * eigenvalues).sum() + (n - 1) * np.log(
            weighted_rss
        )

    best_ratio = min(np.geomspace(0.01, 20, 2000), key=deviance)
    chi2 = np.zeros(m)
    for chrom_mask in (chromosomes == chrom for chrom in set(chromosomes)):
        precision = np.linalg.inv(
            np.eye(n) + best_ratio * z[:, ~chrom_mask] @ z[:, ~chrom_mask].T
        )
        variances = (z[:, chrom_mask] * (precision @ z[:, chrom_mask])).sum(0) * (
            y @ precision @ y
        )
        chi2[chrom_mask] = (n - 1) * (y @ precision @ z[:, chrom_mask]) ** 2 / variances
    return chi2


def legacy_firth_beta(
    row: tuple, coefficients: tuple[float, float], steps: int
) -> float:
    """Return beta after ``steps`` legacy Firth updates, differentiating the penalty numerically."""
    freq_cases, n_cases, freq_controls, n_controls = row
    n, g = n_cases + n_controls, np.arange(4)
    f = (n_cases * freq_cases + n_controls * freq_controls) / n
    genotype_counts = n * np.array([(1 - f) ** 2, 2 * f * (1 - f), f**2, 0])
    design = np.array([g**0, g])

    def predict_probs(theta: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-theta @ design))

    def penalty(theta: np.ndarray) -> float:
        m0, m1, m2 = (
            predict_probs(theta) * (1 - predict_probs(theta)) @ g**power
            for power in range(3)
        )
        return np.log(abs(m0 * m2 - 4 * m1**2)) / 2

    def differentiate(func, theta: np.ndarray) -> np.ndarray:
        return (
            np.array([func(theta + h) - func(theta - h) for h in 1e-4 * np.eye(2)])
            / 2e-4
        )

    coefficients = np.array(coefficients)
    for _ in range(steps):
        p = predict_probs(coefficients)
        penalty_hessian = differentiate(
            lambda theta: differentiate(penalty, theta), coefficients
        )
        score = (
            [n_cases, 2 * n_cases * freq_cases]
            - design @ (genotype_counts * p)
            + differentiate(penalty, coefficients)
        )
        information = design * (genotype_counts * p * (1 - p)) @ design.T
        swapped_information = information - penalty_hessian[::-1, ::-1]
        step_scale = np.linalg.det(swapped_information) / np.linalg.det(
            information - penalty_hessian
        )
        coefficients = coefficients + step_scale * np.linalg.solve(
            swapped_information, score
        )
    return coefficients[1]
