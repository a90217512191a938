"""Minimum covariance determinant (MCD) estimates for groups of any size and number.

The MCD is the mean and covariance of the most concentrated subset of a group's points, so outliers
can't mask themselves by inflating it. The search follows Rousseeuw and Van Driessen (1999). Each
group is randomly partitioned into blocks, and concentration steps (C-steps) run on each block from
two initial estimates. The group's best result is then refined over all its blocks, and finally
reweighted.

Estimates are stored as moments: the flattened sum of z z' over the subset, where z = (1, x).
"""

import math
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.batches import Batches
from cohortscan.operators.joins import lookup_join, summary_join
from cohortscan.sources.scratch import materialize

# Stop iterating once a step reduces the subset's mean squared distance by no more than this.
_CONVERGENCE_TOLERANCE = 0.01
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())


def chi2_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-squared quantile using the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _chi2_cdf(value: float, dof: int) -> float:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf((value / dof) ** (1 / 3))


@dataclass(frozen=True)
class McdEstimator:
    """Parameters and core computations for MCD estimation.

    ``resolution`` gives a standard deviation per dimension that regularizes the group's covariance.
    It keeps the covariance invertible when most points are identical, and is scaled up for groups
    that are small relative to ``prior_rows``. ``support`` is the fraction of points that the MCD
    covers, and ``trim`` the fraction of a normal distribution that reweighting retains. Each
    group's final estimate is shrunk toward its family's, which is weighted as ``borrowed_rows``
    rows and dominates for very small groups.
    """

    resolution: tuple[float, ...]
    support: float = 0.6
    trim: float = 0.975
    prior_rows: int = 4
    borrowed_rows: int = 200
    block_rows: int = 4096

    def ellipsoid(
        self, moments: np.ndarray, fraction: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and the whitening matrix that standardizes deviations from it."""
        n_dims = len(self.resolution)
        moments = moments.reshape(n_dims + 1, n_dims + 1)
        n_rows = moments[0, 0]
        mean = moments[0, 1:] / moments[0, 0]
        # Correct for the lower variance of a normal distribution truncated to its central fraction.
        consistency_factor = fraction / _chi2_cdf(
            chi2_quantile(fraction, n_dims), n_dims + 2
        )
        covariance = consistency_factor * (
            moments[1:, 1:] / n_rows - np.outer(mean, mean)
        )
        covariance += np.diag(np.square(self.resolution)) * (
            1 + self.prior_rows / n_rows
        )
        return mean, np.linalg.inv(np.linalg.cholesky(covariance))

    def squared_distances(self, points: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Return squared Mahalanobis distances, given the moments of a ``support`` fraction."""
        mean, whitening = self.ellipsoid(moments, self.support)
        return np.square((points - mean) @ whitening.T).sum(1)

    def closest(self, points: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return the moments of the ``support`` fraction of points with the smallest distances."""
        order = np.argsort(distances, kind="stable")
        return _moments(points[order[: math.ceil(self.support * len(points))]])

    def log_determinant(self, moments: np.ndarray) -> float:
        """Return the log-determinant of the covariance, the objective that the search minimizes."""
        return -2 * float(
            np.log(np.diag(self.ellipsoid(moments, self.support)[1])).sum()
        )


def _moments(points: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(points)), points])
    return (augmented.T @ augmented).ravel()


def _run_concentration_steps(
    estimator: McdEstimator, points: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Re-estimate from the closest points until the determinant stops decreasing."""
    moments = estimator.closest(points, distances)
    while True:
        new_moments = estimator.closest(
            points, estimator.squared_distances(points, moments)
        )
        if (
            estimator.log_determinant(new_moments)
            > estimator.log_determinant(moments) - 1e-6
        ):
            return new_moments
        moments = new_moments


def _fit_blocks(estimator: McdEstimator, batches: Batches) -> Batches:
    for batch in batches:
        results = []
        for members in batch["members"]:
            identities, vectors = members.values.flatten()
            unique_indices = np.unique(identities, return_index=True)[1]
            points = (
                vectors.flatten().to_numpy().reshape(len(members), -1)[unique_indices]
            )
            median_dists = np.square(
                (points - np.median(points, 0)) / estimator.resolution
            ).sum(1)
            mean_dists = estimator.squared_distances(points, _moments(points))
            candidates = (
                _run_concentration_steps(estimator, points, dists)
                for dists in (median_dists, mean_dists)
            )
            best_moments = min(candidates, key=estimator.log_determinant)
            results.append(
                (
                    points.tobytes(),
                    best_moments,
                    estimator.log_determinant(best_moments),
                )
            )
        columns = [batch["group"], *map(pa.array, zip(*results))]
        yield pa.record_batch(columns, ["group", "points", "moments", "volume"])


def _compute_subset_moments(
    estimator: McdEstimator, reweight: bool, batches: Batches
) -> Batches:
    """Yield each block's new moments and its reduction in squared distance under the old estimate."""
    n_dims = len(estimator.resolution)
    threshold = chi2_quantile(estimator.trim, n_dims)
    for batch in batches:
        subset_moments, gains = [], []
        for block, previous in zip(batch["points"], batch["moments"]):
            points = np.frombuffer(block.as_buffer()).reshape(-1, n_dims)
            previous = previous.values.to_numpy()
            distances = estimator.squared_distances(points, previous)
            updated = (
                _moments(points[distances <= threshold])
                if reweight
                else estimator.closest(points, distances)
            )
            mean, whitening = estimator.ellipsoid(previous, estimator.support)
            transform = np.column_stack([-whitening @ mean, whitening])
            subset_moments.append(updated)
            gains.append(
                (transform.T @ transform).ravel()
                @ (previous * updated[0] / previous[0] - updated)
            )
        moments = pa.array(subset_moments, _DOUBLE_LIST_TYPE)
        yield pa.record_batch(
            {"group": batch["group"], "moments": moments, "gain": gains}
        )


def _update_estimates(
    blocks: DataFrame, estimates: DataFrame, estimator: McdEstimator, reweight: bool
) -> DataFrame:
    """Update estimates in one pass. Blocks are random, so each contributes the same fraction."""
    joined = lookup_join(
        blocks.select("group", "points"), estimates.drop("gain"), "group"
    )
    schema = "group string, moments array<double>, gain double"
    block_moments = joined.mapInArrow(
        partial(_compute_subset_moments, estimator, reweight), schema
    )
    sum_exprs = (
        f"sum(moments[{i}])" for i in range((len(estimator.resolution) + 1) ** 2)
    )
    return materialize(
        block_moments.groupBy("group").agg(
            F.expr(f"array({', '.join(sum_exprs)}) AS moments"),
            F.expr("sum(gain) / sum(moments[0]) AS gain"),
        )
    )


def _compute_ellipsoids(estimator: McdEstimator, batches: Batches) -> Batches:
    for batch in batches:
        group_moments = (moments.values.to_numpy() for moments in batch["moments"])
        ellipsoids = [
            estimator.ellipsoid(moments, estimator.trim) for moments in group_moments
        ]
        means = pa.array([mean for mean, _ in ellipsoids], _DOUBLE_LIST_TYPE)
        whitening_matrices = pa.array(
            [whitening.ravel() for _, whitening in ellipsoids], _DOUBLE_LIST_TYPE
        )
        yield pa.record_batch(
            {"group": batch["group"], "centre": means, "whitening": whitening_matrices}
        )


def _reweighted_moments(points: DataFrame, estimator: McdEstimator) -> DataFrame:
    block_counts = points.groupBy("group").agg(
        F.expr(f"ceil(count(*) / {estimator.block_rows}) AS n")
    )
    members = (
        summary_join(points, block_counts, "group")
        .groupBy("group", F.expr("pmod(identity, n)"))
        .agg(F.expr("sort_array(collect_set(struct(identity, x))) AS members"))
    )
    schema = "group string, points binary, moments array<double>, volume double"
    blocks = materialize(members.mapInArrow(partial(_fit_blocks, estimator), schema))
    best_moments = F.expr("min(struct(volume, moments)).moments AS moments")
    estimates = materialize(blocks.groupBy("group").agg(best_moments))
    while True:
        estimates = _update_estimates(blocks, estimates, estimator, reweight=False)
        if estimates.filter(f"gain > {_CONVERGENCE_TOLERANCE}").isEmpty():
            break
    return _update_estimates(blocks, estimates, estimator, reweight=True).drop("gain")


def fit_robust_covariance(points: DataFrame, estimator: McdEstimator) -> DataFrame:
    """Fit the reweighted MCD to the finite vectors ``x`` of each ``group``.

    Returns each group's ``centre`` and its ``whitening``, the flattened inverse Cholesky factor of
    the covariance. Every group belongs to one ``family``; both are string keys and must not
    collide. Points are deduplicated by their ``identity`` hash, so that heavily duplicated points
    can't dominate the estimate.
    """
    points = materialize(
        points.groupBy("group", "family", "identity").agg(F.expr("min(x) AS x"))
    )
    exploded = points.selectExpr(
        "explode(array(group, family)) AS group", "identity", "x"
    )
    moments = _reweighted_moments(exploded, estimator)
    group_moments = points.select("group", "family").distinct().join(moments, "group")
    prior_expr = f"{estimator.borrowed_rows} * theirs / wider[0]"
    smoothed_moments = lookup_join(
        group_moments, moments.toDF("family", "wider"), "family"
    ).selectExpr(
        "group",
        f"zip_with(moments, wider, (ours, theirs) -> ours + {prior_expr}) AS moments",
    )
    schema = "group string, centre array<double>, whitening array<double>"
    return materialize(
        smoothed_moments.mapInArrow(partial(_compute_ellipsoids, estimator), schema)
    )


def with_distances(points: DataFrame, estimator: McdEstimator) -> DataFrame:
    """Add each point's Mahalanobis ``distance`` from the robust estimate of its group."""
    n_dims = len(estimator.resolution)
    whitened_exprs = (
        " + ".join(
            f"whitening[{i * n_dims + j}] * (x[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    distance_expr = (
        f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened_exprs)}) AS distance"
    )
    estimates = fit_robust_covariance(points.filter("x IS NOT NULL"), estimator)
    return lookup_join(points, estimates, "group", "left").selectExpr(
        *points.columns, distance_expr
    )
