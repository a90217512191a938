"""Models over panel markers: principal components and a linear classifier.

Both use all their markers, and access sample data only through distributed matrix products.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators.joins import collect_bounded
from cohortscan.operators.krylov import Spectrum, leading_eigenpairs
from cohortscan.operators.panel import GenotypeMatrix
from cohortscan.sources.files import Files

# Weights that are multiples of this sum exactly, so identical genotypes get identical predictions.
_WEIGHT_UNIT = 2.0**-32
_PRODUCT_BITS = 26
_AUC_BINS = 10_000


@dataclass(frozen=True)
class _MarkerModel:
    variant_ids: list[str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        Files(spark).publish(path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(**json.loads(Files(spark).read_text(path)))

    def _scores(
        self, matrix: GenotypeMatrix, weights: np.ndarray, offsets
    ) -> DataFrame:
        indices = pd.Index(matrix.markers["variant_id"]).get_indexer(self.variant_ids)
        if (indices < 0).any():
            raise ValueError("the panel lacks markers that the model needs")
        submatrix = matrix.with_markers(
            np.isin(np.arange(len(matrix.markers)), indices)
        )
        return submatrix.times(np.vstack([weights[np.argsort(indices)], offsets]))


def _dosage_std(means: np.ndarray) -> np.ndarray:
    """Return the dosage standard deviation for each mean under Hardy-Weinberg equilibrium."""
    return np.sqrt(means * (1 - means / 2))


@dataclass(frozen=True)
class PrincipalComponents(_MarkerModel):
    """Leading principal components of dosages that are scaled by ``sqrt(2f(1-f))``."""

    frequencies: list[float]
    eigenvalues: list[float]
    loadings: list[list[float]]

    @classmethod
    def fit(cls, matrix: GenotypeMatrix, n_components: int) -> Self:
        """Fit ``n_components`` components, at most one per marker. Markers must be polymorphic."""
        n, allele_counts = matrix.allele_totals()
        means = allele_counts / max(n, 1)
        std = _dosage_std(means)[:, None]

        def multiply_covariance(vectors: np.ndarray) -> np.ndarray:
            scaled = vectors / std
            return (
                matrix.gram_times(scaled) / n - np.outer(means, means @ scaled)
            ) / std

        values, vectors = leading_eigenpairs(
            multiply_covariance, len(means), n_components
        )
        for vector in vectors.T:
            vector *= np.sign(vector[np.abs(vector).argmax()])
        markers = matrix.markers["variant_id"].tolist()
        return cls(markers, (means / 2).tolist(), values.tolist(), vectors.tolist())

    def project(self, matrix: GenotypeMatrix) -> DataFrame:
        """Return one row per sample and ``component``, with its ``eigenvalue`` and ``score``."""
        freq = np.array(self.frequencies)
        loadings = np.reshape(self.loadings, (len(freq), len(self.eigenvalues)))
        weights = loadings / _dosage_std(2 * freq)[:, None]
        scored = self._scores(matrix, weights, -2 * freq @ weights)
        return scored.selectExpr(
            "sample_id", "posexplode(scores) AS (place, score)"
        ).select(
            "sample_id",
            F.expr("place + 1 AS component"),
            F.get(F.lit(self.eigenvalues).cast("array<double>"), "place").alias(
                "eigenvalue"
            ),
            "score",
        )


def _quantize(vectors: np.ndarray) -> np.ndarray:
    """Reduce each column's precision so that its sums over samples are exact in any order."""
    unit = 2.0 ** (np.frexp(np.abs(vectors).max(0))[1] - _PRODUCT_BITS)
    return np.rint(vectors / unit) * unit


@dataclass(frozen=True)
class LdaClassifier(_MarkerModel):
    """Linear discriminant analysis of dosages, with shrinkage to avoid overfitting many markers."""

    labels: list[str]
    weights: list[list[float]]
    offsets: list[float]

    @classmethod
    def fit(cls, matrix: GenotypeMatrix, label: str, min_maf: float = 0) -> Self:
        """Train on the SQL expression ``label``, cast to string, skipping rows where it is null."""
        rows = matrix.rows.selectExpr("alleles", f"string({label}) AS label").dropna(
            subset="label"
        )
        labels = sorted(row.label for row in rows.select("label").distinct().collect())
        if not labels:
            return cls([], [], [], [])
        indexed = rows.withColumn(
            "class", F.array_position(F.lit(labels), F.col("label")) - 1
        )
        class_sizes, sums = matrix.with_rows(indexed).allele_totals_by(
            "class", len(labels)
        )
        freq = sums.sum(1) / (2 * class_sizes.sum())
        maf_mask = np.minimum(freq, 1 - freq) >= min_maf
        training, sums = matrix.with_rows(rows).with_markers(maf_mask), sums[maf_mask]
        class_means = sums / class_sizes
        grand_mean = 2 * freq[maf_mask, None]

        def multiply_scatter(vectors: np.ndarray) -> np.ndarray:
            vectors = _quantize(vectors)
            return training.gram_times(vectors) - class_means @ (sums.T @ vectors)

        # The shrinkage is equivalent to one pseudo-observation of pure noise per marker.
        mean_diffs = class_sizes.sum() * (class_means - grand_mean)
        weights = Spectrum.of(multiply_scatter, mean_diffs).solve(
            mean_diffs, len(mean_diffs), tolerance=1e-7
        )
        offsets = np.log(class_sizes) - ((class_means + grand_mean) / 2 * weights).sum(
            0
        )
        quantized = (
            np.rint(values / _WEIGHT_UNIT) * _WEIGHT_UNIT
            for values in (weights, offsets)
        )
        return cls(
            training.markers["variant_id"].tolist(),
            labels,
            *(v.tolist() for v in quantized),
        )

    def predict(self, matrix: GenotypeMatrix) -> DataFrame:
        """Return the samples with per-label ``probabilities``, ``prediction`` and ``confidence``.

        A model trained without any labels predicts null.
        """
        weights = np.reshape(self.weights, (len(self.variant_ids), len(self.labels)))
        scored = self._scores(matrix, weights, self.offsets)
        odds = scored.withColumns(
            {
                "labels": F.lit(self.labels).cast("array<string>"),
                "scores": F.expr(
                    "transform(scores, score -> exp(score - array_max(scores)))"
                ),
            }
        )
        total_sql = "aggregate(scores, 0D, (so_far, term) -> so_far + term)"
        return odds.selectExpr(
            "* EXCEPT (labels, scores)",
            f"map_from_arrays(labels, transform(scores, odds -> odds / {total_sql})) AS probabilities",
            "get(labels, int(array_position(scores, 1D)) - 1) AS prediction",
            f"try_divide(1, {total_sql}) AS confidence",
        )


def area_under_curve(predictions: DataFrame, outcome: str, risk: str) -> float | None:
    """Return the ROC AUC of ``risk``, or None unless there are both cases and controls.

    Risks must lie in [0, 1]. They are grouped into bins of width 0.0001 and tied within each bin.
    """
    bins = predictions.groupBy(F.expr(f"floor({risk} * {_AUC_BINS})")).agg(
        F.expr(f"count_if({outcome})"), F.expr(f"count_if(NOT {outcome})")
    )
    _, cases, controls = np.reshape(
        sorted(collect_bounded(bins, "bins of risk")), (-1, 3)
    ).T
    n_pairs = cases.sum() * controls.sum()
    return (
        float(cases @ (controls.cumsum() - controls / 2) / n_pairs) if n_pairs else None
    )
