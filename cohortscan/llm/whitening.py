"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The components come from bidiagonalising the centred vectors, so no covariance matrix is formed. The
vectors are materialized once and never shuffled. Each pass is stateless on the executors, and
returns only a block of sums with the embedding's dimension to the driver.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.batches import Batches, list_lengths, lengths_to_offsets
from cohortscan.llm.bidiagonal import leading_singular_vectors
from cohortscan.llm.model_files import load_arrays, save_arrays
from cohortscan.sources.scratch import materialize

_MAX_BATCH_ELEMENTS = 1 << 20


class WhiteningModel(NamedTuple):
    """A whitening transform fitted on ``n`` vectors.

    Attributes:
        components: Unit eigenvectors of the covariance as columns, in descending order of variance.
        deviations: The population standard deviation (divisor ``n``) along each component.
        variance: The total variance over all dimensions.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        return (vectors - self.mean) @ (self.components / self.deviations)


def _valid_vector_dimensions(vectors: pa.ListArray) -> np.ndarray:
    """Return each vector's dimension, or 0 if it is null or has a null or non-finite element."""
    lengths = list_lengths(vectors)
    invalid_idx = np.flatnonzero(
        ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    )
    lengths[lengths_to_offsets(lengths).searchsorted(invalid_idx, "right") - 1] = 0
    return lengths


def _iter_matrix_batches(vectors: pa.ListArray, dim: int) -> Iterator[np.ndarray]:
    """Yield the valid vectors of dimension ``dim`` as matrices of bounded size."""
    matrix = (
        vectors.filter(_valid_vector_dimensions(vectors) == dim)
        .flatten()
        .to_numpy()
        .reshape(-1, dim)
    )
    batch_size = 1 + _MAX_BATCH_ELEMENTS // dim
    return (
        matrix[start : start + batch_size].astype(float)
        for start in range(0, len(matrix), batch_size)
    )


def _total(
    vectors: DataFrame, dim: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of valid vectors and sum the flattened results in one pass."""

    def sum_partition(batches: Batches) -> Batches:
        terms = (
            batch_fn(rows).ravel()
            for batch in batches
            for rows in _iter_matrix_batches(batch[0], dim)
        )
        if (first := next(terms, None)) is not None:
            yield pa.record_batch(
                {"place": np.arange(len(first)), "value": sum(terms, first)}
            )

    sums = (
        vectors.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    return sums.toArrow().sort_by("place")[1].to_numpy()


def _count_by_dimension(batches: Batches) -> Batches:
    """Count the valid vectors in each batch by dimension, keeping one example per dimension."""
    for batch in batches:
        dims, first_idx, n = np.unique(
            _valid_vector_dimensions(batch[0]), return_index=True, return_counts=True
        )
        example = batch[0].take(first_idx).cast(pa.list_(pa.float64()))
        yield pa.record_batch({"width": dims, "n": n, "example": example})


def fit_whitening(
    embeddings: DataFrame,
    n_components: int = 8,
    column: str = "embedding",
    block_size: int | None = None,
    tolerance: float = 1e-14,
) -> WhiteningModel:
    """Fit a whitening model with up to ``n_components`` components on the vectors in ``column``.

    Vectors are skipped if they are null or empty, contain a null or non-finite element, or differ
    from the most common dimension (ties go to the larger). Rows are not deduplicated, and other
    columns are ignored. Zero-variance directions are dropped, so a single vector or empty input
    gives no components. Components of equal variance are an arbitrary orthonormal basis of their
    subspace.

    Each pass advances ``block_size`` basis vectors, which defaults to ``n_components``.
    """
    element_type = (
        "float" if dict(embeddings.dtypes)[column] == "array<float>" else "double"
    )
    vectors = materialize(
        embeddings.select(F.col(column).cast(f"array<{element_type}>").alias("vector"))
    )
    batch_counts = vectors.mapInArrow(
        _count_by_dimension, "width bigint, n bigint, example array<double>"
    )
    dim_counts = (
        batch_counts.filter("width > 0")
        .groupBy("width")
        .agg(F.sum("n"), F.min("example"))
    )
    most_common = (
        dim_counts.toDF("width", "n", "example")
        .orderBy(F.desc("n"), F.desc("width"))
        .first()
    )
    if most_common is None:
        return WhiteningModel(0, np.zeros(1), np.zeros((1, 0)), np.zeros(0), 0.0)
    dim = most_common.width
    n = most_common.n
    shift = np.array(most_common.example)
    # Shift by one of the vectors so that a large common offset doesn't reduce the mean's precision.
    mean = shift + _total(vectors, dim, lambda rows: (rows - shift).sum(0)) / n
    sum_squares = _total(vectors, dim, lambda rows: np.square(rows - mean).sum())[0]
    if sum_squares == 0:
        return WhiteningModel(n, mean, np.zeros((dim, 0)), np.zeros(0), 0.0)

    def compute_products(block: np.ndarray) -> list[np.ndarray]:
        def compute_batch_products(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            left = centred @ block
            return np.vstack([left.T @ left, centred.T @ left])

        return np.split(
            _total(vectors, dim, compute_batch_products).reshape(-1, block.shape[1]),
            block.shape[1:],
        )

    singular_values, components = leading_singular_vectors(
        compute_products,
        dim,
        np.sqrt(sum_squares),
        n_components,
        block_size or n_components,
        tolerance,
    )
    return WhiteningModel(
        n, mean, components, singular_values / np.sqrt(n), sum_squares / n
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model to a new file. Vectors are only comparable if whitened by the same model."""
    save_arrays(spark, path, "whitening", model._asdict())


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``."""
    model = WhiteningModel(**load_arrays(spark, path, "whitening"))
    return model._replace(n=int(model.n), variance=float(model.variance))


def whitened(model: WhiteningModel, column: str = "embedding") -> Column:
    """Return a column of whitened vectors, null where the input is invalid or of another dimension."""
    dim, n_components = model.components.shape

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = _valid_vector_dimensions(vectors) == dim
        values = np.vstack(
            [
                np.zeros((0, n_components)),
                *map(model.apply, _iter_matrix_batches(vectors, dim)),
            ]
        )
        offsets = lengths_to_offsets(n_components * is_valid).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), mask=pa.array(~is_valid)
        )

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into a filter and run it twice.
    return project.asNondeterministic()(F.col(column).cast("array<double>"))


def identity_error(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training vectors, and data drift on any others.
    """
    dim, n_components = model.components.shape

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(rows)), model.apply(rows)])
        return augmented.T @ augmented

    sums = _total(
        embeddings.select(F.col(column).cast("array<double>")), dim, compute_moments
    )
    if not len(sums):
        return 0.0
    means = sums.reshape(n_components + 1, -1) / sums[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))
