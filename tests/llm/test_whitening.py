"""Test whitening against a dense eigendecomposition."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortscan.llm import jobs, toxicity, whitening
from cohortscan.llm.bidiagonal import bidiagonalise, leading_singular_vectors
from cohortscan.llm.whitening import fit_whitening, identity_error, whitened
from tests.llm.samples import with_conflicting_columns
from tests.support import arrow_table, data_dir, create_df, rows_of

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [math.inf, 0.0, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_spectrum(
    singular_values: list[float], n_rows: int = 200
) -> np.ndarray:
    rng = np.random.default_rng(len(singular_values))
    n_cols = len(singular_values)
    left, right = (
        np.linalg.qr(rng.normal(size=(n, n_cols))).Q for n in (n_rows, n_cols)
    )
    return left * singular_values @ right


def make_matrix_product_fn(matrix: np.ndarray, calls: list | None = None):
    def compute_products(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = matrix @ block
        if calls is not None:
            calls.append(block)
        return left.T @ left, matrix.T @ left

    return compute_products


@pytest.mark.parametrize("block_size", [1, 3, 8])
@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 0.9, 40),
        0.5 ** np.arange(30),
        [5, 4, 3] + [0] * 20,
        [9, 8, 7, 6, 5, 0],
        [2],
    ],
    ids=["flat", "steep", "low rank", "one constant direction", "one dimension"],
)
def test_singular_vectors_match_dense_svd(values, block_size):
    matrix = make_matrix_with_spectrum(values)
    singular_values, vectors = leading_singular_vectors(
        make_matrix_product_fn(matrix),
        len(values),
        np.linalg.norm(matrix),
        8,
        block_size,
        1e-14,
    )
    np.testing.assert_allclose(
        singular_values, [value for value in values if value][:8], rtol=1e-11
    )
    expected = np.linalg.svd(matrix).Vh[: len(singular_values)].T
    np.testing.assert_allclose(
        vectors, expected * np.sign((expected * vectors).sum(0)), atol=1e-10
    )


def test_finds_all_repeated_singular_values():
    matrix = make_matrix_with_spectrum([3] * 5 + [1] * 25)
    singular_values, vectors = leading_singular_vectors(
        make_matrix_product_fn(matrix), 30, np.linalg.norm(matrix), 8, 8, 1e-14
    )
    np.testing.assert_allclose(singular_values, [3] * 5 + [1] * 3)
    left_vectors = matrix @ vectors / singular_values
    np.testing.assert_allclose(left_vectors.T @ left_vectors, np.eye(8), atol=1e-12)


def test_block_size_one_yields_bidiagonal_matrix_and_orthonormal_basis():
    matrix = make_matrix_with_spectrum(np.linspace(2, 1, 20))
    basis, projected = bidiagonalise(
        make_matrix_product_fn(matrix), 20, np.linalg.norm(matrix), 8, 1, 1e-14
    )
    assert (projected == np.triu(np.tril(projected, 1))).all()
    np.testing.assert_allclose(basis.T @ basis, np.eye(20), atol=1e-14)


def test_high_dimensional_input_with_decaying_spectrum_converges_in_few_passes():
    matrix = make_matrix_with_spectrum(1 / np.arange(1, 401), 500)
    calls = []
    leading_singular_vectors(
        make_matrix_product_fn(matrix, calls), 400, np.linalg.norm(matrix), 8, 8, 1e-14
    )
    assert len(calls) <= 16


def test_odd_rows_take_no_part_and_a_large_offset_costs_nothing(spark):
    points = np.random.default_rng(0).normal(size=(50, 3)) * [5, 2, 1] + 1e7
    points = np.vstack([points, points[:10]])
    rows = [
        (i if i % 9 else None, vector)
        for i, vector in enumerate(points.tolist() + INVALID_EMBEDDINGS)
    ]
    df = with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    model = fit_whitening(df)
    variances = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    assert model.n == 60 and identity_error(df, model) < 1e-12
    np.testing.assert_allclose(model.deviations**2, variances, rtol=1e-12)
    np.testing.assert_allclose(model.explained, variances / variances.sum(), rtol=1e-12)
    actual = [row[0] for row in df.select(whitened(model)).collect()]
    assert actual.count(None) == len(INVALID_EMBEDDINGS)
    covariance = np.cov(np.array([row for row in actual if row]).T, bias=True)
    np.testing.assert_allclose(covariance, np.eye(3), atol=1e-12)


def test_saved_model_round_trips_and_is_rejected_by_toxicity_loader(spark, out_dir):
    model = whitening.WhiteningModel(
        9, np.arange(3.0), np.eye(3)[:, :2], np.array([2, 0.1]), 4.5
    )
    whitening.save_whitening(spark, model, path := f"{out_dir}/fit.npz")
    np.testing.assert_equal(whitening.load_whitening(spark, path), model)
    with pytest.raises(ValueError, match="doesn't hold a toxicity model"):
        toxicity.load_model(spark, path)


@pytest.mark.parametrize(
    "vectors, n_rows",
    [
        ([], 0),
        (INVALID_EMBEDDINGS[:5], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[0, 0, 1], [1, 1, 0], [1e30, 0, 0]], 2),
    ],
    ids=["empty", "none usable", "all equal", "two points"],
)
def test_excludes_zero_variance_components(spark, tmp_path, vectors, n_rows):
    pq.write_table(
        arrow_table(EMBEDDINGS_SCHEMA, enumerate(vectors)),
        tmp_path / "embeddings.parquet",
    )
    actual = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    assert [abs(row.whitened) for row in actual] == pytest.approx([1] * n_rows)


def test_job_matches_dense_fit_on_fixed_point_vectors(spark):
    folder = data_dir("sf0.001")
    table = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    variances, components = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ (components / np.sqrt(variances))[:, :-9:-1]

    columns = zip(*rows_of(jobs.whitened_embeddings(spark, folder)))
    vec_ids, component_ids, n, deviation, actual, explained, error = (
        np.reshape(c, (-1, 8)) for c in columns
    )
    assert (vec_ids.T == table["vec_id"].to_numpy()).all() and (
        component_ids == np.arange(1, 9)
    ).all()
    assert (n == len(x)).all() and (
        deviation.T == np.square(len(x) * x - x.sum(0)).sum(1)
    ).all()
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        explained[0], variances[:-9:-1] / variances.sum(), rtol=1e-12
    )
    assert len(np.unique(error)) == 1 and error.max() < 1e-12
