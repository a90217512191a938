"""Test the mixed model's matrix products and the number of data passes its solver needs."""

import numpy as np

from cohortscan.operators import panel
from cohortscan.operators.krylov import Spectrum
from cohortscan.sources.tables import SCHEMAS
from tests.support import calls_from_dosages, create_df


def test_complete_spectrum_solves_without_extra_passes():
    rng, passes = np.random.default_rng(0), []
    dosages = rng.integers(0, 3, (200, 30))
    rhs = rng.normal(size=(30, 1))
    gram = dosages.T @ dosages

    def multiply(vectors: np.ndarray) -> np.ndarray:
        passes.append(vectors.shape)
        return gram @ vectors

    solution = Spectrum.of(multiply, rhs).solve(rhs, 5, np.arange(30)[:, None] < 20)
    expected = np.linalg.solve(gram[:20, :20] + 5 * np.eye(20), rhs[:20])
    np.testing.assert_allclose(solution[:20], expected, atol=1e-9)
    assert len(passes) == 1


def test_products_with_variants_exceeding_slice_size(spark, monkeypatch):
    monkeypatch.setattr(panel, "_CELLS_PER_SLICE", 500)
    dosages = np.random.default_rng(1).integers(0, 3, (90, 40))
    names = list(map(str, range(40)))
    calls = calls_from_dosages(dosages, names)
    calls = create_df(
        spark, SCHEMAS["genotype_calls"], calls + [call[:2] for call in calls]
    )
    markers_df = create_df(
        spark, SCHEMAS["marker_panel"], [(names[n], "1", n) for n in range(8)]
    )
    matrix = panel.GenotypeMatrix.build(
        calls, markers_df, spark.range(90).toDF("sample_id")
    )
    variants_df = spark.range(41).selectExpr("string(id) AS a_id", "id AS number")
    actual = dict(
        matrix.products_with_variants(calls, variants_df, "array(sample_id)").collect()
    )
    expected = dosages.T @ np.column_stack([dosages[:, :8], np.arange(90)])
    assert actual == dict(enumerate(expected.tolist()))
