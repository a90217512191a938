"""Test LSH embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from cohortscan.llm.embedding_dedup import LshConfig, find_near_duplicate_vectors
from tests.llm.samples import reference_components, with_conflicting_columns
from tests.support import create_df, rows_of

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a vector of random magnitude with the given cosine similarity to ``vector``."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    orthogonal *= math.sqrt(1 - cosine**2) / np.linalg.norm(orthogonal)
    return (cosine * unit_vector + orthogonal) * rng.uniform(0.1, 10)


@pytest.mark.parametrize("tile_rows", [25, 1000])
def test_edge_counts_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((40, 24)))
    for _ in range(200):
        vectors.append(
            make_vector_at_cosine(rng.choice(vectors), rng.uniform(0.9, 1), rng)
        )
    vectors += [make_vector_at_cosine(vectors[0], 0.999, rng) for _ in range(90)] + [
        vectors[1]
    ] * 70
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = np.array([vector / np.linalg.norm(vector) for vector in vectors])
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )

    df = create_df(spark, SCHEMA, zip(range(len(vectors)), vectors, labels))
    result_df = find_near_duplicate_vectors(
        df, hashing=LshConfig(1 - 1e-6, tile_rows=tile_rows)
    )
    assert rows_of(result_df) == [
        (n, adjacency[n].sum() - 1, min(members), n == min(members))
        for n, members in enumerate(components)
    ]


def test_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    rows = []
    for n, vector in enumerate(rng.standard_normal((2000, 64))):
        neighbor = make_vector_at_cosine(vector, 0.93 + (-1) ** n * 1e-9, rng)
        rows += [(2 * n, vector, 0), (2 * n + 1, neighbor, 0)]
    result_df = find_near_duplicate_vectors(
        create_df(spark, SCHEMA, rows), hashing=LshConfig(bucket_rows=16)
    )
    edge_counts = np.array([row[1] for row in rows_of(result_df)]).reshape(-1, 4)
    assert edge_counts[:, :2].mean() >= 0.99
    assert not edge_counts[:, 2:].any()


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**10])
def test_hamming_filter_rejects_unrelated_pairs_and_keeps_pairs_at_threshold(n_vectors):
    rng = np.random.default_rng(3)
    tables = LshConfig().tables(n_vectors, 0.93)
    vectors = rng.standard_normal((2000, 64))

    def compute_pass_rate(cosine: float) -> float:
        neighbors = np.array(
            [make_vector_at_cosine(vector, cosine, rng) for vector in vectors]
        )
        hamming_distances = np.bitwise_count(
            tables.signs(vectors) ^ tables.signs(neighbors)
        ).sum(1)
        return np.mean(hamming_distances <= tables.max_differing)

    assert compute_pass_rate(0.93) == 1
    assert compute_pass_rate(0.4) < 0.002


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0, 0.0], 1), ([1.0, 2.0], 2), ([-1.0, -2.0], 1)]
    rows = [(n, *row) for n, row in enumerate(singletons)]
    rows += [(90, [1.0, 2.0], 1)] * 2 + [
        (None, [1e300, 2e300], 1),
        (91, [1e-300, 2e-300], 1),
    ]
    assert rows_of(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_df(spark, SCHEMA, rows))
        )
    ) == [
        *((n, 0, n, True) for n in range(len(singletons))),
        *[(90, 3, 90, True)] * 2,
        (91, 3, 90, False),
        (None, 3, 90, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(create_df(spark, SCHEMA, [])).count() == 0
