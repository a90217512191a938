"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar 2002).

A random hyperplane separates two vectors with probability angle / pi. Each hash table buckets a
vector by the signs of several projections, and vectors that collide in any table are candidates.

The tables store only signatures, with one sign bit per hyperplane. Most collisions are false
positives whose signatures have a large Hamming distance. A full vector is shuffled only to the
buckets where it passes that prefilter, and is then verified by exact cosine similarity.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.batches import (
    Batches,
    to_binary_array,
    list_lengths,
    get_bytes_and_offsets,
)
from cohortscan.llm.buckets import (
    TILE_ROWS,
    collect_pair_sides,
    self_join_buckets,
    with_connected_components,
)
from cohortscan.operators.graphs import label_components
from cohortscan.operators.joins import lookup_join
from cohortscan.sources.scratch import materialize

MIN_COSINE = 0.93
_MIN_SIGNATURE_BITS = 256
# Share of the false-negative budget given to the Hamming prefilter; the hash tables get the rest.
_SCREEN_SHARE = 0.01
_IS_VALID_SQL = """label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
    AND exists(embedding, x -> x != 0)"""
_DIGEST_SQL = (
    "struct(xxhash64(label, embedding) AS high, xxhash64(0, label, embedding) AS low)"
)
# A node appears once per table, so the minimum node id on each side identifies a tile pair.
_TILE_KEYS = ["table", "lowest_left", "lowest_right"]
_CANDIDATE_SCHEMA = (
    "table int, lowest_left bigint, lowest_right bigint, node bigint, on_left boolean"
)


@dataclass(frozen=True)
class LshTables:
    """The LSH tables for one search. Bucket keys are consecutive bands of a vector's signature."""

    count: int
    planes: int
    n_signs: int
    max_differing: int
    seed: int

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's signature: one sign bit per hyperplane, packed into bytes."""
        dim = vectors.shape[1]
        normals = np.random.default_rng([self.seed, dim]).standard_normal(
            (dim, self.n_signs)
        )
        return np.packbits(vectors @ normals > 0, axis=1)

    def keys(self, signatures: np.ndarray, n_tables: int) -> np.ndarray:
        """Return each vector's bucket keys for the first ``n_tables`` tables."""
        bits = np.unpackbits(signatures, axis=1)[:, : n_tables * self.planes]
        return bits.reshape(len(signatures), n_tables, self.planes) @ (
            1 << np.arange(self.planes)
        )


@dataclass(frozen=True)
class LshConfig:
    """Tuning parameters for the LSH search.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    more often. Each table uses enough hyperplanes for about ``bucket_rows`` unrelated vectors per
    bucket, and the number of tables is then chosen to reach the target recall.
    """

    recall: float = 0.999
    bucket_rows: int = 256
    tile_rows: int = TILE_ROWS
    seed: int = 0

    def tables(self, n_vectors: int, min_cosine: float) -> LshTables:
        """Return LSH tables sized for ``n_vectors`` vectors and the similarity threshold."""
        n_planes = max(4, (n_vectors // self.bucket_rows).bit_length())
        p_bit_differs = math.acos(min_cosine) / math.pi
        miss_rate = 1 - self.recall
        p_table_miss = 1 - (1 - p_bit_differs) ** n_planes
        n_tables = (
            math.ceil(math.log((1 - _SCREEN_SHARE) * miss_rate, p_table_miss))
            if p_table_miss
            else 1
        )
        n_bits = max(_MIN_SIGNATURE_BITS, 64 * math.ceil(n_tables * n_planes / 64))
        # Bernstein's inequality bounds the Hamming distance of a pair at the threshold.
        mean = n_bits * p_bit_differs
        neg_log_p = -math.log(_SCREEN_SHARE * miss_rate)
        margin = neg_log_p / 3 + math.sqrt(
            neg_log_p**2 / 9 + 2 * neg_log_p * mean * (1 - p_bit_differs)
        )
        return LshTables(n_tables, n_planes, n_bits, int(mean + margin), self.seed)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaled by powers of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _compute_signatures(tables: LshTables, batches: Batches) -> Batches:
    for batch in batches:
        dims = list_lengths(batch["embedding"])
        signatures = np.empty((len(dims), tables.n_signs // 8), np.uint8)
        for dim in np.unique(dims):
            signatures[dims == dim] = tables.signs(
                _to_scaled_matrix(batch["embedding"].filter(dims == dim))
            )
        offsets = np.arange(len(dims) + 1, dtype=np.int32)
        keys = tables.keys(signatures, tables.count).ravel()
        result = batch.append_column(
            "signs", to_binary_array(signatures.ravel(), offsets * signatures.shape[1])
        )
        yield result.append_column(
            "keys", pa.ListArray.from_arrays(offsets * tables.count, keys)
        )


class _Meeting:
    """A pair of tiles from one bucket to compare, or a single tile compared with itself."""

    def __init__(
        self, tables: LshTables, table: int, left: pa.ListScalar, right: pa.ListScalar
    ):
        self.members = pa.concat_arrays([left.values, right.values])
        self.nodes = self.members.field("node").to_numpy()
        self.n_left = len(left)
        self._tables, self._table = tables, table
        self._first_mate = len(left) if len(right) else 0
        self._signs = get_bytes_and_offsets(self.members.field("signs"))[0].reshape(
            len(self.nodes), -1
        )

    @classmethod
    def each_in(cls, batch: pa.RecordBatch, tables: LshTables) -> Iterator["_Meeting"]:
        return map(
            partial(cls, tables),
            batch["table"].to_pylist(),
            batch["left"],
            batch["right"],
        )

    def _sides(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return values[: self.n_left], values[self._first_mate :]

    def _new_pairs(self, mask: np.ndarray) -> np.ndarray:
        """Deduplicate pairs across tables, keeping each only in the first table where it collides."""
        left_idx, right_idx = np.nonzero(mask if self._first_mate else np.triu(mask, 1))
        pairs = np.stack([left_idx, right_idx + self._first_mate])
        for keys in self._tables.keys(self._signs, self._table if pairs.size else 0).T:
            pairs = pairs[:, keys[pairs[0]] != keys[pairs[1]]]
        return pairs

    def plausible_pairs(self) -> np.ndarray:
        """Return the member index pairs within the Hamming distance limit, with shape (2, n)."""
        distances = np.zeros(
            (self.n_left, len(self.nodes) - self._first_mate), np.int32
        )
        for words in self._signs.view(np.uint64).T:
            distances += np.bitwise_count(np.bitwise_xor.outer(*self._sides(words)))
        return self._new_pairs(distances <= self._tables.max_differing)

    def close_pairs(self, min_cosine: float) -> np.ndarray:
        """Return the member index pairs whose exact cosine meets the threshold, with shape (2, n)."""
        vectors = _to_scaled_matrix(self.members.field("embedding"))
        left, right = self._sides(vectors)
        norm_products = np.sqrt(
            np.outer(*self._sides(np.einsum("ij,ij->i", vectors, vectors)))
        )
        return self._new_pairs(left @ right.T / norm_products >= min_cosine)


def _find_candidates(
    tables: LshTables, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile pair that have a match within the Hamming distance limit."""
    for row, tile_pair in enumerate(_Meeting.each_in(batch, tables)):
        indices = np.flatnonzero(np.bincount(tile_pair.plausible_pairs().ravel()))
        if indices.size:
            candidates = batch.select(_TILE_KEYS).take(np.full(len(indices), row))
            candidates = candidates.append_column(
                "node", pa.array(tile_pair.nodes[indices])
            )
            yield candidates.append_column(
                "on_left", pa.array(indices < tile_pair.n_left)
            )


def _compute_edges(
    tables: LshTables, min_cosine: float, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each matched member's match count and an edge to its component root in the tile pair."""
    for tile_pair in _Meeting.each_in(batch, tables):
        pairs = tile_pair.close_pairs(min_cosine)
        if pairs.size:
            nodes = tile_pair.nodes
            copies = tile_pair.members.field("copies").to_numpy()
            degrees = np.bincount(
                pairs.ravel(), copies[pairs[::-1].ravel()], len(nodes)
            )
            roots = nodes[label_components(len(nodes), pairs)]
            edges = pa.record_batch(
                {"a": nodes, "b": roots, "found": degrees.astype(np.int64)}
            )
            yield edges.filter(degrees > 0)


def _map_batches(work: Callable, batches: Batches) -> Batches:
    for batch in batches:
        if results := list(work(batch)):
            yield pa.concat_batches(results)


def _find_verified_edges(
    nodes: DataFrame, tables: LshTables, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Prefilter each bucket by signature, then join in the candidates' vectors and verify them."""
    entries = nodes.selectExpr(
        "label",
        "dimensions",
        "node",
        "struct(node, signs) AS member",
        "posexplode(keys) AS (table, key)",
    )
    tile_pairs = self_join_buckets(
        entries, ["label", "dimensions", "table", "key"], tile_rows
    ).selectExpr(
        "table",
        "array_min(left.node) AS lowest_left",
        "array_min(right.node) AS lowest_right",
        "left",
        "right",
    )
    candidates = tile_pairs.mapInArrow(
        partial(_map_batches, partial(_find_candidates, tables)), _CANDIDATE_SCHEMA
    )
    members = nodes.selectExpr(
        "node", "struct(node, signs, copies, embedding) AS member"
    )
    candidate_tiles = collect_pair_sides(
        candidates.join(members.hint("merge"), "node"), _TILE_KEYS
    )
    verify = partial(_map_batches, partial(_compute_edges, tables, min_cosine))
    return materialize(
        candidate_tiles.mapInArrow(verify, "a bigint, b bigint, found bigint")
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, hashing: LshConfig = LshConfig()
) -> DataFrame:
    """Match rows with the same ``label`` and an ``embedding`` cosine of at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). The full pair
    list is never materialized: identical vectors are deduplicated first, and tasks emit only counts
    and one edge per vector.

    A row has no matches if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never match. Duplicate rows match each
    other. A null id is never the ``component_id`` of a component that has a non-null id. Empty
    input returns no rows.
    """
    if not 0 < min_cosine <= 1 or not 0 < hashing.recall < 1:
        raise ValueError("the cosine must be in (0, 1] and the recall in (0, 1)")
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")
    max_label_count = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    distinct = (
        rows.filter(_IS_VALID_SQL)
        .groupBy("label", "embedding")
        .agg(F.expr("count(*) AS copies"), F.expr("min(vec_id) AS leader"))
    )
    tables = hashing.tables(max_label_count, min_cosine)
    schema = f"{distinct.schema.toDDL()}, signs binary, keys array<bigint>"
    nodes = materialize(
        distinct.mapInArrow(partial(_compute_signatures, tables), schema).selectExpr(
            "*",
            "size(embedding) AS dimensions",
            f"{_DIGEST_SQL} AS digest",
            "monotonically_increasing_id() AS node",
        )
    )
    edges = _find_verified_edges(nodes, tables, min_cosine, hashing.tile_rows)
    degrees = edges.groupBy(F.expr("a AS node")).agg(F.expr("sum(found) AS found"))
    components = with_connected_components(
        nodes.select("node", "digest", "copies", "leader"), edges.filter("a != b")
    )
    node_stats = components.join(degrees, "node", "left").selectExpr(
        "digest", "leader", "coalesce(found, 0) + copies - 1 AS n_links"
    )
    keyed = rows.selectExpr(
        "vec_id", f"IF({_IS_VALID_SQL}, {_DIGEST_SQL}, NULL) AS digest"
    )
    matched = materialize(node_stats.filter("n_links > 0"))
    return lookup_join(keyed, matched, "digest", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "vec_id <=> coalesce(leader, vec_id) AS kept",
    )
