"""Detect samples with nearly identical variant sets, such as duplicate samples or identical twins.

MinHash signatures (Broder 1997) need one scan and shuffle one row per sample, since duplicate calls
don't affect a minimum. LSH banding generates candidate pairs, and only the candidates' calls are
read again to compute exact similarity. Samples with identical sets share one representative.
"""

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.frequencies import filter_identified_calls
from cohortscan.operators.joins import (
    pair_within_buckets,
    join_pair_lookup,
    lookup_join,
    measure_memory_size,
)
from cohortscan.operators.ranking import DEFAULT_SEED
from cohortscan.sources.scratch import materialize

MIN_JACCARD = 0.9

# These settings give 98% recall at a similarity of 0.9, and 100% for identical sets. About one in
# a million unrelated pairs (similarity near 0.25) collides in a band.
_HASHES = 64
_BANDS = 32
_BAND_WIDTH = 13
_MIN_AGREEING_HASHES = 45

_SHARD_VARIANTS = 10_000


def _hash_variants(calls: DataFrame) -> DataFrame:
    return filter_identified_calls(calls).selectExpr(
        "sample_id", "xxhash64(a_id) AS variant"
    )


def _minhash_signatures(calls: DataFrame) -> DataFrame:
    min_hashes = ", ".join(f"min(xxhash64({seed}, variant))" for seed in range(_HASHES))
    signatures = (
        _hash_variants(calls)
        .groupBy("sample_id")
        .agg(F.expr(f"array({min_hashes}) AS signature"))
    )
    return signatures.selectExpr("*", "xxhash64(signature) AS sketch")


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Find candidate sketch pairs by LSH. A sketch shared by several samples pairs with itself."""
    rng = random.Random(DEFAULT_SEED)
    bands = (tuple(rng.sample(range(_HASHES), _BAND_WIDTH)) for _ in range(_BANDS))
    band_list = ", ".join(f"array{band}" for band in bands)
    band_values = ", ".join(f"signature[band[{i}]]" for i in range(_BAND_WIDTH))
    banded = (
        signatures.select("sketch", "signature")
        .distinct()
        .selectExpr("*", f"explode(array({band_list})) AS band")
        .selectExpr("sketch", "signature", f"xxhash64({band_values}) AS bucket")
    )
    similar_pairs = pair_within_buckets(banded, "bucket", "sketch").filter(
        f"size(array_intersect(a.signature, b.signature)) >= {_MIN_AGREEING_HASHES}"
    )
    self_pairs = (
        signatures.groupBy("sketch")
        .count()
        .filter("count > 1")
        .select("sketch", "sketch")
    )
    return (
        similar_pairs.selectExpr("a.sketch AS sketch_a", "b.sketch AS sketch_b")
        .distinct()
        .union(self_pairs)
    )


def _variant_sets(calls: DataFrame, candidate_samples: DataFrame) -> DataFrame:
    """Collect each candidate's variants as sorted arrays of 64-bit hashes, in bounded-size shards.

    Larger sets have lower MinHash values, so the shard count is estimated from the signatures.
    """
    min_hash_sum = (
        "aggregate(signature, 0D, (total, low) -> total + low / pow(2, 64) + 0.5D)"
    )
    max_set_size = (
        candidate_samples.selectExpr(f"max({_HASHES} / {min_hash_sum})").first()[0] or 1
    )
    shard_expr = f"pmod(variant, {math.ceil(max_set_size / _SHARD_VARIANTS)}) AS shard"
    return (
        lookup_join(
            _hash_variants(calls),
            candidate_samples.select("sample_id", "sketch"),
            "sample_id",
        )
        .groupBy("sample_id", "sketch", F.expr(shard_expr))
        .agg(F.expr("sort_array(collect_set(variant)) AS variants"))
    )


def _count_shared_variants(
    candidate_pairs: DataFrame, variant_sets: DataFrame
) -> DataFrame:
    """Compute the shared variant count and Jaccard similarity of each candidate pair."""
    shards = variant_sets.select("sample_id", "shard", "variants")
    shards_a, shards_b = (
        shards.toDF(f"sample_id_{side}", "shard", side) for side in "ab"
    )
    size = measure_memory_size(shards)
    with_a = lookup_join(candidate_pairs, shards_a, "sample_id_a", size=size)
    return (
        lookup_join(with_a, shards_b, ["sample_id_b", "shard"], size=size)
        .groupBy("content_a", "content_b", F.expr("size_a + size_b AS sizes"))
        .agg(F.expr("sum(size(array_intersect(a, b))) AS n_shared"))
        .selectExpr("* EXCEPT (sizes)", "n_shared / (sizes - n_shared) AS jaccard")
    )


def find_near_duplicates(calls: DataFrame) -> DataFrame:
    """Find sample pairs whose variant sets have a Jaccard similarity of at least ``MIN_JACCARD``.

    The returned ``n_shared`` and ``jaccard`` values are exact. About 2% of pairs near the threshold
    are missed; pairs with identical sets are always found.
    """
    signatures = materialize(_minhash_signatures(calls))
    sketch_pairs = materialize(_find_candidate_pairs(signatures))
    candidate_sketches = sketch_pairs.selectExpr(
        "explode(array(sketch_a, sketch_b)) AS sketch"
    ).distinct()
    candidate_samples = lookup_join(
        signatures, candidate_sketches, "sketch", "left_semi"
    )
    variant_sets = materialize(_variant_sets(calls, candidate_samples))

    content_hashes = ", ".join(
        f"bit_xor(xxhash64({seed}, variants))" for seed in (1, 2)
    )
    samples = materialize(
        variant_sets.groupBy("sample_id", "sketch").agg(
            F.expr(f"struct({content_hashes}) AS content"),
            F.expr("sum(size(variants)) AS size"),
        )
    )
    representatives = samples.groupBy("sketch", "content", "size").agg(
        F.expr("min(sample_id) AS sample_id")
    )
    candidate_pairs = join_pair_lookup(sketch_pairs, representatives, "sketch").filter(
        "sketch_a != sketch_b OR sample_id_a < sample_id_b"
    )
    near_matches = _count_shared_variants(candidate_pairs, variant_sets).filter(
        f"jaccard >= {MIN_JACCARD}D"
    )
    exact_matches = representatives.selectExpr("content", "content", "size", "1D")
    pairs = join_pair_lookup(
        near_matches.union(exact_matches),
        samples.select("content", "sample_id"),
        "content",
    )
    return pairs.filter(
        "content_a != content_b OR sample_id_a < sample_id_b"
    ).selectExpr(
        "least(sample_id_a, sample_id_b) AS sample_a",
        "greatest(sample_id_a, sample_id_b) AS sample_b",
        "n_shared",
        "jaccard",
    )
