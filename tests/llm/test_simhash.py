"""Test SimHash against its definition and the block search against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from cohortscan.llm import simhash
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    lowercase_ascii,
    make_prose,
    split_words,
)
from tests.support import create_df, rows_of


def fingerprint(text: str | None, width: int) -> int:
    words = split_words(lowercase_ascii(text))
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference(spark, width):
    texts = [*EDGE_CASE_TEXTS, "four words tie bits", LONG_TEXT, ""]
    actual = rows_of(
        simhash.compute_fingerprints(documents(spark, enumerate(texts)), width)
    )
    assert [row[2] % (1 << 64) for row in actual] == [
        fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize("n_prints", [0, 10**8, 10**11])
def test_pairs_within_hamming_threshold_share_blocking_key(n_prints):
    masks = simhash.build_block_masks(n_prints, 3)
    assert n_prints >> min(mask.bit_count() for mask in masks) <= 256
    for bits in combinations(range(64), 3):
        flipped_bits = sum(1 << bit for bit in bits)
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_groups_match_brute_force(spark, tile_rows):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(250):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flipped_bits)
    fingerprints += [rng.getrandbits(14) for _ in range(60)] + [fingerprints[0]] * 150
    pairs = combinations(enumerate(fingerprints), 2)
    edges = ((i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= 3)
    components = reference_components(len(fingerprints), edges)

    rows = [(n, 0, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)]
    fingerprints_df = create_df(
        spark, "doc_id bigint, text_hash bigint, fingerprint bigint", rows
    )
    result_df = simhash.group_fingerprints(fingerprints_df, 3, tile_rows).select(
        "doc_id", "component_id", "kept"
    )
    assert rows_of(result_df) == [
        (n, min(members), n == min(members)) for n, members in enumerate(components)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = make_prose(1, 4000)
    other_text = make_prose(2, 300)
    unique_rows = [
        (4, long_text),
        (6, other_text),
        (7, ""),
        (None, make_prose(3, 50)),
        (4, make_prose(4, 50)),
    ]
    duplicate_rows = [
        (5, long_text + " postscript"),
        (None, long_text),
        (6, other_text),
        (9, other_text.swapcase().lower()),
    ]
    duplicate_rows += [(8, None), (None, make_prose(3, 50))]
    docs = documents(spark, duplicate_rows + unique_rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(rows_of(deduplicated_df.select("doc_id", "text"))) == Counter(
        unique_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0
