"""Test that packing is valid, preserves all tokens, and is about as efficient as serial best fit."""

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortscan.llm.corpus import get_tokenizer_path
from cohortscan.llm.jobs import TOKENIZER, packing_plan
from cohortscan.llm.packing import pack_sequences, assign_pieces_to_sequences
from cohortscan.llm.tokenizing import Tokenizer
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, documents, reference_token_ids
from tests.support import create_df, rows_of


def serial_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(assignments: list[tuple], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for _, length, sequence, offset in sorted(assignments, key=lambda row: row[3]):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def skewed_lengths() -> list[int]:
    rng = random.Random(5)
    return [1 + int(rng.lognormvariate(4, 1)) % 200 for _ in range(6000)] + [37] * 3000


@pytest.mark.parametrize(
    "lengths",
    [skewed_lengths(), [1] * 30_000 + [200, 101, 100, 100], list(range(1, 20))],
    ids=["skewed", "tiny", "one sequence"],
)
def test_packing_is_valid_and_within_one_percent_of_serial_best_fit(spark, lengths):
    pieces_df = create_df(spark, "rank bigint, length int", enumerate(lengths))
    assignments = rows_of(
        assign_pieces_to_sequences(pieces_df, 200, band_sequences=128)
    )
    assert [row[:2] for row in assignments] == list(enumerate(lengths))
    assert count_valid_sequences(assignments, 200) <= 1.01 * serial_best_fit(
        lengths, 200
    )


def test_assigns_best_fit_regardless_of_partitioning(spark):
    pieces_df = create_df(
        spark, "name string, length int", zip("abcde", [6, 7, 8, 3, 2])
    )
    assignments = rows_of(assign_pieces_to_sequences(pieces_df, 10))
    sequence_ids = {name: sequence for name, _, sequence, _ in assignments}
    assert (sequence_ids["d"], sequence_ids["e"]) == (
        sequence_ids["b"],
        sequence_ids["c"],
    )
    assert (
        rows_of(assign_pieces_to_sequences(pieces_df.repartition(4), 10)) == assignments
    )


def test_packs_all_documents_and_splits_only_oversized_ones(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    tokenizer = Tokenizer(spark, get_tokenizer_path(TOKENIZER), 0)
    actual = Counter()
    for sequence in pack_sequences(documents(spark, rows), tokenizer, 64).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 64
        for offset, length, doc_id, piece in sequence.pieces:
            actual[doc_id, piece, *ids[offset : offset + length]] += 1
    expected = Counter()
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids.append(0)
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[doc_id, piece, *ids[max(end - 64, 0) : end]] += 1
    assert actual == expected


def test_preserves_map_column(spark):
    pieces_df = create_df(spark, "length int", [(4,)]).selectExpr(
        "*", "array(map('a', 1)) AS `my tags`"
    )
    assert rows_of(assign_pieces_to_sequences(pieces_df, 10)) == [(4, [{"a": 1}], 1, 0)]


def test_empty_input_returns_no_pieces(spark):
    assert packing_plan(documents(spark, [])).count() == 0


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        assign_pieces_to_sequences(create_df(spark, "length int", [(length,)]), 10)
