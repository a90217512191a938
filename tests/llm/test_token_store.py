"""Test that token stores round-trip data losslessly."""

from collections import Counter

import numpy as np
import pytest
import zstandard

from cohortscan.llm import token_store
from cohortscan.llm.corpus import get_tokenizer_path
from cohortscan.llm.jobs import TOKENIZER
from cohortscan.llm.planes import compress_planes, decompress_planes
from cohortscan.llm.tokenizing import Tokenizer
from cohortscan.sources.task_files import open_file
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_prose,
)


def test_planes_hold_one_bit_or_byte_of_every_id():
    ids = np.array([0x0101, 0x0002, 0x8003], "<u2")
    assert list(map(zstandard.decompress, compress_planes(ids))) == [
        b"\1\2\3",
        b"\1\0\x80",
    ]
    bits = [zstandard.decompress(frame)[0] >> 5 for frame in compress_planes(ids, 1)]
    assert bits == [0b101, 0b011, *[0] * 6, 0b100, *[0] * 6, 0b001]
    for plane_bits in (1, 8):
        assert (
            decompress_planes(compress_planes(ids, plane_bits), 3, plane_bits) == ids
        ).all()


@pytest.mark.parametrize("plane_bits, end_id", [(8, 2), (1, 70_000)])
def test_round_trip_in_doc_id_order(spark, out_dir, scattered, plane_bits, end_id):
    rows = [(50 - 7 * n, text) for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])]
    rows += [(None, "no id"), (3, "twice"), (3, "twice"), (3, "same id")]
    tokenizer = Tokenizer(spark, get_tokenizer_path(TOKENIZER), end_id)
    layout = token_store.ShardLayout(chunk_tokens=1001, plane_bits=plane_bits)
    token_store.write_tokens(documents(spark, rows), out_dir, tokenizer, layout)

    stored_rows = sorted(
        token_store.read_tokens(spark, out_dir).collect(), key=lambda row: row.start
    )
    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    doc_ids, texts = zip(*rows)
    expected = (
        (doc_id, (*ids, end_id))
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    )
    assert Counter(zip((row.doc_id for row in stored_rows), token_ids)) == Counter(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(n for n in doc_ids if n is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *map(len, token_ids[:-1])]
    ).tolist()
    assert token_store.read_manifest(spark, out_dir).count() > 1


def test_shard_is_compressed_and_supports_random_access(spark, out_dir, tmp_path):
    text = make_prose(1, 5000)
    tokenizer = Tokenizer(spark, get_tokenizer_path(TOKENIZER), 2)
    docs = documents(spark, [(1, text)])
    token_store.write_tokens(
        docs, out_dir, tokenizer, token_store.ShardLayout(chunk_tokens=4096)
    )
    ids = [*reference_token_ids([text])[0], 2]
    manifest_entry = token_store.read_manifest(spark, out_dir).first()
    assert manifest_entry.n_bytes < 2 * len(ids)
    with open_file(token_store.get_shard_path(out_dir, manifest_entry.shard)) as source:
        reader = token_store.ShardReader(source)
        for start, stop in [
            (0, 1),
            (4095, 4097),
            (4096, 8192),
            (len(ids) - 1, len(ids)),
        ]:
            assert reader.tokens(start, stop).tolist() == ids[start:stop]
        (tmp_path / "cut").write_bytes(source.read_at(100, 0))
    with open_file(str(tmp_path / "cut")) as source, pytest.raises(ValueError):
        token_store.ShardReader(source)
    with pytest.raises(FileExistsError):
        token_store.write_tokens(docs, out_dir, tokenizer)


def test_empty_input_writes_empty_store(spark, out_dir):
    tokenizer = Tokenizer(spark, get_tokenizer_path(TOKENIZER), 2)
    token_store.write_tokens(documents(spark, []), out_dir, tokenizer)
    assert token_store.read_tokens(spark, out_dir).count() == 0
