"""Test the distributed separator scan against a sequential scan of each file."""

import numpy as np
import pytest

from cohortscan.llm import token_counts
from tests.support import rows_of

END = 9


def reference_chunks(file_name: str, ids: list[int]) -> list[tuple]:
    chunks, start = [], 0
    for position, token_id in enumerate(ids):
        if token_id == END:
            chunks.append((file_name, len(chunks), start, position - start, True))
            start = position + 1
    return chunks + [(file_name, len(chunks), start, len(ids) - start, False)] * (
        start < len(ids)
    )


@pytest.mark.parametrize("id_bytes, block_tokens", [(2, 1), (4, 7), (2, 1 << 20)])
def test_counts_match_sequential_scan(
    spark, tmp_path, monkeypatch, id_bytes, block_tokens
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_STRETCH", 3)
    files = {
        "random": [*np.random.default_rng(1).integers(0, 12, 300).tolist(), END],
        "only separators": [END] * 8,
        "one-long": [END, *[END << 8] * 200, END, 3],
        "no-separator": [1] * 21,
        "at-block-ends": [1, 1, 1, 1, 1, 1, END] * 3,
        "empty": [],
    }
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    counts_df = token_counts.count_tokens(
        spark, str(tmp_path), END, id_bytes, block_tokens
    )
    actual = [(path.rpartition("/")[2], *rest) for path, *rest in rows_of(counts_df)]
    assert actual == sorted(
        row for name, ids in files.items() for row in reference_chunks(name, ids)
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert token_counts.count_tokens(spark, str(tmp_path), END).count() == 0


def test_rejects_truncated_file_and_out_of_range_separator(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\x09\x00\x01")
    with pytest.raises(Exception, match="whole ids"):
        token_counts.count_tokens(spark, str(tmp_path), END)
    with pytest.raises(ValueError):
        token_counts.count_tokens(spark, str(tmp_path), 1 << 16)
