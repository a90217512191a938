"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortscan.llm.corpus import get_tokenizer_path
from cohortscan.llm.jobs import TOKENIZER
from cohortscan.operators.joins import BROADCAST_SETTING
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    reference_token_ids,
    make_prose,
)
from tests.support import arrow_table, physical_plan

CORPUS_SCHEMA = f"{DOCUMENTS_SCHEMA}, kept string, row int, key int"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_corpus(corpus_dir, docs: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(arrow_table(CORPUS_SCHEMA, docs), corpus_dir / "documents.parquet")
    pq.write_table(arrow_table(LABELS_SCHEMA, labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, out_dir):
    clean = {n: make_prose(n, 60 + 5 * n) for n in range(80)} | {
        80: LONG_TEXT,
        None: make_prose(81, 70),
    }
    low_quality = {
        100: None,
        101: "",
        102: "la " * 50,
        103: make_prose(1, 80).replace(" ", "$$$ "),
    }
    # 'Blockhead' is a placeholder for toxic language.
    toxic = {200 + n: f"{make_prose(200 + n, 60 + 9 * n)} blockhead" for n in range(40)}
    duplicates = [(300, f"{LONG_TEXT} postscript"), (301, clean[3]), (4, clean[4])]
    rows = [*clean.items(), *low_quality.items(), *toxic.items(), *duplicates]
    labels = [(n, 1, 0) for n in range(60)] + [(200 + n, 1, 1) for n in range(30)]
    labels += [(102, 0, None), (103, 0, 0), (70, None, None)]
    corpus_dir = write_corpus(
        tmp_path, [(*row, "en", None, "no") for row in rows], labels
    )

    sequences = corpus_pipeline.run(spark, corpus_dir, out_dir).collect()
    stage_outputs = [
        pq.read_table(f"{out_dir}/{name}") for name, _ in corpus_pipeline.STAGES[:3]
    ]
    assert all(
        table.schema.names == arrow_table(CORPUS_SCHEMA, []).schema.names
        for table in stage_outputs
    )
    assert [set(table["doc_id"].to_pylist()) for table in stage_outputs] == [
        {*clean, *toxic, 300, 301},
        {*clean, 300, 301},
        set(clean),
    ]
    pieces_by_doc = {n: {} for n in clean}
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 2048
        for offset, length, doc_id, piece in sequence.pieces:
            assert piece not in pieces_by_doc[doc_id]
            pieces_by_doc[doc_id][piece] = ids[offset : offset + length]
    reassembled_ids = [
        sum(map(pieces.get, sorted(pieces)), []) for pieces in pieces_by_doc.values()
    ]
    assert reassembled_ids == [
        [*token_ids, 0] for token_ids in reference_token_ids(clean.values())
    ]
    decode = Tokenizer.from_file(get_tokenizer_path(TOKENIZER)).decode
    assert [decode(ids[:-1]) for ids in reassembled_ids] == list(clean.values())


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.quality_rules, corpus_pipeline.near_duplicates]
)
def test_filter_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, tmp_path, configure, stage
):
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(n, make_prose(n, 100)) for n in range(30)] + [
        (30, None),
        (30, None),
        (31, ""),
    ]
    docs = spark.read.parquet(f"{write_corpus(tmp_path, rows, [])}/documents.parquet")
    filtered_df = stage(spark, docs, str(tmp_path))
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and filtered_df.inputFiles() == docs.inputFiles()
    )
    expected_count = 30 + (stage is corpus_pipeline.near_duplicates)
    assert [row[:2] for row in filtered_df.collect()] == rows[:expected_count]


def test_resumes_after_completed_stage(spark, tmp_path, out_dir):
    stage_dir = tmp_path / "quality_classifier"
    stage_dir.mkdir()
    rows = [
        (1, "too short for the rules"),
        (2, "too short for the rules"),
        (3, make_prose(3, 50)),
    ]
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, rows), stage_dir / "part.parquet")
    arguments = [str(tmp_path), out_dir, "--after", str(stage_dir)]
    with pytest.raises(ValueError, match="not the whole result"):
        corpus_pipeline.main(arguments)

    (stage_dir / "_SUCCESS").touch()
    corpus_pipeline.main(arguments)
    (pieces,) = pq.read_table(f"{out_dir}/best_fit_packing")["pieces"].to_pylist()
    assert sorted(piece["doc_id"] for piece in pieces) == [1, 3]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
