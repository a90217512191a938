"""Test that operators that write files or accumulate across passes are correct under task retries."""

import pyarrow.parquet as pq

from tests.failing_tasks import count_recovered_failures
from tests.llm import test_jobs, test_whitening
from tests.support import data_dir


def check_jobs(spark, folder: str) -> None:
    columns = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pydict()
    texts = dict(zip(columns["doc_id"], columns["text"]))
    test_jobs.test_stored_tokens(spark, folder, texts)
    test_jobs.test_a_tenth_is_held_out_of_the_language_model(spark, folder, texts)
    test_whitening.test_odd_rows_take_no_part_and_a_large_offset_costs_nothing(spark)


def test_jobs_recover_from_task_failures():
    assert count_recovered_failures(check_jobs, data_dir("sf0.001")) >= 10
