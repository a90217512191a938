"""Tests for exactly-once stream processing across micro-batches, restarts and crashes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortscan import ScanOptions
from cohortscan.plans.defaults import INSOMNIA
from cohortscan.sources.stored import StoredTable
from cohortscan.sources.tables import SCHEMAS
from cohortscan.streaming import jobs, jobs_sql
from cohortscan.streaming.delivery import start_upsert_stream
from cohortscan.streaming.updates import daily_call_quality
from tests.support import arrow_table, assert_same_rows, query_duckdb, rows_of, utc


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to a table and returns the biobank folder."""

    def add_file(table_name: str, *rows: tuple) -> str:
        folder = tmp_path / "biobank" / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        file_index = len(list(folder.iterdir()))
        pq.write_table(arrow_table(SCHEMAS[table_name], rows), tmp_path / "arriving")
        (tmp_path / "arriving").rename(folder / f"{file_index}.parquet")
        return str(folder.parent)

    return add_file


def test_batch_upserts_only_changed_variants(spark, deliver, out_dir):
    deliver(
        "cohort_members",
        *((INSOMNIA[sample_id % 2], sample_id) for sample_id in range(10)),
    )
    deliver("genotype_calls", (0, "a", "het"), (1, "a", "het"), (0, "b", "hom"))
    folder = deliver(
        "genotype_calls", (3, "b", None), (99, "a", "hom"), (3, None, "het")
    )
    result_df = jobs.stream_study(spark, folder, batches=2, out_dir=out_dir)
    assert [row[:4] for row in rows_of(result_df)] == [
        ("a", 0.1, 5, 0.1),
        ("b", 0.2, 5, 0.1),
    ]

    deliver("genotype_calls", (2, "a", "hom"))
    result_df = jobs.stream_study(spark, folder, batches=2, out_dir=out_dir)
    assert [row[:4] for row in rows_of(result_df)] == [
        ("a", 0.3, 5, 0.1),
        ("b", 0.2, 5, 0.1),
    ]
    table = StoredTable(spark, f"{out_dir}/study_results")
    assert table.loads() == ["batch 0", "batch 1", "batch 2"]
    assert table.history().count() == 3
    assert not Path(out_dir, "study_results/inbox").exists()

    with pytest.raises(ValueError, match="other test"):
        jobs.stream_study(
            spark, folder, options=ScanOptions(test="lrt"), out_dir=out_dir
        )


def call(n: int) -> tuple:
    return (n % 2, "v", "het", 10, 99, n, utc(2024, 1, 1))


# Job -> (source table, factory for the n-th row, total expression, expected total for rows 0-3).
STREAMING_JOB_CASES = {
    jobs.stream_study: ("genotype_calls", call, "freq_cases + freq_controls", 2),
    jobs.stream_call_monitor: ("genotype_calls", call, "n_calls", 4),
    jobs.stream_cohort_sizes: ("cohort_members", lambda n: ("a", n), "n_members", 4),
    jobs.stream_summary_scan: (
        "freq_summaries",
        lambda n: (n, "gout", "north", f"v{n}", 0.3, 9, 0.2, 9, None, utc(2024, 1, 1)),
        "sum(summary_id)",
        6,
    ),
}


@pytest.mark.parametrize("files_at_start", [0, 1, 2])
@pytest.mark.parametrize("job", STREAMING_JOB_CASES)
def test_stream_ingests_new_files_regardless_of_initial_file_count(
    spark, deliver, tmp_path, out_dir, job, files_at_start
):
    table_name, make_row, total_expr, expected = STREAMING_JOB_CASES[job]
    folder = str(tmp_path / "biobank")
    Path(folder, f"{table_name}.parquet").mkdir(parents=True)
    if job is jobs.stream_study:
        deliver("cohort_members", *zip(INSOMNIA, (0, 1)))
    for row_indices in (range(files_at_start), range(files_at_start, 4)):
        for n in row_indices:
            deliver(table_name, make_row(n))
        result_df = job(spark, folder, out_dir=out_dir)
    assert rows_of(result_df.selectExpr(total_expr)) == [(expected,)]


def test_rejects_modified_single_file_source(spark, biobank, out_dir):
    jobs.stream_call_monitor(spark, biobank(genotype_calls=[call(0)]), out_dir=out_dir)
    with pytest.raises(ValueError, match="other source content"):
        jobs.stream_call_monitor(
            spark, biobank(genotype_calls=[call(0), call(1)]), out_dir=out_dir
        )


def test_out_of_order_revision_does_not_overwrite_newer_revision(
    spark, deliver, out_dir
):
    def make_revision(
        summary_id: int, variant_id: str, freq_cases: float, day: int
    ) -> tuple:
        arm_stats = (freq_cases, 100, 0.2, 100)
        return (
            summary_id,
            "gout",
            "north",
            variant_id,
            *arm_stats,
            None,
            utc(2024, 1, day),
        )

    deliver("freq_summaries", make_revision(1, "a", 0.3, 20))
    folder = deliver("freq_summaries", make_revision(2, "b", 0.3, 1))
    jobs.stream_summary_scan(spark, folder, batches=1, out_dir=out_dir)
    deliver(
        "freq_summaries", make_revision(3, "a", 0.1, 19), make_revision(4, "b", -9.0, 1)
    )
    result_df = jobs.stream_summary_scan(spark, folder, batches=1, out_dir=out_dir)
    assert rows_of(result_df.selectExpr("variant_id", "summary_id", "beta > 0")) == [
        ("a", 1, True),
        ("b", 4, None),
    ]


def test_running_monitor_updates_daily_aggregates_with_late_data(
    spark, deliver, out_dir
):
    def make_call(depth: int | None, *timestamp_parts: int) -> tuple:
        return (1, "a", "het", depth, 99, 1, utc(*timestamp_parts))

    folder = deliver(
        "genotype_calls", make_call(10, 2023, 1, 1, 23, 59), make_call(None, 2024, 6, 1)
    )
    path = f"{folder}/genotype_calls.parquet"
    calls_df = spark.readStream.schema(SCHEMAS["genotype_calls"]).parquet(path)
    daily_table = StoredTable(spark, out_dir, keys=["call_day"])
    query = start_upsert_stream(
        daily_call_quality(calls_df), daily_table, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        deliver("genotype_calls", make_call(20, 2023, 1, 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(daily_table.read().select("call_day", "n_calls", "mean_depth")) == [
        (date(2023, 1, 1), 2, 15.0),
        (date(2024, 6, 1), 1, None),
    ]


@pytest.mark.parametrize("after_saving", [False, True])
def test_recovers_from_batch_crash_without_data_loss_or_duplicates(
    spark, awkward, out_dir, monkeypatch, after_saving
):
    original_upsert = StoredTable.upsert

    def crash_in_second_batch(table, load, rows):
        if load != "batch 1":
            return original_upsert(table, load, rows)
        if after_saving:
            original_upsert(table, load, rows)
        raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "upsert", crash_in_second_batch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            jobs.stream_cohort_sizes(spark, awkward, out_dir=out_dir)

    sizes_df = jobs.stream_cohort_sizes(spark, awkward, out_dir=out_dir)
    assert_same_rows(sizes_df, query_duckdb(awkward, jobs_sql.STREAM_COHORT_SIZES))
    assert StoredTable(spark, f"{out_dir}/members").loads() == [
        "batch 0",
        "batch 1",
        "batch 2",
    ]
