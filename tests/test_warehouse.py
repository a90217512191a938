"""Call ingestion and incremental update tests: reruns, replays and late-arriving data."""

import re
import shutil
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from cohortscan.plans import quality, scans, warehouse, warehouse_sql
from cohortscan.plans.defaults import MYOPIA
from cohortscan.plans.warehouse import AlleleCountStore, CurrentCalls, StudyCopy
from cohortscan.sources.tables import SCHEMAS
from cohortscan.streaming.jobs import stream_call_monitor
from tests.awkward import make_edge_case_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    create_df,
    query_duckdb,
    rows_of,
    utc,
    work_done,
)

VARIANT_ID_PATTERN = r"[^_]+_[0-9]{1,12}_[^_]+_[^_]+"


def list_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def test_ingest_rerun_overwrites_previous_load(spark, awkward, out_dir):
    for _ in range(2):
        report = warehouse.genotype_ingest(
            spark, awkward, table="ingested", out_dir=out_dir
        )
    loaded_counts = report.where("outcome = 'loaded'").select("chrom", "n_calls")
    assert rows_of(spark.table("ingested").groupBy("chrom").count()) == rows_of(
        loaded_counts
    )
    assert [c.name for c in spark.catalog.listColumns("ingested") if c.isPartition] == [
        "chrom"
    ]
    assert {path.name for path in Path(out_dir).glob("*/outcome=*")} == {
        "outcome=loaded",
        "outcome=no_variant",
        "outcome=bad_variant",
    }


def test_ingest_refuses_to_drop_managed_table(spark, biobank):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.genotype_ingest(spark, biobank(), table="precious")
    assert spark.table("precious").count() == 3


def test_ingest_fails_on_missing_required_column(spark, biobank):
    folder = biobank()
    calls = arrow_table("sample_id bigint, a_id string", [(1, "1_1_A_C")])
    pq.write_table(calls, f"{folder}/genotype_calls.parquet")
    with pytest.raises(ValueError, match="no column type"):
        warehouse.genotype_ingest(spark, folder)


def test_incremental_run_merges_only_new_releases(spark, awkward, biobank, out_dir):
    tables = make_edge_case_tables()
    calls = tables["genotype_calls"]
    tables["genotype_calls"] = [call for call in calls if call[-1] < utc(2023, 7, 1)]
    warehouse.incremental_allele_counts(spark, biobank(**tables), out_dir=out_dir)
    store = AlleleCountStore(spark, f"{out_dir}/allele_counts")
    assert list(store.releases()) == ["2022Q4", "2023Q1", "2023Q2"]

    warehouse.incremental_allele_counts(
        spark, awkward, last_release="2023Q4", out_dir=out_dir
    )
    assert list(store.releases())[-1] == "2023Q4"
    ledger = warehouse.incremental_allele_counts(spark, awkward, out_dir=out_dir)
    assert list(store.releases()) == ["2022Q4", "2023Q1", "2023Q2", "2023Q4", "2024Q1"]
    assert_same_rows(
        ledger, query_duckdb(awkward, warehouse_sql.INCREMENTAL_ALLELE_COUNTS)
    )
    totals = rows_of(ledger.groupBy("variant_id").sum("added_cases", "added_controls"))
    schema = "variant_id string, alleles_cases bigint, alleles_controls bigint"
    replay_df = create_df(spark, schema, totals)
    assert not store.merge("2023Q1", store.releases()["2023Q1"], replay_df)
    assert rows_of(store.totals()) == totals


def test_late_arriving_call_does_not_overwrite_newer_call(spark, out_dir):
    def create_calls_df(*calls):
        return create_df(spark, SCHEMAS["genotype_calls"], calls)

    store = CurrentCalls(spark, out_dir)
    newer_df = create_calls_df((1, "v", "het", 9, 30, 2, utc(2024, 1, 2)))
    day_before = utc(2024, 1, 1)
    older_df = create_calls_df(
        (1, "v", "hom", 9, 99, 3, day_before), (1, "w", "hom", 9, None, 3, day_before)
    )
    store.upsert("newer", newer_df)
    store.compact()
    assert store.upsert("older", older_df)
    assert not store.upsert("older", older_df)
    assert store.upsert("older, sent again", older_df)
    assert rows_of(store.read()) == [(1, "v", 1, 30, 2), (1, "w", 2, None, 3)]


def test_current_calls_read_shuffles_only_samples_in_multiple_loads(spark, out_dir):
    def make_calls(sample: int | None, run_id: int, zygosity: str) -> list[tuple]:
        return [
            (sample, f"v{n:02}", zygosity, 9, 30, run_id, utc(2024, 1, 1))
            for n in range(50)
        ]

    store = CurrentCalls(spark, out_dir, buckets=2)
    samples = [*range(40), None]
    initial_calls = [
        call
        for sample in samples
        for zygosity in ("hom", "het")
        for call in make_calls(sample, 1, zygosity)
    ]
    store.upsert(
        "first",
        create_df(
            spark, SCHEMAS["genotype_calls"], initial_calls + make_calls(0, 2, "het")
        ),
    )
    store.upsert(
        "next",
        create_df(
            spark,
            SCHEMAS["genotype_calls"],
            make_calls(1, 1, "") + make_calls(None, 2, ""),
        ),
    )
    with work_done(spark) as metrics:
        actual = rows_of(store.read())
    latest = dict.fromkeys(samples, (2, 30, 1)) | dict.fromkeys([0, None], (1, 30, 2))
    assert actual == [
        (sample, f"v{n:02}", *latest[sample]) for sample in samples for n in range(50)
    ]
    assert 0 < metrics["shuffled_rows"] < len(actual) / 4


def test_rerun_upserts_late_arriving_calls_for_loaded_runs(spark, biobank, out_dir):
    calls = [(1, "v", "het", 9, 30, run_id, utc(2024, 1, run_id)) for run_id in (1, 2)]
    warehouse.latest_calls_upsert(spark, biobank(genotype_calls=calls), out_dir=out_dir)
    calls.append((1, "w", "hom", 9, 30, 1, utc(2024, 1, 1)))
    current = warehouse.latest_calls_upsert(
        spark, biobank(genotype_calls=calls), out_dir=out_dir
    )
    assert rows_of(current) == [(1, "v", 1, 30, 2), (1, "w", 2, 30, 1)]


def test_withdrawal_refresh_excludes_withdrawn_samples_and_is_idempotent(
    spark, awkward, out_dir
):
    report = warehouse.withdrawal_refresh(spark, awkward, out_dir=out_dir)
    withdrawn = query_duckdb(
        awkward, "FROM participants WHERE withdrawn_at IS NOT NULL"
    )["sample_id"]
    for table in ("calls", "listings"):
        stored = pd.concat(
            map(pd.read_parquet, Path(out_dir, table).rglob("*.parquet"))
        )
        assert len(stored) and not stored.sample_id.isin(withdrawn.to_pylist()).any()
    frequencies = StudyCopy(spark, out_dir, MYOPIA).frequencies.read()
    assert report.where("dropped").count() > 0
    assert rows_of(frequencies) == rows_of(
        report.where("NOT dropped").select(*frequencies.columns)
    )

    files_before = list_files(out_dir)
    rerun_report = warehouse.withdrawal_refresh(spark, awkward, out_dir=out_dir)
    assert rerun_report.where("dropped OR freq_cases != old_freq_cases").count() == 0
    assert list_files(out_dir) == files_before


def test_new_withdrawal_rewrites_one_bucket_and_fails_until_stale_files_are_deleted(
    spark, biobank, out_dir
):
    tables = {
        "genotype_calls": [(sample, "v", "het") for sample in range(40)]
        + [(7, "w"), (8, "w")],
        "cohort_members": [(MYOPIA[sample % 2], sample) for sample in range(40)],
    }
    warehouse.withdrawal_refresh(spark, biobank(**tables), buckets=8, out_dir=out_dir)
    buckets_before = set(Path(out_dir).glob("calls/data/*/bucket=*"))
    folder = biobank(**tables, participants=[(7, *[None] * 6, utc(2024, 1, 1))])
    for _ in range(2):
        with pytest.raises(warehouse.ErasureIncomplete) as exc_info:
            warehouse.withdrawal_refresh(spark, folder, buckets=8, out_dir=out_dir)
    assert len(set(Path(out_dir).glob("calls/data/*/bucket=*")) - buckets_before) == 1
    assert len(buckets_before & set(map(Path, exc_info.value.folders))) == 1

    for stale_dir in exc_info.value.folders:
        shutil.rmtree(stale_dir)
    report = warehouse.withdrawal_refresh(spark, folder, buckets=8, out_dir=out_dir)
    assert rows_of(report) == [
        ("v", 0.5, 20, 0.5, 19, 0.5, 0.5, False),
        ("w", 0.025, 20, 0.0, 19, 0.025, 0.025, True),
    ]
    for table in ("calls", "listings"):
        stored = pd.concat(
            map(pd.read_parquet, Path(out_dir, table).rglob("*.parquet"))
        )
        assert set(stored.sample_id) == set(range(40)) - {7}


def test_late_arriving_call_restates_its_release_and_subsequent_totals(
    spark, biobank, out_dir
):
    def run_job(*call_specs: tuple) -> list[tuple]:
        calls = [
            (1, "v", zygosity, 9, 30, 1, utc(2024, month, 1))
            for zygosity, month in call_specs
        ]
        folder = biobank(genotype_calls=calls, cohort_members=[(MYOPIA.cases, 1)])
        return rows_of(
            warehouse.incremental_allele_counts(spark, folder, out_dir=out_dir)
        )

    run_job(("het", 1), ("het", 4))
    restated = [("2024Q1", "v", 3, 0, 3, 0), ("2024Q2", "v", 1, 0, 4, 0)]
    assert run_job(("het", 1), ("het", 4), ("hom", 2)) == restated
    assert rows_of(AlleleCountStore(spark, f"{out_dir}/allele_counts").totals()) == [
        ("v", 4, 0)
    ]
    files_before = list_files(out_dir)
    assert run_job(("het", 1), ("het", 4), ("hom", 2)) == restated
    assert list_files(out_dir) == files_before


def test_reconciliation_detects_corrected_calls_and_retracted_releases(
    spark, biobank, out_dir
):
    def run_job(*call_specs: tuple, reconcile: bool) -> list[tuple]:
        calls = [
            (1, "v", zygosity, 9, 30, 1, utc(2024, month, 1))
            for zygosity, month in call_specs * 2
        ]
        folder = biobank(genotype_calls=calls, cohort_members=[(MYOPIA.cases, 1)])
        job = warehouse.incremental_allele_counts
        return rows_of(job(spark, folder, reconcile=reconcile, out_dir=out_dir))

    initial_rows = run_job(("het", 1), ("het", 4), reconcile=True)
    assert initial_rows == [("2024Q1", "v", 2, 0, 2, 0), ("2024Q2", "v", 2, 0, 4, 0)]
    assert run_job(("het", 4), reconcile=False) == initial_rows
    assert run_job(("hom", 4), reconcile=True) == [("2024Q2", "v", 4, 0, 4, 0)]
    assert rows_of(AlleleCountStore(spark, f"{out_dir}/allele_counts").totals()) == [
        ("v", 4, 0)
    ]
    files_before = list_files(out_dir)
    for reconcile in (False, True):
        run_job(("hom", 4), reconcile=reconcile)
    assert list_files(out_dir) == files_before


def test_new_run_is_appended_without_rewriting_store(spark, biobank, out_dir):
    def upsert_and_count_rows(n_runs: int) -> int:
        calls = [
            (run_id, "v", "het", 9, 30, run_id, utc(2024, 1, 1))
            for run_id in range(n_runs)
        ]
        folder = biobank(genotype_calls=calls)
        assert (
            warehouse.latest_calls_upsert(spark, folder, out_dir=out_dir).count()
            == n_runs
        )
        files = Path(out_dir, "current_calls").rglob("*.parquet")
        return sum(pq.read_metadata(path).num_rows for path in files)

    assert [
        upsert_and_count_rows(20),
        upsert_and_count_rows(21),
        upsert_and_count_rows(21),
    ] == [20, 21, 21]


def test_downstream_jobs_can_read_ingested_table(spark, biobank):
    tables = make_edge_case_tables()
    valid_calls = [
        call
        for call in tables["genotype_calls"]
        if re.fullmatch(VARIANT_ID_PATTERN, call[1] or "")
    ]
    folder = biobank(**tables | {"genotype_calls": valid_calls})
    warehouse.genotype_ingest(spark, folder, table="by_name")
    jobs = (quality.variant_qc, scans.ancestry_stratified_scan, stream_call_monitor)
    expected = [job(spark, folder).toArrow() for job in jobs]
    biobank(**tables | {"genotype_calls": []})
    for job, rows in zip(jobs, expected):
        assert_same_rows(job(spark, folder, genotypes="by_name"), rows)
