"""End-to-end study tests: computed counts, output files and input validation."""

import csv
import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from cohortscan import (
    Biobank,
    CohortError,
    CohortPair,
    ScanOptions,
    Thinning,
    arms_from_ids,
    associate,
    frequency_table,
)
from cohortscan.plans import studies, studies_sql
from cohortscan.plans.cohorts import study_from_stored_counts
from cohortscan.plans.defaults import GOUT, MIGRAINE, MYOPIA
from cohortscan.plans.studies import WORK_UNITS, ResumableStudy
from cohortscan.plans.summaries import results_csv_export
from cohortscan.sources.results_csv import HEADER
from cohortscan.sources.stored import StoredTable
from tests.support import assert_same_rows, data_dir, create_df, query_duckdb, rows_of

CALLS = [
    *[(1, "1_100_A_G", "hom"), (2, "1_100_A_G", "het"), (5, "1_100_A_G", "het")],
    (9, "1_100_A_G", "hom"),
    *[(1, "2_50_C_T", "het"), (3, "2_50_C_T", None), (6, "2_50_C_T", "hom")],
    *[(4, "10_20_G_A", "HOM"), (7, "10_20_G_A", "hom"), (8, "10_20_G_A", "het")],
    *[(2, "X_5_T_C", "hom"), (5, "X_5_T_C", "hom")],
    (1, "3_7_A_C", "het"),
    *[(2, None, "hom"), (6, None, "het")],
    *[(1, "4_4_A_C", "hom")] * 5,
    (5, "4_4_A_C", "het"),
]
SMALL_TABLES = {
    "genotype_calls": CALLS,
    "cohorts": [
        ("myopia_cases", "Myopia", ["exomes"]),
        ("myopia_controls", "Normal sight", ["exomes"]),
        ("elsewhere", "Elsewhere", ["exomes", "pilot"]),
        ("nobody", "Nobody", ["exomes"]),
    ],
    "cohort_members": [
        *(("myopia_cases", sample) for sample in (1, 2, 3, 4, 4, None)),
        *(("myopia_controls", sample) for sample in (5, 6, 7, 8)),
        ("elsewhere", 9),
        ("nobody", None),
    ],
}
EXPECTED_FREQUENCIES = [
    ("10_20_G_A", 0.125, 4, 0.375, 4),
    ("1_100_A_G", 0.375, 4, 0.125, 4),
    ("2_50_C_T", 0.25, 4, 0.25, 4),
    ("4_4_A_C", 1.25, 4, 0.125, 4),
    ("X_5_T_C", 0.25, 4, 0.25, 4),
]


def read_csv_rows(path: str | Path) -> list[list[str]]:
    header, *lines = Path(path).read_text().splitlines()
    assert header == HEADER
    return list(csv.reader(lines))


def test_frequency_table_matches_hand_computed_values(spark, biobank):
    assert (
        rows_of(studies.allele_frequencies(spark, biobank(**SMALL_TABLES)))
        == EXPECTED_FREQUENCIES
    )


def test_handles_string_ids_overlapping_arms_and_single_arm_variants(spark):
    calls = create_df(
        spark, "sample_id string, a_id string, type string", [("a", "v"), ("b", "w")]
    )
    cases = create_df(spark, "sample_id string", [("a",), ("b",), ("b",)])
    arms = arms_from_ids(cases, create_df(spark, "sample_id string", [("b",)]))
    assert rows_of(frequency_table(calls, arms, carried_in="either")) == [
        ("v", 0.25, 2, 0.0, 1),
        ("w", 0.25, 2, 0.5, 1),
    ]


@pytest.mark.parametrize(
    ("controls", "reason"),
    [("elsewhere", "databases"), ("nobody", "empty"), ("typo", "unknown")],
)
def test_invalid_cohorts_fail_before_writing_output(
    spark, biobank, out_dir, controls, reason
):
    cohorts = CohortPair("myopia_cases", controls)
    with pytest.raises(CohortError, match=reason):
        studies.study_with_report(
            spark, biobank(**SMALL_TABLES), cohorts=cohorts, out_dir=out_dir
        )
    assert not Path(out_dir).exists()


def test_study_writes_part_files_and_merged_csv_without_overwriting(
    spark, biobank, out_dir
):
    folder = biobank(**SMALL_TABLES)
    results = studies.case_control_study(
        spark, folder, out_name="eyes", out_dir=out_dir
    )
    beta, se, log10p = results.where("variant_id = '1_100_A_G'").first()[5:]
    assert (beta, se, log10p) == approx((1.55869128, 1.43693534, 0.55589288))

    csv_rows = {row[0]: row[1:] for row in read_csv_rows(f"{out_dir}/eyes.csv")}
    formatted_stats = [str(np.float32(value)) for value in (beta, se, log10p)]
    assert csv_rows["1_100_A_G"] == ["0.375", "4", "0.125", "4", *formatted_stats]
    assert csv_rows["4_4_A_C"][4:] == ["NaN"] * 3
    parts = "".join(
        part.read_text() for part in sorted(Path(out_dir).glob("eyes.parts/part-*"))
    )
    assert f"{HEADER}\n{parts}" == Path(out_dir, "eyes.csv").read_text()

    with pytest.raises(FileExistsError):
        studies.case_control_study(spark, folder, out_name="eyes", out_dir=out_dir)


@pytest.mark.parametrize("name", ["_draft", ".draft", "take[2]"])
def test_rejects_output_names_spark_cannot_read(spark, biobank, out_dir, name):
    with pytest.raises(ValueError, match="Spark would"):
        studies.study_with_report(
            spark, biobank(**SMALL_TABLES), out_name=name, out_dir=out_dir
        )


def test_reads_genotypes_from_cohort_database(spark, biobank):
    folder = biobank(**SMALL_TABLES | {"genotype_calls": []})
    spark.sql("CREATE DATABASE exomes")
    calls = create_df(spark, "sample_id bigint, a_id string, type string", CALLS)
    calls.write.saveAsTable("exomes.release_two")
    calls.drop("type").createTempView("without_type")
    actual = studies.allele_frequencies(spark, folder, genotypes="release_two")
    assert rows_of(actual) == EXPECTED_FREQUENCIES
    with pytest.raises(ValueError, match="no column type"):
        studies.allele_frequencies(spark, folder, genotypes="without_type")


def test_legacy_firth_study_matches_association_on_frequency_table(
    spark, awkward, out_dir
):
    results = studies.case_control_study_firth_compat(spark, awkward, out_dir=out_dir)
    frequencies = studies.allele_frequencies(spark, awkward, cohorts=GOUT)
    expected = associate(frequencies, ScanOptions(firth=True, compat=True)).select(
        *results.columns
    )
    assert_same_rows(results, expected.toArrow())
    assert (
        len(read_csv_rows(f"{out_dir}/association_results.csv")) == expected.count() > 0
    )


@pytest.mark.parametrize("n", [150, 10_000])
def test_report_contains_all_signals_and_sampled_variants_in_genomic_order(
    spark, out_dir, n
):
    folder = data_dir("sf0.01")
    report_df = studies.study_with_report(
        spark, folder, thinning=Thinning(n), out_dir=out_dir
    )
    report = report_df.toPandas()
    plottable = (
        query_duckdb(folder, studies_sql.PLOTTABLE_RESULTS)
        .to_pandas()
        .set_index("variant_id")
    )
    n_signals = (plottable.log10p > 1.3).sum()

    assert report.variant_id.is_unique
    assert len(report) == min(n_signals + n, len(plottable))
    assert (report.log10p > 1.3).sum() == n_signals
    assert set(report.title) == {"Myopia vs Normal sight"}
    expected = plottable.loc[report.variant_id]
    np.testing.assert_allclose(report[plottable.columns], expected, atol=1e-7)
    stored = pq.read_table(f"{out_dir}/association_results.manhattan").to_pandas()
    assert list(zip(stored.chrom, stored.bp)) == sorted(zip(report.chrom, report.bp))


def test_qc_filtered_study_reports_member_and_call_exclusion_counts(
    spark, biobank, out_dir
):
    valid_fields = ("het", 10, 20)
    folder = biobank(
        participants=[(1,), (2,), (3,), (4, *[None] * 6, 0)],
        cohort_members=[
            *((MYOPIA.cases, sample) for sample in (1, 3, 4, 5)),
            *((MYOPIA.controls, sample) for sample in (2, 3)),
        ],
        genotype_calls=[
            *((sample, "1_1_A_C", *valid_fields) for sample in (1, 1, 2, 3, 4, 5, 6)),
            *[
                (1, None, *valid_fields),
                (1, "1_1_A_C", "hom", 9, 0),
                (2, "1_1_A_C", "hom", 10, None),
            ],
        ],
    )
    results = studies.qc_filtered_study(
        spark, folder, out_name="clean", out_dir=out_dir
    )
    assert [row[:5] for row in rows_of(results)] == [("1_1_A_C", 0.5, 1, 0.5, 1)]
    assert len(read_csv_rows(f"{out_dir}/clean.csv")) == 1
    counts = {
        row[:2]: row[2]
        for row in rows_of(spark.read.parquet(f"{out_dir}/clean.exclusions"))
    }
    member_counts = {"in_both_arms": 1, "no_participant_row": 1, "withdrawn": 1}
    call_counts = member_counts | {
        "no_variant": 1,
        "low_depth": 1,
        "low_quality": 1,
        "kept": 3,
    }
    assert counts == {
        **{("members", rule): n for rule, n in (member_counts | {"kept": 2}).items()},
        **{("calls", rule): n for rule, n in call_counts.items()},
    }


def test_ingest_qc_study_loads_filters_and_analyzes_raw_calls(spark, biobank, out_dir):
    calls = [
        (sample, "1_1_A_C", "het", 9, 19 if sample < 2 else 20) for sample in range(20)
    ]
    calls += [
        (sample, "1_2_A_C", "het", 9, 19 if sample < 3 else 20) for sample in range(20)
    ]
    calls += [(sample, "2_1_A_C", "het", 9, 50) for sample in (0, 0, 1, 2, 4)]
    calls += [(20, "2_1_A_C", "hom", 9, 50), (0, "broken", "hom", 9, 50), (1, None)]
    members = [(MYOPIA[sample % 2], sample) for sample in range(23)] + [
        (MYOPIA.cases, 19)
    ]
    folder = biobank(
        genotype_calls=calls, cohort_members=members, cohorts=SMALL_TABLES["cohorts"]
    )
    results = studies.ingest_qc_study(
        spark, folder, table="raw", cohorts=MYOPIA, out_dir=out_dir
    )
    assert [row[:5] for row in rows_of(results)] == [
        ("1_1_A_C", 0.5, 10, 0.5, 9),
        ("2_1_A_C", 3 / 20, 10, 1 / 18, 9),
    ]
    assert spark.table("raw").count() == len(calls) - 2
    assert rows_of(spark.read.parquet(f"{out_dir}/association_results.exclusions")) == [
        (20, "heterozygosity", None),
        (None, "low_quality", "1_2_A_C"),
    ]
    assert len(read_csv_rows(f"{out_dir}/association_results.csv")) == 2


def test_rejects_stale_stored_counts(spark, biobank, out_dir):
    def run_study(cohorts: CohortPair = MYOPIA, **overrides) -> list[tuple]:
        folder = biobank(**SMALL_TABLES | overrides)
        results = study_from_stored_counts(
            spark, folder, cohorts=cohorts, out_dir=out_dir
        )
        return [row[:5] for row in rows_of(results)]

    assert run_study() == EXPECTED_FREQUENCIES
    assert (
        run_study(cohort_members=[*SMALL_TABLES["cohort_members"], ("elsewhere", 1)])
        == EXPECTED_FREQUENCIES
    )
    call_overrides = [
        {"genotype_calls": rows}
        for rows in (CALLS * 2, CALLS[1:], CALLS[1:] + CALLS[-1:])
    ]
    for overrides in (
        {"cohort_members": SMALL_TABLES["cohort_members"][1:]},
        *call_overrides,
    ):
        with pytest.raises(ValueError, match="out of date"):
            run_study(**overrides)
    with pytest.raises(CohortError, match="empty"):
        run_study(CohortPair(MYOPIA.cases, "nobody"))


def test_csv_export_round_trips_ids_with_one_line_per_record(spark, biobank, out_dir):
    ids = [
        "a,b",
        'say "x"',
        "two\nlines",
        "cr\r\n",
        "%0A",
        "%250D",
        "100%",
        "%\n",
        " pad ",
        "\\n",
    ]
    rows = [
        (n, "t", f"s{n % 2}", variant_id, 0.3, 9, 0.2, 9)
        for n, variant_id in enumerate(ids)
    ]
    exported = results_csv_export(spark, biobank(freq_summaries=rows), out_dir=out_dir)
    assert rows_of(exported.select("variant_id")) == sorted(zip(ids))
    assert [len(read_csv_rows(path)) for path in Path(out_dir).glob("*.csv")] == [5, 5]


def test_writes_one_file_per_accepted_request(spark, awkward, out_dir, caplog):
    results = studies.requested_studies(spark, awkward, out_dir=out_dir)
    row_counts = dict(results.groupBy("request_id").count().collect())
    verdicts = spark.read.parquet(f"{out_dir}/verdicts").collect()
    accepted = [request for request in verdicts if request.verdict == "ok"]
    assert [request.out_name for request in accepted].count("same") == 2
    assert {
        path.stem: len(read_csv_rows(path)) for path in Path(out_dir).glob("*.csv")
    } == {request.file: row_counts.get(request.request_id, 0) for request in accepted}
    assert caplog.text.count("rejected") == len(verdicts) - len(accepted) > 0


def test_each_request_reads_its_specified_genotype_table(spark, biobank, out_dir):
    table_names = [None, "release_two", "not_offered"]
    folder = biobank(
        genotype_calls=[(1, "v", "het"), (3, "v", "het")],
        cohorts=[("ill", "Ill", ["db"]), ("well", "Well", ["db"])],
        cohort_members=[("ill", 1), ("ill", 2), ("well", 3), ("well", 4)],
        study_requests=[(n, "ill", "well", name) for n, name in enumerate(table_names)],
    )
    new_calls = (
        Biobank(spark, folder)
        .calls()
        .selectExpr("sample_id", "'w' AS a_id", "'hom' AS type")
    )
    for name in table_names[1:]:
        new_calls.write.parquet(f"{folder}/{name}.parquet")
    allowed_tables = ["release_two", "absent_and_unused"]
    results = studies.requested_studies(
        spark, folder, other_tables=allowed_tables, out_dir=out_dir
    )
    actual = results.select("request_id", "variant_id", "freq_cases").collect()
    assert sorted(map(tuple, actual)) == [(0, "v", 0.25), (1, "w", 0.5)]
    verdicts = studies.study_request_validation(
        spark, folder, other_tables=allowed_tables
    )
    assert [row.verdict for row in sorted(verdicts.collect())] == [
        "ok",
        "ok",
        "unknown_table",
    ]


def test_restart_skips_committed_chromosomes_and_reruns_uncommitted_ones(
    spark, awkward, out_dir
):
    first_run = ResumableStudy(Biobank(spark, awkward), out_dir, MIGRAINE)
    first_run.advance(units_per_scan=3, max_units=2)
    # Simulate a crash just before the second commit: chromosome 2 has files but no commit record.
    commits = sorted(Path(out_dir).glob("results/commits/*.json"))
    commits[1].unlink()
    committed_dir = Path(
        out_dir, "results/data", *json.loads(commits[0].read_text())["live"]
    )
    mtimes = {path: path.stat().st_mtime_ns for path in committed_dir.rglob("*")}

    resumed_run = ResumableStudy(Biobank(spark, awkward), out_dir, MIGRAINE)
    assert resumed_run.pending() == list(WORK_UNITS[1:])
    with pytest.raises(RuntimeError, match="still to do"):
        resumed_run.publish()
    assert not list(Path(out_dir).glob("*.csv"))

    results = studies.resumable_study(spark, awkward, out_dir=out_dir)
    expected = query_duckdb(awkward, studies_sql.RESUMABLE_STUDY)
    assert_same_rows(results, expected)
    assert len(read_csv_rows(f"{out_dir}/association_results.csv")) == expected.num_rows
    assert StoredTable(spark, f"{out_dir}/results").loads() == list(WORK_UNITS)
    assert len(StoredTable(spark, f"{out_dir}/frequencies").loads()) == 2
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in committed_dir.rglob("*")
    }


def test_resume_rejects_changed_inputs(spark, biobank, out_dir):
    tables = Biobank(spark, biobank(**SMALL_TABLES))
    ResumableStudy(tables, out_dir, MYOPIA)
    with pytest.raises(ValueError, match="other firth"):
        ResumableStudy(tables, out_dir, MYOPIA, options=ScanOptions(firth=True))
    with pytest.raises(ValueError, match="other cohorts"):
        ResumableStudy(tables, out_dir, CohortPair(*reversed(MYOPIA)))
    biobank(**SMALL_TABLES | {"cohort_members": SMALL_TABLES["cohort_members"][1:]})
    with pytest.raises(ValueError, match="other members"):
        ResumableStudy(tables, out_dir, MYOPIA)
