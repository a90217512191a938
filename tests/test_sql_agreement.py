"""Tests that every job with reference SQL returns the same rows as that SQL does in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from cohortscan.cli import get_all_jobs
from cohortscan.operators.joins import BROADCAST_SETTING
from tests.support import assert_same_rows, data_dir, query_duckdb

JOBS = get_all_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}
# These jobs need a looser tolerance: near zero, the square root in the score amplifies
# floating-point cancellation error in the SQL likelihood.
LIKELIHOOD_RATIO_JOBS = {
    "case_control_study_lrt_compat",
    "firth_scan",
    "lrt_scan",
    "requested_studies",
}
# Chromosomes in the `awkward` dataset are too short to contain a shared segment.
EXPECTED_EMPTY_CASES = {("awkward", "shared_segments")}


def check(spark, name: str, folder: str) -> int:
    expected = query_duckdb(folder, SQL_BY_JOB[name])
    tolerance = 1e-5 if name in LIKELIHOOD_RATIO_JOBS else 1e-7
    assert_same_rows(JOBS[name](spark, folder), expected, tolerance)
    return expected.num_rows


@pytest.fixture(scope="class", params=["supplied", "awkward"])
def checks(request, spark, awkward) -> Iterator[dict[str, Future]]:
    """Run the class's selected checks concurrently, since one small job leaves most cores idle."""
    folder = awkward if request.param == "awkward" else data_dir("sf0.01")
    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, spark, name, folder) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
class TestEveryJob:
    def test_matches_reference_sql(self, request, checks, name):
        expect_rows = (
            request.node.callspec.params["checks"],
            name,
        ) not in EXPECTED_EMPTY_CASES
        assert (checks[name].result() > 0) == expect_rows


@pytest.mark.parametrize(
    "name",
    [
        "allele_frequencies",
        "gene_burden_scan",
        "related_pairs",
        "stream_study",
        "variant_qc",
    ],
)
def test_matches_reference_sql_with_broadcast_disabled(spark, awkward, configure, name):
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert check(spark, name, awkward) > 0


@pytest.mark.parametrize(
    "name",
    [
        "centre_effect_scan",
        "family_clusters",
        "fdr_adjustment",
        "genotype_ingest",
        "incremental_allele_counts",
        "marker_ld",
        "results_csv_export",
        "sample_qc",
        "stream_call_monitor",
    ],
)
def test_matches_reference_sql_on_empty_tables(spark, biobank, name):
    assert check(spark, name, biobank()) == 0
