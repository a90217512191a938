"""Test that jobs return the same rows when every file-writing task is retried once."""

from cohortscan.plans import exchange, exchange_sql
from tests.failing_tasks import count_recovered_failures
from tests.support import assert_same_rows, query_duckdb


def check_exports(spark, folder: str) -> None:
    for job in (
        exchange.vcf_round_trip,
        exchange.plink_round_trip,
        exchange.consenting_calls,
    ):
        expected = query_duckdb(folder, getattr(exchange_sql, job.__name__.upper()))
        assert_same_rows(job(spark, folder), expected)


def test_exports_recover_from_task_failures(awkward):
    assert count_recovered_failures(check_exports, awkward) >= 5
