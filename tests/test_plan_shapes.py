"""Test the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from cohortscan import ScanOptions
from cohortscan.operators.genotypes import called_samples
from cohortscan.operators.joins import BROADCAST_SETTING
from cohortscan.plans import quality, reports, stages, summaries
from tests.support import data_dir, physical_plan


@pytest.fixture(autouse=True)
def long_descriptions(configure):
    configure("spark.sql.maxMetadataStringLength", 1000)


def find_genotype_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "genotype_calls" in line
    ]


@pytest.mark.parametrize("test", ["wald", "lrt"])
def test_study_uses_single_pruned_scan_and_no_python_udfs(spark, test):
    study = stages.result_columns(
        spark, data_dir("sf0.001"), options=ScanOptions(test=test)
    )
    plan = physical_plan(study)
    (scan,) = find_genotype_scans(plan)
    assert "IsNotNull(a_id)" in scan
    assert scan.endswith("struct<sample_id:bigint,a_id:string,type:string>")
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "variant_id",
        "sample_id",
    ]
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_large_cohorts_are_salted_and_not_broadcast(spark, configure):
    configure(BROADCAST_SETTING, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(stages.result_columns(spark, data_dir("sf0.001")))
    assert "Broadcast" not in plan
    assert "_salt" in plan


@pytest.mark.parametrize("firth", [False, True])
def test_filtering_results_does_not_duplicate_fit_expression(spark, firth):
    study = stages.result_columns(
        spark, data_dir("sf0.001"), options=ScanOptions(firth=firth)
    )
    plan = physical_plan(study.filter("log10p > 2 AND beta > 0"))
    assert plan.count("firth_fit(" if firth else "CBRT(") == 1


def test_called_samples_prunes_unused_columns(spark):
    calls = spark.read.parquet(f"{data_dir('sf0.001')}/genotype_calls.parquet")
    (id_only_scan,) = find_genotype_scans(physical_plan(called_samples(calls)))
    (depth_scan,) = find_genotype_scans(
        physical_plan(called_samples(calls, F.avg("read_depth")))
    )
    assert id_only_scan.endswith("struct<sample_id:bigint>")
    assert depth_scan.endswith("struct<sample_id:bigint,read_depth:int>")


def test_summary_scan_shuffles_only_to_deduplicate(spark):
    assert (
        physical_plan(summaries.wald_scan(spark, data_dir("sf0.001"))).count("Exchange")
        == 1
    )


def test_sex_chromosome_filter_is_pushed_down(spark):
    (scan,) = find_genotype_scans(
        physical_plan(quality.sex_check(spark, data_dir("sf0.001")))
    )
    assert "StringStartsWith(a_id,X_)" in scan


def test_top_hits_applies_window_group_limit_before_shuffle(spark):
    plan = physical_plan(reports.top_hits(spark, data_dir("sf0.001")))
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 2
