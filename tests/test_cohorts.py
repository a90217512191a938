"""Test cohort extraction, matching and subsampling."""

import math
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortscan.operators import joins
from cohortscan.plans import cohorts, cohorts_sql, studies_sql
from cohortscan.plans.defaults import MIGRAINE, MYOPIA
from cohortscan.plans.shared_sql import arms
from cohortscan.sources.outputs import read_cohorts, read_partitioned
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    data_dir,
    dosage_matrix,
    query_duckdb,
    rows_of,
)


def test_extraction_accepts_conditions_and_id_column(spark, biobank, out_dir):
    participants = [
        (1, "F", 1950, " a"),
        (2, "F", 1960, " a"),
        (3, "M", 1970, "b"),
        (4, "F"),
    ]
    input_dir = biobank(participants=participants)
    result_df = cohorts.cohort_extraction(
        spark,
        input_dir,
        conditions={"women": "sex = 'F'"},
        id_column="centre",
        out_dir=out_dir,
    )
    assert rows_of(result_df) == [("women", " a", 1)]
    (file,) = Path(out_dir).glob("cohorts/cohort_id=women/*.csv")
    assert file.read_text() == "sample_id\n a\n"


def test_stored_counts_support_partition_pruning_by_cohort(spark, awkward, out_dir):
    counts_df = cohorts.cohort_allele_counts(spark, awkward, out_dir=out_dir)
    expected = rows_of(counts_df.where("cohort_id = 'a/b'"))
    stored_df = read_partitioned(spark, f"{out_dir}/counts", "cohort_id")
    # Corrupt another cohort's partition so the read fails unless it is pruned.
    for file in Path(out_dir).glob("counts/cohort_id=gout_cases/*.parquet"):
        file.write_bytes(b"x" * file.stat().st_size)
    assert expected
    assert (
        rows_of(stored_df.where("cohort_id = 'a/b'").select(*counts_df.columns))
        == expected
    )


def test_study_from_stored_counts_reads_no_genotypes(spark, awkward, biobank, out_dir):
    cohorts.cohort_allele_counts(spark, awkward, out_dir=out_dir)
    no_calls_dir = biobank(**make_edge_case_tables() | {"genotype_calls": []})
    run_study = partial(
        cohorts.study_from_stored_counts, spark, no_calls_dir, out_dir=out_dir
    )
    with pytest.raises(ValueError, match="out of date"):
        run_study()
    result_df = run_study(allow_archived=True)
    assert_same_rows(result_df, query_duckdb(awkward, studies_sql.CASE_CONTROL_STUDY))


def test_cohort_pair_audit_is_independent_of_tile_size(spark, awkward, monkeypatch):
    monkeypatch.setattr(joins, "_TILE_ROWS", 2)
    expected = query_duckdb(awkward, cohorts_sql.COHORT_PAIR_AUDIT)
    assert_same_rows(cohorts.cohort_pair_audit(spark, awkward), expected)


def test_matching_fills_each_stratum_deterministically(
    spark, awkward, awkward_reversed, out_dir
):
    strata_cols = ["sex", "birth_decade", "ancestry"]
    members = query_duckdb(
        awkward,
        f"""SELECT sample_id, is_case, sex, floor(birth_year / 10) * 10 AS birth_decade, ancestry
            FROM {arms(MIGRAINE, disjoint=True)} JOIN participants USING (sample_id)""",
    )
    matched_df = cohorts.matched_controls(spark, awkward, out_dir=out_dir)
    pairs = matched_df.toPandas()
    n_checked = 0
    for key, stratum in members.to_pandas().groupby(strata_cols):
        rows = pairs[(pairs[strata_cols] == key).all(axis=1)]
        cases, controls = (
            set(stratum.sample_id[stratum.is_case == arm]) for arm in (True, False)
        )
        assert sorted(rows.pair_no) == list(
            range(1, min(len(cases), len(controls)) + 1)
        )
        assert set(rows.case_id) <= cases and set(rows.control_id) <= controls
        n_checked += len(rows)
    assert n_checked == len(pairs) > 0
    assert pd.concat([pairs.case_id, pairs.control_id]).is_unique
    assert rows_of(cohorts.matched_controls(spark, awkward_reversed)) == rows_of(
        matched_df
    )

    saved = (
        read_cohorts(spark, f"{out_dir}/cohorts")
        .toPandas()
        .groupby("cohort_id")
        .sample_id
    )
    all_cases = query_duckdb(awkward, f"FROM {arms(MIGRAINE)} WHERE is_case")[
        "sample_id"
    ].to_pylist()
    assert saved.agg(set).to_dict() == {
        "matched_cases": set(pairs.case_id),
        "matched_controls": set(pairs.control_id),
        "unmatched_cases": set(all_cases) - set(pairs.case_id),
    }


@pytest.mark.parametrize("one_in", [1, 10])
def test_subsampled_frequencies_approximate_full_cohort_frequencies(spark, one_in):
    input_dir = data_dir("sf0.01")
    actual = cohorts.subsampled_frequencies(spark, input_dir, one_in=one_in).toPandas()
    members = query_duckdb(input_dir, f"FROM {arms(MYOPIA)}").to_pandas()
    markers = query_duckdb(input_dir, "FROM marker_panel")["a_id"].to_pylist()
    assert sorted(actual.variant_id) == sorted(markers)
    for arm, in_arm in (("cases", members.is_case), ("controls", members.is_control)):
        dosages = dosage_matrix(input_dir, members.sample_id[in_arm])
        expected = (
            (dosages.mean() / 2).reindex(actual.variant_id, fill_value=0).to_numpy()
        )
        n_drawn = math.ceil(in_arm.sum() / one_in)
        margin = (
            4 * np.sqrt(expected * (1 - expected) / n_drawn) + 2 / n_drawn
            if one_in > 1
            else 1e-12
        )
        assert set(actual[f"n_drawn_{arm}"]) == {n_drawn}
        assert np.mean(abs(actual[f"freq_{arm}"] - expected) <= margin) >= (
            0.99 if one_in > 1 else 1
        )


def test_subsampling_empty_arm_returns_null(spark, biobank):
    input_dir = biobank(
        cohort_members=[(MYOPIA.cases, 1), (MYOPIA.controls, None)],
        genotype_calls=[(1, "1_1_A_C", "het"), (1, "1_1_A_C", "het")],
        marker_panel=[("1_1_A_C", "1", 1), ("1_2_A_C", "1", 2)],
    )
    assert rows_of(cohorts.subsampled_frequencies(spark, input_dir)) == [
        ("1_1_A_C", 1, 0.5, 0, None),
        ("1_2_A_C", 1, 0.0, 0, None),
    ]
