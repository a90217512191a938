"""Tests for loading, thinning and sampling results files."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortscan import Thinning
from cohortscan.plans import reports, reports_sql, stages_sql
from cohortscan.sources.results_csv import HEADER, parse_lines
from tests.support import assert_same_rows, data_dir, create_df, query_duckdb, rows_of


def assert_in_genome_order(folder: Path) -> None:
    partition_dirs = list(folder.glob("file_name=*"))
    assert partition_dirs
    for partition_dir in partition_dirs:
        rows = pd.concat(map(pd.read_parquet, sorted(partition_dir.glob("part-*"))))
        assert list(zip(rows.chrom, rows.bp)) == sorted(zip(rows.chrom, rows.bp))


def test_parse_lines_validates_numeric_fields(spark):
    # The invalid values are intentionally malformed.
    valid = {
        "12": 12,
        "-0.25": -0.25,
        "+1.5E-4": 1.5e-4,
        "5.": 5,
        ".5": 0.5,
        "NaN": None,
        "": None,
    }
    invalid = [
        "nan",
        "-NaN",
        "Na",
        "1e999",
        "Infinity",
        " 1",
        "1\n",
        "1f",
        "0x1p3",
        "1-2",
        ".",
        "1,2",
    ]
    input_rows = [(field, f"v,,,,,,,{field}") for field in [*valid, *invalid]]
    lines_df = create_df(spark, "field string, line_text string", input_rows)
    parsed = {
        row.field: (row.status, row.log10p) for row in parse_lines(lines_df).collect()
    }
    expected_records = {field: ("record", value) for field, value in valid.items()}
    assert parsed == expected_records | dict.fromkeys(invalid, ("malformed", None))


def test_malformed_lines_are_quarantined_with_raw_text(spark, awkward, out_dir):
    reports.results_csv_load(spark, awkward, out_dir=out_dir)
    quarantine_df = spark.read.parquet(f"{out_dir}/lines/status=malformed")
    expected = query_duckdb(
        awkward,
        f"""SELECT line_id, file_name, line_text FROM result_lines
            WHERE line_id IN (SELECT line_id FROM ({reports_sql.RESULTS_CSV_LOAD})
                              WHERE status = 'malformed')""",
    )
    assert_same_rows(quarantine_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(("scale", "n"), [(None, 25), ("sf0.1", 10_000)])
def test_manhattan_table(spark, awkward, out_dir, scattered, scale, n):
    folder = data_dir(scale) if scale else awkward
    actual = reports.manhattan_table(
        spark, folder, thinning=Thinning(n), out_dir=out_dir
    ).toPandas()
    plottable = query_duckdb(folder, stages_sql.AUTOSOMAL_RESULTS).to_pandas()
    assert actual.line_id.is_unique and len(actual.merge(plottable)) == len(
        actual
    ) < len(plottable)

    for study, records in plottable.groupby("file_name"):
        rows, non_signals = (
            actual[actual.file_name == study],
            records[records.log10p <= 1.3],
        )
        sampled = rows[~rows.is_signal]
        assert set(rows.line_id[rows.is_signal]) == set(records.line_id) - set(
            non_signals.line_id
        )
        assert len(sampled) == min(n, len(non_signals))
        lengths = records.groupby("chrom").bp.max()
        assert list(rows.x) == list(
            rows.bp + rows.chrom.map(lengths.cumsum() - lengths)
        )
        if scale:
            shares = [
                group.chrom.value_counts(normalize=True)
                for group in (sampled, non_signals)
            ]
            assert shares[0].sub(shares[1], fill_value=0).abs().max() < 0.02
    assert_in_genome_order(Path(out_dir, "manhattan"))


@pytest.mark.parametrize("compat", [False, True])
def test_only_compat_thinning_duplicates_signals(
    spark, awkward, awkward_reversed, out_dir, compat
):
    thinning = Thinning(60, compat=compat)
    thinned_df = reports.thinned_results(
        spark, awkward, thinning=thinning, out_dir=out_dir
    )
    actual = thinned_df.toPandas()
    records = query_duckdb(awkward, stages_sql.AUTOSOMAL_RESULTS).to_pandas()
    candidates = records if compat else records[records.log10p <= 1.3]
    sampled = actual[actual.origin == "draw"]

    signal_ids = sorted(records.line_id[records.log10p > 1.3])
    assert sorted(actual.line_id[actual.origin == "signal"]) == signal_ids
    assert sampled.line_id.is_unique and set(sampled.line_id) <= set(candidates.line_id)
    expected_sizes = candidates.file_name.value_counts().clip(upper=60)
    assert dict(sampled.file_name.value_counts()) == dict(expected_sizes)
    assert actual.line_id.is_unique != compat
    assert_in_genome_order(Path(out_dir, "thinned"))
    reversed_df = reports.thinned_results(spark, awkward_reversed, thinning=thinning)
    assert rows_of(reversed_df) == rows_of(thinned_df)


def test_compat_thinning_samples_all_rows_of_small_file(spark, awkward):
    sampled_df = (
        reports.thinned_results_compat(spark, awkward)
        .where("origin = 'draw'")
        .drop("origin")
    )
    assert_same_rows(sampled_df, query_duckdb(awkward, stages_sql.AUTOSOMAL_RESULTS))


def test_plot_table_from_csv(spark, tmp_path, out_dir):
    # The last lines are intentionally malformed.
    scores = {"10_20_G_A": 2, "2_50_C_T": 0.5, "2_70_C_T": "NaN"}
    scores |= {"X_5_T_C": 9, "MT_1_A_C": 9, "2_x": 9}
    records = (f"{name},0.1,9,0.2,9,1,1,{score}" for name, score in scores.items())
    lines = [HEADER, *records, "", "1_1_A"]
    path = tmp_path / "eczéma 100%.csv"
    path.write_text("\r\n".join(lines))
    plot_df = reports.plot_table_from_csv(spark, str(path), out_dir, "Skin")
    assert rows_of(plot_df.select("file_name", "chrom", "x", "is_signal")) == [
        (path.name, 2, 50, False),
        (path.name, 10, 70, True),
    ]
    assert set(pd.read_parquet(out_dir).title) == {"Skin"}


def test_seeded_sample_is_uniform_and_depends_only_on_seed(
    spark, awkward, awkward_reversed
):
    sample_df = reports.seeded_sample(spark, awkward)
    actual, sample_sizes = sample_df.toPandas(), []
    all_records = query_duckdb(awkward, stages_sql.RESULT_RECORDS).to_pandas()
    for study, records in all_records.groupby("file_name"):
        rows = actual[actual.file_name == study]
        sample_sizes.append(len(rows))
        assert sorted(rows.draw_no) == list(range(1, min(200, len(records)) + 1))
        assert set(rows.n_records) == {len(records)}
        assert rows.line_id.is_unique and len(rows.merge(records)) == len(rows)
        if len(rows) == 200:
            for quartile_ids in np.array_split(sorted(records.line_id), 4):
                assert 25 <= rows.line_id.isin(quartile_ids).sum() <= 75
    assert min(sample_sizes) < max(sample_sizes) == 200 and sum(sample_sizes) == len(
        actual
    )
    assert rows_of(reports.seeded_sample(spark, awkward_reversed)) == rows_of(sample_df)
    assert rows_of(reports.seeded_sample(spark, awkward, seed=1)) != rows_of(sample_df)


@pytest.mark.parametrize("scale", [None, "sf0.1"])
def test_approx_quantiles_are_within_rank_tolerance(spark, awkward, scale):
    folder = data_dir(scale) if scale else awkward
    records = (
        query_duckdb(folder, stages_sql.TESTED_VARIANTS)
        .to_pandas()
        .dropna(subset="freq_controls")
    )
    records["band"] = np.where(
        records.freq_controls.between(0.05, 0.95), "common", "rare"
    )
    groups = records.groupby(["file_name", "band"]).log10p
    actual = reports.approx_score_quantiles(spark, folder).collect()
    assert len(actual) == 4 * len(groups)
    for row in actual:
        scores = groups.get_group((row.file_name, row.band))
        min_rank = (scores < row.log10p).sum() + 1
        max_rank = (scores <= row.log10p).sum()
        tolerance = 0.0005 * len(scores) + 1
        assert row.n_tested == len(scores) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(scores) * row.per_mille / 1000
            <= max_rank + tolerance
        )
