"""Test the command-line interface."""

from pathlib import Path

import pandas as pd
import pytest

from cohortscan.cli import main
from tests.support import data_dir

pytestmark = pytest.mark.usefixtures("spark")


def test_study_then_plot(out_dir):
    cohorts = ["gout_cases", "gout_controls"]
    options = ["--firth", "--test", "lrt", "--min-maf", "0.05", "--out-name", "gout"]
    main(["study", data_dir("sf0.001"), *cohorts, *options, "--out-dir", out_dir])
    results = pd.read_csv(f"{out_dir}/gout.csv")
    assert 0 < results.Beta.count() < len(results)

    main(["plot", f"{out_dir}/gout.csv", "--out", f"{out_dir}/again"])
    first, second = (
        pd.read_parquet(f"{out_dir}/{name}") for name in ("gout.manhattan", "again")
    )
    assert list(first.x) == list(second.x)
    assert set(second.title) == {"Manhattan Plot"}


def test_runs_job_by_name(out_dir, capsys):
    main(["jobs"])
    assert "cohort_audit: Check that" in capsys.readouterr().out
    cohort_args = ["--cohorts", "insomnia_cases", "insomnia_controls"]
    main(["run", "cohort_audit", data_dir("sf0.001"), *cohort_args, "--save", out_dir])
    assert list(pd.read_parquet(out_dir).title) == ["Poor sleep vs Sound sleep"]


def test_incompatible_cohorts_exit_with_error_message(out_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "study",
                data_dir("sf0.001"),
                "pilot_cases",
                "gout_controls",
                "--out-dir",
                out_dir,
            ]
        )
    assert "don't share their databases" in capsys.readouterr().err
    assert not Path(out_dir).exists()
