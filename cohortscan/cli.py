"""Command-line interface. Run ``python -m cohortscan --help``, or ``spark-submit`` this file."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortscan.operators.association import DEFAULT_MIN_MAF, TESTS, ScanOptions
from cohortscan.operators.cohorts import CohortPair
from cohortscan.operators.requests import DEFAULT_OUT_NAME
from cohortscan.plans import (
    cohorts,
    exchange,
    haplotypes,
    population,
    quality,
    reports,
    scans,
    stages,
    studies,
    summaries,
    warehouse,
)
from cohortscan.sources.tables import GENOTYPE_TABLE
from cohortscan.streaming import jobs as streams

_JOB_MODULES = (
    *(studies, cohorts, warehouse, exchange, summaries, scans),
    *(quality, population, haplotypes, reports, streams, stages),
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that take a biobank directory, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("cohortscan").getOrCreate()


def _study(arguments: argparse.Namespace) -> None:
    options = ScanOptions(
        min_maf=arguments.min_maf,
        test=arguments.test,
        firth=arguments.firth,
        compat=arguments.compat,
        standardized=arguments.standardized,
    )
    job = studies.case_control_study if arguments.no_plot else studies.study_with_report
    job(
        _get_spark_session(),
        arguments.data_dir,
        cohorts=CohortPair(arguments.cases, arguments.controls),
        genotypes=arguments.genotypes,
        options=options,
        out_name=arguments.out_name,
        out_dir=arguments.out_dir,
    )


def _run_plot_command(arguments: argparse.Namespace) -> None:
    reports.plot_table_from_csv(
        _get_spark_session(), arguments.csv, arguments.out, arguments.title
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = get_all_jobs()[arguments.job]
    options = {}
    if arguments.cohorts:
        options["cohorts"] = CohortPair(*arguments.cohorts)
    for name in ("genotypes", "other_tables", "out_dir"):
        if value := getattr(arguments, name):
            options[name] = value
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{arguments.job} takes no {' or '.join(sorted(unsupported))}")
    result_df = job(_get_spark_session(), arguments.data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cohortscan", description="Association studies on Spark."
    )
    commands = parser.add_subparsers(required=True)

    study = commands.add_parser(
        "study", help="compare two cohorts; write a CSV and a plot table"
    )
    study.set_defaults(action=_study)
    study.add_argument("data_dir", help="the biobank folder")
    study.add_argument("cases", help="id of the case cohort")
    study.add_argument("controls", help="id of the control cohort")
    study.add_argument("--out-dir", required=True, help="where the files go")
    study.add_argument(
        "--out-name", default=DEFAULT_OUT_NAME, help="what the files are called"
    )
    study.add_argument(
        "--genotypes", default=GENOTYPE_TABLE, help="table name or Parquet path"
    )
    study.add_argument(
        "--min-maf", type=float, default=DEFAULT_MIN_MAF, help="frequency gate"
    )
    study.add_argument("--test", choices=TESTS, default="wald")
    study.add_argument(
        "--firth", action="store_true", help="apply Firth's bias correction"
    )
    study.add_argument(
        "--compat", action="store_true", help="use the legacy statistics"
    )
    study.add_argument(
        "--standardized", action="store_true", help="scale effects by dosage spread"
    )
    study.add_argument("--no-plot", action="store_true", help="skip the plot table")

    plot = commands.add_parser(
        "plot", help="make the Manhattan plot table of results CSV files"
    )
    plot.set_defaults(action=_run_plot_command)
    plot.add_argument("csv", nargs="+")
    plot.add_argument(
        "--out", default=reports.DEFAULT_PLOT_NAME, help="the folder to write"
    )
    plot.add_argument("--title", default=reports.DEFAULT_TITLE)

    run = commands.add_parser(
        "run", help="run any job; show its first rows or save its result"
    )
    run.set_defaults(action=_run_job)
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="see 'cohortscan jobs'"
    )
    run.add_argument("data_dir", help="the biobank folder")
    run.add_argument("--cohorts", nargs=2, metavar=("CASES", "CONTROLS"))
    run.add_argument("--genotypes", help="table name or Parquet path of the calls")
    run.add_argument(
        "--other-tables", nargs="+", help="further genotype tables open to requests"
    )
    run.add_argument("--out-dir", help="where the job's own files go")
    run.add_argument("--save", help="write the result to this new Parquet folder")

    commands.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Print an error and exit with status 2 on invalid options, cohorts or paths."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cohortscan").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"cohortscan: {error}\n")


if __name__ == "__main__":
    main()
