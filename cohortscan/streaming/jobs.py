"""Streaming jobs over a biobank folder.

Each job processes all available rows, stops, and returns the current contents of its table.
Rerunning it with the same ``out_dir`` resumes from the checkpoint.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortscan.operators.association import ScanOptions
from cohortscan.operators.cohorts import Arms, CohortPair, arm_members
from cohortscan.operators.summaries import REVISION_KEY
from cohortscan.plans.defaults import INSOMNIA
from cohortscan.sources.scratch import resolve_output_folder
from cohortscan.sources.stored import StoredTable, require_settings
from cohortscan.sources.tables import GENOTYPE_COLUMNS, GENOTYPE_TABLE, SCHEMAS, Biobank
from cohortscan.streaming import updates
from cohortscan.streaming.delivery import follow

BATCHES = 3


def _calls_with_declared_schema(biobank: Biobank) -> DataFrame:
    """Read calls without schema inference, since a stream may start on an empty folder."""
    return biobank.spark.read.schema(SCHEMAS[GENOTYPE_TABLE]).parquet(
        biobank.genotype_path(), recursiveFileLookup=True
    )


def stream_study(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = INSOMNIA,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(),
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update a study's frequencies and scores from a stream of genotype calls.

    Arm membership is fixed on the first run, because processed calls can't be reaggregated.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "stream")
    require_settings(spark, folder, {"cohorts": list(cohorts), **asdict(options)})
    members = StoredTable(spark, f"{folder}/study_members")
    members.replace(
        "first start", arm_members(biobank.table("cohort_members"), cohorts)
    )
    return follow(
        biobank.genotype_path(),
        _calls_with_declared_schema(biobank).select(*GENOTYPE_COLUMNS),
        partial(updates.study_results, arms=Arms.of(members.read()), options=options),
        StoredTable(spark, f"{folder}/study_results", keys=["variant_id"]),
        batches,
    )


def stream_summary_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    options: ScanOptions = ScanOptions(),
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Run association tests on the latest revision of each streamed partner frequency summary."""
    biobank = Biobank(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "stream")
    require_settings(spark, folder, asdict(options))
    return follow(
        biobank.path("freq_summaries"),
        biobank.table("freq_summaries").drop("freq_pooled"),
        partial(updates.summary_results, options=options),
        StoredTable(spark, f"{folder}/summary_results", keys=REVISION_KEY),
        batches,
    )


def stream_call_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Monitor daily call volume and quality. Late rows update the metrics for their event date."""
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "stream")
    return follow(
        biobank.genotype_path(),
        _calls_with_declared_schema(biobank).drop("sample_id", "run_id"),
        updates.daily_call_quality,
        StoredTable(spark, f"{folder}/call_days", keys=["call_day"]),
        batches,
    )


def stream_cohort_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate streamed membership records into a stored table, and return the cohort sizes."""
    biobank = Biobank(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "stream")
    members = follow(
        biobank.path("cohort_members"),
        biobank.table("cohort_members").drop("added_at"),
        updates.member_listings,
        StoredTable(spark, f"{folder}/members", keys=["sample_id", "cohort_id"]),
        batches,
    )
    return updates.sizes_from_members(members)
