"""Jobs for haplotype analysis: runs of homozygosity, shared segments and imputation."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from cohortscan.functions.loci import AUTOSOMES
from cohortscan.operators.homozygosity import HomozygosityHMM, find_runs
from cohortscan.operators.imputation import impute
from cohortscan.operators.joins import lookup_join, repartition_across_cluster
from cohortscan.operators.marker_pairs import PackedPanel
from cohortscan.operators.segments import longest_matches
from cohortscan.sources.files import Files
from cohortscan.sources.outputs import write_table
from cohortscan.sources.scratch import resolve_output_folder
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank

log = logging.getLogger(__name__)


def _autosomal_panel(biobank: Biobank) -> PackedPanel:
    markers = biobank.table("marker_panel").filter(f"chrom IN {AUTOSOMES}")
    return PackedPanel.build(biobank.calls(), markers)


def homozygosity_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = 0.01,
    model: HomozygosityHMM = HomozygosityHMM(),
) -> DataFrame:
    """Find each sample's runs of homozygosity on the common autosomal markers.

    Long runs indicate parental relatedness, which violates the Hardy-Weinberg assumption of the
    association model.
    """
    return find_runs(
        _autosomal_panel(Biobank(spark, data_dir, genotypes)).common(min_maf), model
    )


def shared_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    min_markers: int = 20,
) -> DataFrame:
    """Find each sample's longest segments shared with another, a sign of identity by descent."""
    return longest_matches(
        _autosomal_panel(Biobank(spark, data_dir, genotypes)), min_markers
    )


def genotype_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    hide_one_in: int = 20,
    out_dir: str | None = None,
) -> DataFrame:
    """Evaluate imputation accuracy on the biobank's autosomal markers by cross-validation.

    A genotype is masked if its sample id and position are equal modulo ``hide_one_in``, then
    imputed from the unmasked genotypes. Writes the imputed dosages to ``estimates``, and their mean
    squared error to ``metrics.json`` along with that of a per-marker mean baseline.
    """
    panel = _autosomal_panel(Biobank(spark, data_dir, genotypes))
    folder = resolve_output_folder(spark, out_dir, "imputation")
    samples = repartition_across_cluster(
        panel.seats.selectExpr("sample_id", "seat >> 6 AS word"), "word"
    )
    samples = samples.selectExpr("sample_id", f"pmod(sample_id, {hide_one_in}) AS k")
    markers = panel.markers.selectExpr(
        "variant_id AS a_id", f"pmod(bp, {hide_one_in}) AS k"
    )
    masked_genotypes = lookup_join(samples, markers, "k").drop("k")
    estimates = write_table(impute(panel, masked_genotypes), f"{folder}/estimates")
    metrics = estimates.selectExpr(
        "count(*) AS n_hidden",
        "avg(pow(imputed_dosage - called_dosage, 2)) AS squared_error",
        "avg(pow(mean_dosage - called_dosage, 2)) AS squared_error_of_means",
    ).first()
    log.info("imputation quality: %s", metrics)
    Files(spark).publish(f"{folder}/metrics.json", json.dumps(metrics.asDict()))
    return estimates.withColumnRenamed("called_dosage", "true_dosage").drop(
        "mean_dosage"
    )
