"""Population structure jobs: relatedness, duplicates, linkage disequilibrium, ancestry and risk."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from cohortscan.functions.loci import AUTOSOMES
from cohortscan.operators import linkage, relatives
from cohortscan.operators.cohorts import CohortPair, arm_members
from cohortscan.operators.duplicates import find_near_duplicates
from cohortscan.operators.marker_pairs import PackedPanel
from cohortscan.operators.models import (
    LdaClassifier,
    PrincipalComponents,
    area_under_curve,
)
from cohortscan.operators.panel import GenotypeMatrix
from cohortscan.operators.relatives import RelatednessRule
from cohortscan.plans.defaults import MYOPIA
from cohortscan.sources.files import Files
from cohortscan.sources.outputs import write_cohorts, write_table
from cohortscan.sources.scratch import materialize, resolve_output_folder
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank

log = logging.getLogger(__name__)

# Holdout set: every sample gets a prediction, but these samples' labels are only for evaluation.
HELD_OUT = "sample_id % 5 = 0"


def _sequenced_samples(biobank: Biobank) -> DataFrame:
    return biobank.calls().select("sample_id").distinct()


def _rare_carriers(biobank: Biobank, rule: RelatednessRule) -> DataFrame:
    calls = biobank.calls()
    panel = biobank.table("marker_panel")
    return relatives.rare_variant_carriers(calls, panel, rule)


def _panel_matrix(
    biobank: Biobank, samples: DataFrame, markers: str = "true"
) -> GenotypeMatrix:
    panel = biobank.table("marker_panel").filter(markers)
    return GenotypeMatrix.build(biobank.calls(), panel, samples)


def _packed_panel(biobank: Biobank) -> PackedPanel:
    panel = biobank.table("marker_panel")
    participants = biobank.table("participants")
    return PackedPanel.build(biobank.calls(), panel, participants)


def _write_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    log.info("model quality: %s", metrics)
    Files(spark).publish(f"{folder}/metrics.json", json.dumps(metrics))


def related_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    rule: RelatednessRule = RelatednessRule(),
) -> DataFrame:
    """Find likely relatives by shared rare variants, since studies assume unrelated samples."""
    carriers = materialize(_rare_carriers(Biobank(spark, data_dir, genotypes), rule))
    return relatives.with_shared_fraction(
        relatives.find_related_pairs(carriers, rule), carriers
    )


def family_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    rule: RelatednessRule = RelatednessRule(),
) -> DataFrame:
    """Group sequenced samples into families, the connected components of the relatedness graph."""
    biobank = Biobank(spark, data_dir, genotypes)
    pairs = relatives.find_related_pairs(_rare_carriers(biobank, rule), rule)
    return relatives.assign_families(_sequenced_samples(biobank), pairs)


def unrelated_subset(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    rule: RelatednessRule = RelatednessRule(),
    out_dir: str | None = None,
) -> DataFrame:
    """Select a large set of mutually unrelated samples and save it as the cohort 'unrelated'."""
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "unrelated")
    pairs = relatives.find_related_pairs(_rare_carriers(biobank, rule), rule)
    flagged_samples = relatives.choose_unrelated(_sequenced_samples(biobank), pairs)
    samples = write_table(flagged_samples, f"{folder}/samples")
    unrelated_cohort = samples.filter("kept").selectExpr(
        "'unrelated' AS cohort_id", "sample_id"
    )
    write_cohorts(unrelated_cohort, f"{folder}/cohorts")
    return samples


def duplicate_samples(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Find duplicate samples (same person or identical twins) that would be double-counted."""
    return find_near_duplicates(Biobank(spark, data_dir, genotypes).calls())


def marker_ld(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    window: int = 500_000,
) -> DataFrame:
    """Compute linkage disequilibrium between nearby panel markers over all participants.

    This helps distinguish a single association signal from several independent ones.
    """
    panel = _packed_panel(Biobank(spark, data_dir, genotypes))
    return linkage.correlate_nearby(panel, window).drop("r2")


def ld_pruning(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = 0.01,
    window: int = 500_000,
    max_r2: float = 0.2,
) -> DataFrame:
    """Prune the panel to nearly independent markers, preferring the most common."""
    common_panel = _packed_panel(Biobank(spark, data_dir, genotypes)).common(min_maf)
    high_ld_pairs = linkage.correlate_nearby(common_panel, window).filter(
        f"r2 > {max_r2}D"
    )
    return linkage.prune(common_panel, high_ld_pairs)


def ancestry_components(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    count: int = 3,
    min_maf: float = 0.05,
    out_dir: str | None = None,
) -> DataFrame:
    """Score the sequenced participants on the leading principal components of common markers.

    Writes the frequencies and loadings to ``model.json``. Load it with
    ``PrincipalComponents.load`` to project new samples.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    participants = biobank.table("participants").select("sample_id")
    sequenced = participants.join(_sequenced_samples(biobank), "sample_id", "left_semi")
    matrix = _panel_matrix(biobank, sequenced, f"chrom IN {AUTOSOMES}").materialized()
    model = PrincipalComponents.fit(matrix.with_common_markers(min_maf), count)
    model.save(
        spark, f"{resolve_output_folder(spark, out_dir, 'components')}/model.json"
    )
    return model.project(matrix)


def _fit_and_predict(
    biobank: Biobank, samples: DataFrame, label_column: str, min_maf: float, folder: str
) -> DataFrame:
    split_samples = samples.selectExpr("*", f"{HELD_OUT} AS held_out")
    matrix = _panel_matrix(biobank, split_samples).materialized()
    model = LdaClassifier.fit(matrix, f"IF(held_out, NULL, {label_column})", min_maf)
    model.save(biobank.spark, f"{folder}/model.json")
    return model.predict(matrix)


def ancestry_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on panel markers and predict ancestry for all participants, labelled or not.

    Writes ``model.json`` for ``LdaClassifier.load``, and the held-out accuracy to ``metrics.json``.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "ancestry")
    participants = biobank.table("participants").select("sample_id", "ancestry")
    scored_samples = _fit_and_predict(
        biobank, participants, "ancestry", min_maf, folder
    ).selectExpr(
        "sample_id",
        "ancestry",
        "held_out",
        "prediction AS predicted_ancestry",
        "confidence",
    )
    predictions = write_table(scored_samples, f"{folder}/predictions")
    accuracy = predictions.filter("held_out").selectExpr(
        "avg(int(ancestry = predicted_ancestry))"
    )
    _write_metrics(spark, folder, held_out_accuracy=accuracy.first()[0])
    return predictions


def case_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Model the joint effect of the panel markers on case status and predict each member's risk.

    Writes ``model.json`` for ``LdaClassifier.load``, and the held-out area under the ROC curve to
    ``metrics.json``. If there are no training samples, every risk defaults to 0.5.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "risk")
    members = arm_members(biobank.table("cohort_members"), cohorts, disjoint=True)
    risk_expr = (
        "coalesce(probabilities['true'], 1 - probabilities['false'], 0.5D) AS risk"
    )
    scored_samples = _fit_and_predict(biobank, members, "is_case", min_maf, folder)
    predictions = write_table(
        scored_samples.selectExpr("sample_id", "is_case", "held_out", risk_expr),
        f"{folder}/predictions",
    )
    auc = area_under_curve(predictions.filter("held_out"), "is_case", "risk")
    _write_metrics(spark, folder, held_out_auc=auc)
    return predictions
