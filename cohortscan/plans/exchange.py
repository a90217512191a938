"""Jobs that import and export genotypes for external users and tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators.association import ScanOptions, associate
from cohortscan.operators.cohorts import Arms, CohortPair, arm_members
from cohortscan.operators.frequencies import frequency_table
from cohortscan.operators.genes import CODING
from cohortscan.operators.joins import screened_join
from cohortscan.operators.row_masks import row_mask_join
from cohortscan.plans.defaults import MYOPIA
from cohortscan.sources.outputs import write_table
from cohortscan.sources.plink_reader import read_plink
from cohortscan.sources.plink_writer import PlinkLayout, write_plink
from cohortscan.sources.results_csv import RESULT_COLUMNS
from cohortscan.sources.scratch import resolve_output_folder
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank
from cohortscan.sources.vcf_reader import read_vcf
from cohortscan.sources.vcf_writer import VcfLayout, is_exportable, write_vcf

_SHARED_COLUMNS = ("sample_id", "a_id", "type", "read_depth", "quality", "run_id")


def _shared(calls: DataFrame) -> DataFrame:
    return calls.select(*(name for name in _SHARED_COLUMNS if name in calls.columns))


def vcf_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    layout: VcfLayout = VcfLayout(),
    out_dir: str | None = None,
) -> DataFrame:
    """Export all genotypes to ``vcf``, load those files as the table ``genotypes``, and return it.

    The table's path can be passed to any job as ``genotypes``. Calls whose variant id cannot be
    represented in VCF are written to ``quarantine``.
    """
    calls = Biobank(spark, data_dir, genotypes).calls()
    folder = resolve_output_folder(spark, out_dir, "vcf")
    write_vcf(calls, f"{folder}/vcf", layout)
    calls.filter(~is_exportable()).write.parquet(f"{folder}/quarantine")
    imported_calls = write_table(
        read_vcf(spark, f"{folder}/vcf"), f"{folder}/genotypes"
    )
    return imported_calls.withColumnRenamed("a_id", "variant_id").drop("type")


def vcf_region_study(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = "1",
    vcf: str | None = None,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Run a study on one region directly from the VCF files at ``vcf``, reading only its blocks.

    If ``vcf`` is omitted, the genotypes are first exported to ``<out_dir>/vcf`` as compressed VCF.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    if vcf is None:
        vcf = f"{resolve_output_folder(spark, out_dir, 'vcf')}/vcf"
        write_vcf(biobank.calls(), vcf, VcfLayout(compressed=True))
    arms = Arms.of(arm_members(biobank.table("cohort_members"), cohorts))
    frequencies = frequency_table(read_vcf(spark, vcf, region), arms)
    return associate(frequencies, options).selectExpr(*RESULT_COLUMNS)


def plink_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    layout: PlinkLayout = PlinkLayout(),
    out_dir: str | None = None,
) -> DataFrame:
    """Export panel genotypes to ``plink``, load them as the table ``genotypes``, and return it.

    The filesets include every sample that has a call, with its recorded sex. Markers whose id
    cannot be represented in PLINK are written to ``quarantine``.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "plink")
    calls = biobank.calls()
    panel = biobank.table("marker_panel")
    sexes = biobank.table("participants").select("sample_id", "sex")
    samples = calls.select("sample_id").distinct().join(sexes, "sample_id", "left")
    write_plink(calls, panel, samples, f"{folder}/plink", layout)
    panel.filter(~is_exportable()).write.parquet(f"{folder}/quarantine")
    imported_calls = write_table(
        read_plink(spark, f"{folder}/plink", contigs={}), f"{folder}/genotypes"
    )
    return imported_calls.withColumnRenamed("a_id", "variant_id")


def consenting_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a release of the calls, excluding participants who withdrew consent.

    The calls keep their stored order and are never shuffled, regardless of how many withdrew.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    withdrawn = biobank.table("participants").filter("withdrawn_at IS NOT NULL")
    release = row_mask_join(
        _shared(biobank.calls()), withdrawn, "sample_id", "left_anti"
    )
    return write_table(
        release, f"{resolve_output_folder(spark, out_dir, 'release')}/calls"
    )


def coding_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    consequences: tuple[str, ...] = CODING,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the calls of protein-altering variants as a smaller table for gene-based analysis.

    These variants can be too numerous to broadcast, yet account for a small fraction of the calls.
    The calls are prefiltered so that only that fraction is shuffled.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    coding_variants = biobank.table("variant_annotations").filter(
        F.col("consequence").isin(*consequences)
    )
    filtered_calls = screened_join(
        _shared(biobank.calls()), coding_variants.select("a_id"), ["a_id"], "left_semi"
    )
    return write_table(
        _shared(filtered_calls),
        f"{resolve_output_folder(spark, out_dir, 'extract')}/calls",
    )
