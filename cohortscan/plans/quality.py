"""Quality control jobs that profile variants, samples and sequencing runs before a study."""

from pyspark.sql import DataFrame, SparkSession

from cohortscan.functions.loci import is_autosomal
from cohortscan.operators import quality
from cohortscan.operators.association import DEFAULT_MIN_MAF
from cohortscan.operators.cohorts import CohortPair, arm_members, get_cohort_members
from cohortscan.operators.exact_tests import hardy_weinberg_test
from cohortscan.operators.frequencies import select_dosages, ploidy_aware_frequencies
from cohortscan.operators.genotypes import partial_genotype_counts
from cohortscan.operators.plots import with_genome_rank
from cohortscan.plans.defaults import MYOPIA
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank


def variant_loci(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """List the called variants with their loci, ranking autosomal variants in genome order."""
    calls = Biobank(spark, data_dir, genotypes).calls()
    return with_genome_rank(select_dosages(calls).select("variant_id").distinct())


def variant_qc(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Compute each variant's genotype counts, heterozygote deficit and call quality."""
    return quality.profile_variants(Biobank(spark, data_dir, genotypes).calls())


def hardy_weinberg_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    cohort: str = MYOPIA.controls,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Test a cohort's autosomal variants for Hardy-Weinberg equilibrium, which studies assume."""
    biobank = Biobank(spark, data_dir, genotypes)
    members = get_cohort_members(biobank.table("cohort_members"), cohort)
    partial_counts = partial_genotype_counts(biobank.calls(), members).filter(
        is_autosomal()
    )
    return hardy_weinberg_test(quality.count_genotypes(partial_counts, members.count()))


def sample_qc(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Profile each sequenced sample and flag heterozygosity outliers, a sign of contamination."""
    return quality.profile_samples(Biobank(spark, data_dir, genotypes).calls())


def sex_check(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Compare recorded sex with the sex inferred from X chromosome calls to detect sample swaps."""
    biobank = Biobank(spark, data_dir, genotypes)
    return quality.infer_sex(biobank.calls(), biobank.table("participants"))


def sex_chromosome_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Compute X and Y allele frequencies adjusted for ploidy, which the standard table ignores."""
    biobank = Biobank(spark, data_dir, genotypes)
    sexes = biobank.table("participants").select("sample_id", "sex")
    members = arm_members(biobank.table("cohort_members"), cohorts).join(
        sexes, "sample_id"
    )
    return ploidy_aware_frequencies(biobank.calls(), members)


def replicate_concordance(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Compute concordance between consecutive runs of each sample to assess call reliability."""
    return quality.compute_replicate_concordance(
        Biobank(spark, data_dir, genotypes).calls()
    )


def centre_effect_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    min_maf: float = DEFAULT_MIN_MAF,
) -> DataFrame:
    """Compare each recruiting centre's allele frequencies with the rest to detect batch effects."""
    biobank = Biobank(spark, data_dir, genotypes)
    calls = biobank.calls()
    participants = biobank.table("participants")
    return quality.compare_centres(calls, participants, min_maf)
