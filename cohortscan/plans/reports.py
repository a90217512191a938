"""Jobs for loading, summarising and downstream analysis of completed study results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.loci import AUTOSOMES, with_locus
from cohortscan.operators import fine_mapping, linkage, results
from cohortscan.operators.genes import with_nearest_gene
from cohortscan.operators.instruments import estimate_causal_effects, choose_instruments
from cohortscan.operators.joint_weights import Penalties, joint_weights
from cohortscan.operators.marker_pairs import PackedPanel
from cohortscan.operators.plots import (
    GENOME_ORDER,
    Thinning,
    manhattan_points,
    filter_autosomes,
    thin_points,
)
from cohortscan.operators.ranking import DEFAULT_SEED, draw
from cohortscan.operators.scans import score_samples
from cohortscan.sources.outputs import write_partitioned
from cohortscan.sources.results_csv import RESULT_COLUMNS, parse_lines, read_lines
from cohortscan.sources.scratch import materialize, resolve_output_folder
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank

DEFAULT_TITLE = "Manhattan Plot"
DEFAULT_PLOT_NAME = "manhattan"

_SCORED_LINE = ("file_name", "line_id", "variant_id", "log10p")
_PLOT_ORDER = (*GENOME_ORDER, "line_id")


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.records(Biobank(spark, data_dir).table("result_lines"))


def _load_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.first_per_variant(_load_records(spark, data_dir))


def results_csv_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse raw results lines and write them as a typed table partitioned by status.

    Valid records go to ``lines/status=record``. Malformed lines are quarantined in
    ``lines/status=malformed``, the only partition that retains the raw text.
    """
    parsed = parse_lines(Biobank(spark, data_dir).table("result_lines"))
    output = parsed.withColumn(
        "line_text", F.expr("IF(status = 'malformed', line_text, NULL)")
    )
    written = write_partitioned(
        output, f"{resolve_output_folder(spark, out_dir, 'load')}/lines", "status"
    )
    return written.selectExpr("file_name", "line_id", "status", *RESULT_COLUMNS)


def _write_plot_table(
    records: DataFrame, path: str, title: str, thinning: Thinning
) -> DataFrame:
    points = manhattan_points(records.select(*_SCORED_LINE), thinning)
    written = write_partitioned(
        points.withColumn("title", F.lit(title)), path, "file_name", _PLOT_ORDER
    )
    return written.selectExpr(
        *(
            "file_name",
            "line_id",
            "variant_id",
            "chrom",
            "bp",
            "ref_allele",
            "alt_allele",
        ),
        *("log10p", "is_signal", "x"),
    )


def plot_table_from_csv(
    spark: SparkSession,
    csv: str | list[str],
    out: str = DEFAULT_PLOT_NAME,
    title: str = DEFAULT_TITLE,
    thinning: Thinning = Thinning(),
) -> DataFrame:
    """Build the Manhattan plot table from results CSV files, write it to ``out`` and return it."""
    return _write_plot_table(
        results.records(read_lines(spark, csv)), out, title, thinning
    )


def manhattan_table(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = DEFAULT_TITLE,
    thinning: Thinning = Thinning(),
    out_name: str = DEFAULT_PLOT_NAME,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each results file's downsampled autosomal rows in genome order for plotting.

    Skips headers, malformed lines, untested variants and IDs that cannot be parsed as loci.
    """
    path = f"{resolve_output_folder(spark, out_dir, 'plot')}/{out_name}"
    return _write_plot_table(_load_records(spark, data_dir), path, title, thinning)


def thinned_results(
    spark: SparkSession,
    data_dir: str,
    *,
    thinning: Thinning = Thinning(),
    out_dir: str | None = None,
) -> DataFrame:
    """Write each file's autosomal signals and a sample of its other rows, in genome order."""
    points = filter_autosomes(results.filter_tested(_load_records(spark, data_dir)))
    thinned = thin_points(
        materialize(points.select(*_SCORED_LINE, "chrom", "bp")), thinning
    ).select("file_name", "line_id", "origin", "variant_id", "chrom", "bp", "log10p")
    path = f"{resolve_output_folder(spark, out_dir, 'plot')}/thinned"
    return write_partitioned(thinned, path, "file_name", _PLOT_ORDER)


def thinned_results_compat(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Downsample in legacy mode: keep all signals plus a sample of all rows, including signals."""
    return thinned_results(
        spark, data_dir, thinning=Thinning(compat=True), out_dir=out_dir
    )


def seeded_sample(
    spark: SparkSession, data_dir: str, *, n: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible sample of exactly ``n`` records per results file for spot checks."""
    sampled = draw(
        _load_records(spark, data_dir), n, "line_id", results.STUDY_KEY, seed
    )
    return sampled.select("file_name", "draw_no", "n_records", "line_id", "variant_id")


def top_hits(spark: SparkSession, data_dir: str, *, n: int = 100) -> DataFrame:
    """Return each file's most significant variants with odds ratios and confidence intervals."""
    return results.top_variants(_load_variants(spark, data_dir), n)


def genomic_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each study's genomic inflation factor and adjust its test statistics for it."""
    return results.apply_genomic_control(_load_variants(spark, data_dir))


def qq_table(
    spark: SparkSession, data_dir: str, *, head: int = 1000, step: int = 100
) -> DataFrame:
    """Build a downsampled table of observed and expected ``log10p`` for each study's Q-Q plot."""
    return results.quantile_pairs(_load_variants(spark, data_dir), head, step)


def fdr_adjustment(
    spark: SparkSession, data_dir: str, *, rate: float = 0.05
) -> DataFrame:
    """Apply FDR and Bonferroni multiple-testing corrections within each study."""
    return results.correct_for_multiple_testing(_load_variants(spark, data_dir), rate)


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    per_milles: tuple[int, ...] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate each study's score quantiles for rare and common variants, to check calibration."""
    return results.score_quantiles(_load_records(spark, data_dir), per_milles)


def significant_loci(
    spark: SparkSession, data_dir: str, *, max_gap: int = 500_000
) -> DataFrame:
    """Merge nearby genome-wide significant variants into loci and identify their lead variants."""
    return results.merge_into_loci(_load_variants(spark, data_dir), max_gap)


def hit_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each signal variant with its nearest gene."""
    hits = with_locus(results.filter_signals(_load_variants(spark, data_dir))).filter(
        "bp IS NOT NULL"
    )
    loci = materialize(hits.select("file_name", "variant_id", "log10p", "chrom", "bp"))
    return with_nearest_gene(loci, Biobank(spark, data_dir).table("genes")).drop(
        "chrom", "bp"
    )


def replication_check(
    spark: SparkSession,
    data_dir: str,
    *,
    discovery: str = "tinnitus_discovery.csv",
    replication: str = "tinnitus_replication.csv",
) -> DataFrame:
    """Check which signals from the discovery study replicate in an independent study."""
    variants = _load_variants(spark, data_dir)
    return results.check_replication(
        variants.filter(F.col("file_name") == discovery),
        variants.filter(F.col("file_name") == replication),
    )


def polygenic_scores(
    spark: SparkSession, data_dir: str, *, genotypes: str = GENOTYPE_TABLE
) -> DataFrame:
    """Compute a polygenic score per participant and study from signal variant effect sizes."""
    biobank = Biobank(spark, data_dir, genotypes)
    weights = results.filter_signals(_load_variants(spark, data_dir)).filter(
        "beta IS NOT NULL"
    )
    return score_samples(biobank.calls(), biobank.table("participants"), weights)


def ld_clumping(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    window: int = 250_000,
    min_r2: float = 0.5,
) -> DataFrame:
    """Clump each study's signal markers by LD, with the most significant as each clump's lead."""
    biobank = Biobank(spark, data_dir, genotypes)
    markers = biobank.table("marker_panel")
    signals = results.filter_signals(_load_variants(spark, data_dir)).drop("beta", "se")
    candidates = materialize(signals.join(markers, signals.variant_id == markers.a_id))
    panel = PackedPanel.build(
        biobank.calls(),
        candidates.select(*markers.columns).distinct(),
        biobank.table("participants"),
    )
    ld_pairs = linkage.correlate_nearby(panel, window).filter(f"r2 >= {min_r2}D")
    return linkage.clump(candidates, ld_pairs)


def ld_score_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    window: int = 1_000_000,
    min_maf: float = 0.01,
) -> DataFrame:
    """Regress each study's test statistics on marker LD scores.

    The slope reflects polygenic signal, and an intercept above 1 indicates confounding.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    markers = biobank.table("marker_panel").filter(f"chrom IN {AUTOSOMES}")
    panel = PackedPanel.build(biobank.calls(), markers, biobank.table("participants"))
    ld_scores = linkage.ld_scores(panel.common(min_maf), window)
    return linkage.regress_on_ld(_load_variants(spark, data_dir), ld_scores)


def ld_aware_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    max_gap: int = 500_000,
    penalties: Penalties = Penalties(),
) -> DataFrame:
    """Convert each study's effect sizes to sparse, LD-adjusted polygenic weights.

    The adjustment avoids double-counting correlated signals. LD is computed over all participants.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    markers = biobank.table("marker_panel").filter(f"chrom IN {AUTOSOMES}")
    panel = PackedPanel.build(biobank.calls(), markers, biobank.table("participants"))
    variants = results.first_per_variant(
        _load_records(spark, data_dir), "n_cases", "n_controls"
    )
    return joint_weights(variants, panel, max_gap, penalties)


def mendelian_randomization(
    spark: SparkSession, data_dir: str, *, max_gap: int = 500_000
) -> DataFrame:
    """Estimate pairwise causal effects between study traits, using lead variants as instruments."""
    return estimate_causal_effects(
        choose_instruments(_load_variants(spark, data_dir), max_gap)
    )


def credible_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap: int = 500_000,
    coverage: float = 0.95,
) -> DataFrame:
    """Return the smallest credible set of candidate causal variants for each significant locus."""
    return fine_mapping.credible_variants(
        _load_variants(spark, data_dir), max_gap, coverage
    )


def colocalization(
    spark: SparkSession, data_dir: str, *, max_gap: int = 500_000
) -> DataFrame:
    """Assess whether two studies share a causal variant at each significant locus."""
    return fine_mapping.colocalize(_load_variants(spark, data_dir), max_gap)
