"""Map variants to genes by position or by annotation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.formulas import with_derived_columns
from cohortscan.functions.significance import with_log10p
from cohortscan.operators.association import WALD_STATISTIC
from cohortscan.operators.cohorts import Arms
from cohortscan.operators.joins import lookup_join, summary_join
from cohortscan.sources.scratch import materialize

LOSS_OF_FUNCTION = ("stop_gained", "frameshift", "splice_site")
CODING = (*LOSS_OF_FUNCTION, "missense")

_BIN_BP = 1_000_000
_MAX_BP = 10**12
# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _bin(position: str) -> str:
    return f"least(greatest({position}, 0), {_MAX_BP}) div {_BIN_BP}"


def _candidates_by_bin(genes: DataFrame, query_bins: DataFrame) -> DataFrame:
    """Return the genes overlapping each query bin, plus the nearest gene on either side."""
    intervals = genes.selectExpr(
        "chrom",
        "least(start_bp, end_bp) AS low",
        "greatest(start_bp, end_bp) AS high",
        "struct(gene_id, symbol, start_bp, end_bp) AS gene",
    )
    binned = intervals.selectExpr(
        "*", f"explode(sequence({_bin('low')}, {_bin('high')})) AS _bin"
    )
    genes_by_bin = binned.groupBy("chrom", "_bin").agg(
        F.expr("collect_list(gene) AS inside"),
        F.expr("min(struct(~high, gene)) AS ends_last"),
        F.expr("min(struct(low, gene)) AS starts_first"),
    )
    window_template = "PARTITION BY chrom ORDER BY _bin {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bins = genes_by_bin.join(
        query_bins.selectExpr("*", "true AS is_wanted"), ["chrom", "_bin"], "full"
    )
    with_flanking_genes = bins.selectExpr(
        "*",
        f"min(ends_last) OVER ({window_template.format('ASC')}) AS before",
        f"min(starts_first) OVER ({window_template.format('DESC')}) AS after",
    )
    nearby_genes = "array_compact(array_union(coalesce(inside, array()), array(before.gene, after.gene)))"
    return with_flanking_genes.filter("is_wanted").selectExpr(
        "chrom", "_bin", f"{nearby_genes} AS _nearby"
    )


def with_nearest_gene(loci: DataFrame, genes: DataFrame) -> DataFrame:
    """Add the ``gene_id``, ``symbol`` and ``distance`` of the gene nearest to ``chrom`` and ``bp``.

    There is no distance limit, and ties are broken by the lowest ID. ``n_overlapping`` counts the
    genes that contain the position. Each row is compared only with the few genes that can be
    nearest to some position in its bin. ``loci`` is read twice.
    """
    binned = loci.selectExpr("*", f"{_bin('bp')} AS _bin")
    candidates = _candidates_by_bin(genes, binned.select("chrom", "_bin").distinct())
    intermediates = {
        "_options": """transform(_nearby, gene -> struct(
            IF(bp >= gene.start_bp AND bp <= gene.end_bp, 0,
               least(abs(bp - gene.start_bp), abs(bp - gene.end_bp))) AS distance,
            gene.gene_id AS gene_id, gene.symbol AS symbol))""",
        "_nearest": "array_min(_options)",
    }
    outputs = {
        **{name: f"_nearest.{name}" for name in ("gene_id", "symbol", "distance")},
        "n_overlapping": "bigint(size(filter(_options, option -> option.distance = 0)))",
    }
    annotated = with_derived_columns(
        summary_join(binned, candidates, ["chrom", "_bin"]), intermediates, outputs
    )
    return annotated.selectExpr(*loci.columns, *outputs)


def burden_test(
    calls: DataFrame,
    arms: Arms,
    annotations: DataFrame,
    consequences: Sequence[str] = LOSS_OF_FUNCTION,
    max_carrier_percent: float = 1,
) -> DataFrame:
    """Compare case and control carrier counts per gene for rare variants with ``consequences``.

    The arms must be disjoint. The Haldane-Anscombe correction adds 0.5 to each of the four cells,
    so the odds ratio stays finite when one arm has no carriers.
    """
    damaging = annotations.filter(F.col("consequence").isin(*consequences))
    variant_genes = damaging.filter("gene_id IS NOT NULL").select("a_id", "gene_id")
    gene_calls = lookup_join(calls, variant_genes.select("a_id"), "a_id", "left_semi")
    carriers = materialize(
        arms.label(gene_calls).select("a_id", "sample_id", "is_case").distinct()
    )
    rare_variants = carriers.groupBy("a_id").count()
    rare_variants = rare_variants.filter(
        f"100 * count <= {max_carrier_percent} * {arms.n_total}L"
    )
    qualifying = materialize(
        variant_genes.distinct().join(rare_variants, "a_id", "left_semi")
    )

    gene_carriers = lookup_join(carriers, qualifying, "a_id").select(
        "gene_id", "sample_id", "is_case"
    )
    carrier_counts = (
        gene_carriers.distinct()
        .groupBy("gene_id")
        .agg(
            F.expr("count_if(is_case) AS case_carriers"),
            F.expr("count_if(NOT is_case) AS control_carriers"),
        )
    )
    variant_counts = qualifying.groupBy("gene_id").agg(F.expr("count(*) AS n_variants"))
    cells = {
        "_a": "case_carriers + 0.5D",
        "_b": f"{arms.n_cases} - case_carriers + 0.5D",
        "_c": "control_carriers + 0.5D",
        "_d": f"{arms.n_controls} - control_carriers + 0.5D",
    }
    effect = {
        "beta": "ln(_a * _d / (_b * _c))",
        "se": "sqrt(1 / _a + 1 / _b + 1 / _c + 1 / _d)",
    }
    return with_log10p(
        with_derived_columns(
            variant_counts.join(carrier_counts, "gene_id"), cells, effect
        ),
        WALD_STATISTIC,
    )


def estimate_carriers(calls: DataFrame, annotations: DataFrame) -> DataFrame:
    """Estimate the distinct carriers per gene and consequence, and per gene, using HyperLogLog.

    Only bounded-size sketches are shuffled. A gene's sketch merges its per-consequence sketches.
    """
    variant_genes = (
        annotations.select("a_id", "gene_id", "consequence").dropna().distinct()
    )
    sketches = (
        lookup_join(calls.select("sample_id", "a_id"), variant_genes, "a_id")
        .groupBy("gene_id", "consequence")
        .agg(F.hll_sketch_agg("sample_id", _SKETCH_BITS).alias("sketch"))
    )
    consequence_estimate = (
        "struct(consequence, hll_sketch_estimate(sketch) AS carriers)"
    )
    per_gene = sketches.groupBy("gene_id").agg(
        F.expr(f"collect_list({consequence_estimate}) AS kinds"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS gene_carriers"),
    )
    clamped_gene_estimate = (
        "greatest(gene_carriers, array_max(kinds.carriers)) AS gene_carriers"
    )
    return per_gene.selectExpr("gene_id", "inline(kinds)", clamped_gene_estimate)
