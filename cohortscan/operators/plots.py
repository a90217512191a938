"""Manhattan plot data: autosomal results, downsampled and positioned along the genome."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.loci import with_locus
from cohortscan.functions.significance import SIGNAL_LOG10P
from cohortscan.operators.joins import summary_join
from cohortscan.operators.ranking import DEFAULT_SEED, draw, with_rank
from cohortscan.operators.results import (
    STUDY_KEY,
    filter_non_signals,
    filter_signals,
    filter_tested,
)
from cohortscan.sources.scratch import materialize

GENOME_ORDER = ("chrom", "bp", "variant_id")


@dataclass(frozen=True)
class Thinning:
    """Downsampling settings for a study's plot: keep all signals and randomly sample the rest.

    Attributes:
        n: Number of rows to sample.
        threshold: Rows scoring above this value are signals.
        seed: Random seed for reproducible sampling.
        compat: Sample from all rows, as legacy plots did, so a signal can appear twice.
    """

    n: int = 10_000
    threshold: float = SIGNAL_LOG10P
    seed: int = DEFAULT_SEED
    compat: bool = False


def filter_autosomes(results: DataFrame) -> DataFrame:
    """Return the rows on chromosomes 1 to 22, with locus columns and a numeric ``chrom``.

    X, Y, MT, other contigs and IDs that aren't loci have no position on the plot's axis.
    """
    autosomal = with_locus(results).filter("chrom_number IS NOT NULL")
    return autosomal.withColumn("chrom", F.col("chrom_number")).drop("chrom_number")


def with_genome_rank(variants: DataFrame) -> DataFrame:
    """Add locus columns to distinct variants and rank the autosomal ones in genome order."""
    loci = with_locus(variants).selectExpr(
        "*", "chrom_number IS NOT NULL AS _autosomal"
    )
    ranked = with_rank(loci, ["chrom_number", "bp", "variant_id"], ["_autosomal"])
    return ranked.selectExpr(
        "* EXCEPT (_autosomal, rank, n_ranked)",
        "IF(_autosomal, rank, NULL) AS genome_rank",
    )


def thin_points(
    points: DataFrame, thinning: Thinning, identity: str = "line_id"
) -> DataFrame:
    """Return each study's signals and sampled rows, with ``origin`` set to 'signal' or 'draw'.

    ``points`` is scanned three times, so it should be materialized or cheap to recompute.
    """
    candidates = (
        filter_tested(points)
        if thinning.compat
        else filter_non_signals(points, thinning.threshold)
    )
    sampled = draw(candidates, thinning.n, identity, STUDY_KEY, thinning.seed)
    signals = filter_signals(points, thinning.threshold).selectExpr(
        "*", "'signal' AS origin"
    )
    return signals.unionByName(sampled.selectExpr(*points.columns, "'draw' AS origin"))


def manhattan_points(
    results: DataFrame, thinning: Thinning = Thinning(), identity: str = "line_id"
) -> DataFrame:
    """Return each study's downsampled autosomal rows with locus columns, ``is_signal`` and ``x``.

    ``x`` is the cumulative genome position; each chromosome's length is its last tested position.
    """
    points = materialize(filter_autosomes(filter_tested(results)))
    chrom_lengths = points.groupBy(*STUDY_KEY, "chrom").agg(F.expr("max(bp) AS length"))
    end_sql = "sum(length) OVER (PARTITION BY file_name ORDER BY chrom)"
    offsets = chrom_lengths.selectExpr(
        *STUDY_KEY, "chrom", f"{end_sql} - length AS start"
    )
    joined = summary_join(
        thin_points(points, thinning, identity), offsets, [*STUDY_KEY, "chrom"]
    )
    return joined.selectExpr(
        *points.columns, "origin = 'signal' AS is_signal", "start + bp AS x"
    )
