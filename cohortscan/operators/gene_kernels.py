"""A variance-component test (SKAT) of each gene's rare variants (Wu et al. 2011).

Variant scores are squared before summing, so effects in opposite directions don't cancel as they
do in a burden test. The null distribution depends on the gene's kernel, the covariance matrix of
its variants. Few samples carry two rare variants of one gene, so the kernel is built from sparse
aggregates, and the input to a gene's task doesn't grow with the number of samples.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.chi2_mixture import mixture_log10p
from cohortscan.functions.significance import MAX_LOG10P
from cohortscan.operators.cohorts import Arms
from cohortscan.operators.frequencies import select_dosages, deduplicate_calls
from cohortscan.operators.graphs import label_components
from cohortscan.operators.joins import lookup_join, repartition_across_cluster
from cohortscan.sources.scratch import materialize

# The Beta(1, 25) density at a variant's frequency, which upweights the rarest variants.
_WEIGHT = "25 * pow(1 - frequency, 24)"
_BLOCK_VARIANTS = 256


def _downdate_eigenvalues(values: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute the eigenvalues of ``diag(values) - outer(vector, vector)``, assumed non-negative.

    The eigenvalues interlace with ``values``, so each is found by bisection (Golub 1973).
    """
    order = np.argsort(values)
    values = values[order]
    squares = vector[order] ** 2
    low = np.append(0, values[:-1])
    high = values.copy()
    unconverged = np.flatnonzero(high - low > 1e-9 * values[-1])
    for active in np.array_split(unconverged, 1 + len(unconverged) // _BLOCK_VARIANTS):
        while len(active := active[high[active] - low[active] > 1e-9 * values[-1]]):
            mid = (low[active] + high[active]) / 2
            above_root = (squares / (values - mid[:, None])).sum(1) > 1
            high[active[above_root]], low[active[~above_root]] = (
                mid[above_root],
                mid[~above_root],
            )
    return high


def kernel_eigenvalues(
    coords: np.ndarray, products: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    """Compute the eigenvalues of a sparse symmetric matrix minus ``outer(mean, mean)``.

    The matrix is in COO format: ``products`` holds the values and the two rows of ``coords`` their
    indices. It splits into connected components of variants that share carriers, which are solved
    block by block so that a large gene needs no large dense matrix.
    """
    component_ids = label_components(len(mean), coords)
    block_ids = np.cumsum(np.bincount(component_ids))[component_ids] // _BLOCK_VARIANTS
    values, projections = [], []
    for block_id in np.unique(block_ids):
        block_indices = np.flatnonzero(block_ids == block_id)
        entry_mask = block_ids[coords[0]] == block_id
        dense = np.zeros((len(block_indices), len(block_indices)))
        rows, cols = block_indices.searchsorted(coords[:, entry_mask])
        dense[rows, cols] = dense[cols, rows] = products[entry_mask]
        if len(block_indices) == len(mean):
            return np.linalg.eigvalsh(dense - np.outer(mean, mean))
        spectrum = np.linalg.eigh(dense)
        values.append(spectrum.eigenvalues)
        projections.append(mean[block_indices] @ spectrum.eigenvectors)
    return _downdate_eigenvalues(np.concatenate(values), np.concatenate(projections))


def _gene_log10p(
    statistic: float, entries: pa.StructArray, n: int, n_cases: int
) -> float:
    a, b, products, totals = entries.flatten()
    on_diagonal = pc.equal(a, b)
    coords = np.array(
        [pc.index_in(variant_ids, a.filter(on_diagonal)) for variant_ids in (a, b)]
    )
    mean = np.array(totals.filter(on_diagonal)) / np.sqrt(n)
    variances = (
        kernel_eigenvalues(coords, np.array(products), mean)
        * n_cases
        * (n - n_cases)
        / n**2
    )
    return min(mixture_log10p(statistic, variances), MAX_LOG10P)


def _dosage_cross_products(genotypes: DataFrame, variants: DataFrame) -> DataFrame:
    """Sum the weighted dosage ``product`` for each pair of a gene's variants sharing a carrier."""
    weighted = lookup_join(
        genotypes, variants.select("variant_id", "gene_id", "w"), "variant_id"
    )
    sample_variants = weighted.groupBy("gene_id", "sample_id").agg(
        F.expr("sort_array(collect_list(struct(variant_id, w * dosage AS x))) AS held")
    )
    exploded = sample_variants.filter("size(held) > 1").selectExpr(
        "*", "posexplode(held) AS (place, one)"
    )
    pairs = exploded.selectExpr(
        "*", "explode(slice(held, place + 2, size(held))) AS two"
    )
    pair_keys = F.expr("one.variant_id AS a"), F.expr("two.variant_id AS b")
    return pairs.groupBy("gene_id", *pair_keys).agg(
        F.expr("sum(one.x * two.x) AS product")
    )


def variance_test(
    calls: DataFrame, arms: Arms, variant_genes: DataFrame, max_frequency: float = 0.01
) -> DataFrame:
    """Compute ``n_variants``, ``q_stat`` and ``log10p`` per gene with a rare variant in either arm.

    ``variant_genes`` maps variants (``a_id``) to genes; duplicates are ignored. The arms must be
    disjoint. The result is empty if either arm is empty.
    """
    n, n_cases = arms.n_total, arms.n_cases
    variant_genes = variant_genes.select("a_id", "gene_id").dropna()
    gene_calls = select_dosages(
        lookup_join(calls, variant_genes.select("a_id"), "a_id", "left_semi")
    )
    genotypes = materialize(
        deduplicate_calls(arms.label(gene_calls).drop("is_control"))
    )
    counts = genotypes.groupBy("variant_id").agg(
        F.expr("sum(dosage) AS alleles"),
        F.expr("sum(dosage * dosage) AS squares"),
        F.expr(
            f"sum(dosage * IF(is_case, {n - n_cases}L, -{n_cases}L)) / {n} AS excess"
        ),
        F.expr(f"sum(dosage) / {2 * n} AS frequency"),
    )
    rare_variants = counts.filter(
        f"frequency <= {max_frequency}D AND {0 < n_cases < n}"
    )
    with_genes = rare_variants.join(
        variant_genes.toDF("variant_id", "gene_id").distinct(), "variant_id"
    )
    variants = materialize(with_genes.selectExpr("*", f"{_WEIGHT} AS w"))
    diagonal = variants.selectExpr(
        "gene_id",
        "variant_id AS a",
        "variant_id AS b",
        "w * w * squares AS product",
        "w * alleles AS total",
        "w * excess AS score",
    )
    entries = diagonal.unionByName(
        _dosage_cross_products(genotypes, variants), allowMissingColumns=True
    )
    genes = (
        repartition_across_cluster(entries, "gene_id")
        .groupBy("gene_id")
        .agg(
            F.expr("count(score) AS n_variants"),
            F.expr("sum(score * score) AS q_stat"),
            F.expr("collect_list(struct(a, b, product, total)) AS entries"),
        )
    )

    @F.arrow_udf("double")
    def compute_log10p(statistics: pa.Array, kernels: pa.Array) -> pa.Array:
        gene_inputs = zip(statistics.to_pylist(), kernels)
        return pa.array(
            [_gene_log10p(q, kernel.values, n, n_cases) for q, kernel in gene_inputs],
            pa.float64(),
        )

    return genes.withColumn("log10p", compute_log10p("q_stat", "entries")).drop(
        "entries"
    )
