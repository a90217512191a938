"""Linear mixed-model association scan that adjusts for relatedness and population structure.

Step one estimates each sample's polygenic background with a ridge regression of case status on the
panel markers, equivalent to the mixed model whose kinship those markers define. The penalty is
chosen by restricted maximum likelihood (REML), and the model is refitted leaving one chromosome out
(LOCO) so that no variant is adjusted for itself. Step two tests every variant against the
residuals, in one aggregation over the calls. As in Svishcheva et al. (2012), a single calibration
factor approximates each variant's exact variance, which would need its own linear solve. The exact
variance can then be computed for high-scoring variants, or for all of them.
Case status is binary, so tail probabilities come from a saddlepoint approximation.

The correction depends on how well the panel captures kinship. A few hundred markers capture
ancestry but only part of family relatedness, which requires thousands.
"""

from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.formulas import with_derived_columns
from cohortscan.functions.loci import chromosome
from cohortscan.functions.saddlepoint import NORMAL_APPROX_THRESHOLD, two_sided_log10p
from cohortscan.functions.significance import MAX_LOG10P, with_log10p
from cohortscan.functions.sorted_batches import Batches
from cohortscan.operators.association import WALD_STATISTIC, maf_filter_sql
from cohortscan.operators.genotypes import (
    assign_sample_indices,
    pack_genotypes,
    unpack_genotypes,
)
from cohortscan.operators.joins import (
    can_broadcast,
    collect_bounded,
    measure_memory_size,
    repartition_across_cluster,
)
from cohortscan.operators.krylov import Spectrum, block_width
from cohortscan.operators.panel import GenotypeMatrix, to_matrix
from cohortscan.sources.scratch import materialize

_HERITABILITY_GRID = np.linspace(0.001, 0.95, 950)
_REFERENCE_BIRTH_YEAR = 1970
# Maximum markers sampled per batch for the calibration factor, and its target relative error.
_GAUGES, _CALIBRATION_ERROR = 128, 0.005
_RESIDUAL_BINS = 24


@dataclass(frozen=True)
class RidgeFit:
    """The step-one ridge regression, used to compute a variant's exact variance.

    Attributes:
        orthonormal, on_covariates: The transform that orthonormalises the covariates, and the
            markers' inner products with the transformed covariates.
        scale, homes: Each marker's standardisation factor and chromosome index.
    """

    matrix: GenotypeMatrix
    orthonormal: np.ndarray
    on_covariates: np.ndarray
    scale: np.ndarray
    homes: np.ndarray
    spectrum: Spectrum
    penalty: float

    def explained(self, calls: DataFrame, variants: DataFrame) -> DataFrame:
        """Return each variant's sum of squares explained by markers on other chromosomes.

        One pass over the samples computes all variant-marker products. If the spectrum is complete,
        the systems are solved on the executors. Otherwise the driver solves them in blocks of
        variants, and each block takes further passes.
        """
        spectrum = self.spectrum
        penalty = self.penalty
        chrom_indices = self.homes
        scale = self.scale
        covariate_coefs = self.orthonormal @ self.on_covariates
        m = len(self.homes)

        def solve_batches(batches: Batches) -> Batches:
            for batch in batches:
                sums = to_matrix(batch["values"])
                rhs = (sums[:, :m] - sums[:, m + 1 :] @ covariate_coefs).T * scale
                loco_mask = chrom_indices[:, None] != np.array(batch["residual_no"]) - 1
                explained = (rhs * spectrum.solve(rhs, penalty, loco_mask, 1e-5)).sum(0)
                yield pa.record_batch(
                    {"variant_id": batch["a_id"], "explained": explained}
                )

        row_id_sql = "monotonically_increasing_id() AS number"
        indexed = materialize(
            variants.selectExpr("variant_id AS a_id", "residual_no", row_id_sql)
        )
        products = self.matrix.products_with_variants(calls, indexed, "terms")
        products = products.join(indexed, "number")
        schema = "variant_id string, explained double"
        if spectrum.is_complete:
            return materialize(products.mapInArrow(solve_batches, schema))
        result = variants.limit(0).selectExpr("variant_id", "0D AS explained")
        batch_size = block_width(max(m, 1000))
        blocks = products.repartition(1 + indexed.count() // batch_size)
        for block in batched(blocks.toLocalIterator(), batch_size):
            batch = pa.RecordBatch.from_pylist([row.asDict() for row in block])
            solved = pa.Table.from_batches(solve_batches([batch]))
            result = result.union(
                materialize(calls.sparkSession.createDataFrame(solved))
            )
        return result


@dataclass(frozen=True)
class BackgroundModel:
    """The polygenic background model fitted in step one.

    Attributes:
        samples: ``sample_id`` and ``scores``: ``n_covariates`` orthonormal covariates, then the
            residual given all markers, then the LOCO residual for each of ``chromosomes``.
        variances: The noise variance for each residual.
        calibration: The typical fraction of a variant's variance not explained by the background.
        heritability: The fraction of the variance in case status explained by the markers.
    """

    samples: DataFrame
    n_samples: int
    n_cases: int
    n_covariates: int
    chromosomes: list[str]
    variances: list[float]
    calibration: float
    heritability: float
    ridge: RidgeFit


def _covariate_columns(samples: DataFrame) -> list[Column]:
    """Build intercept, sex, birth year and ancestry columns. Nulls form their own category."""
    ancestries = collect_bounded(
        samples.select("ancestry").dropna().distinct(), "ancestries"
    )
    terms = ("1", "sex <=> 'F'", "sex <=> 'M'", "birth_year IS NULL")
    return [
        *(F.expr(f"double({term})") for term in terms),
        F.expr(f"coalesce(double(birth_year) - {_REFERENCE_BIRTH_YEAR}, 0)"),
        *(
            F.col("ancestry").eqNullSafe(name).cast("double")
            for (name,) in sorted(ancestries)
        ),
    ]


def _estimate_heritability(
    spectrum: Spectrum, outcome_products: np.ndarray, total_ss: float, dof: int
) -> float:
    """Estimate heritability by REML. ``total_ss`` is the outcome's sum of squares."""
    penalties = max(len(outcome_products), 1) * (1 / _HERITABILITY_GRID[:, None] - 1)
    explained_ss = (
        (outcome_products @ spectrum.vectors) ** 2 / (spectrum.values + penalties)
    ).sum(1)
    residual_ss = np.maximum(total_ss - explained_ss, np.finfo(float).tiny)
    deviance = np.log1p(spectrum.values / penalties) @ spectrum.counts + dof * np.log(
        residual_ss
    )
    return float(_HERITABILITY_GRID[deviance.argmin()])


def _calibration_factor(
    spectrum: Spectrum, penalty: float, chrom_indices: np.ndarray
) -> float:
    """Estimate the mean fraction of a marker's variance not explained by its LOCO background."""
    m, ratios = len(chrom_indices), []
    batch_size = min(_GAUGES, 2 * block_width(max(m, 1)))
    for marker_indices in batched(np.random.default_rng(0).permutation(m), batch_size):
        one_hot = np.arange(m)[:, None] == marker_indices
        rhs = spectrum.multiply(one_hot.astype(float))
        solution = spectrum.solve(
            rhs,
            penalty,
            chrom_indices[:, None] != chrom_indices @ one_hot,
            tolerance=1e-2,
        )
        ratios.extend(
            1 - (rhs * solution).sum(0) / np.maximum((rhs * one_hot).sum(0), 1e-9)
        )
        if np.std(ratios) <= _CALIBRATION_ERROR * np.mean(ratios) * np.sqrt(
            len(ratios)
        ):
            break
    return float(np.mean(ratios or 1))


def fit_background_model(matrix: GenotypeMatrix) -> BackgroundModel:
    """Fit the polygenic background model (step one).

    The matrix rows must have ``is_case``, ``sex``, ``birth_year`` and ``ancestry``.
    """
    covariates = _covariate_columns(matrix.rows)
    terms = F.array(F.expr("double(is_case)"), *covariates).alias("terms")
    matrix = matrix.with_rows(matrix.rows.select("sample_id", "alleles", terms))
    # Product rows are the markers followed by the terms: outcome, intercept, other covariates.
    m = len(matrix.markers)
    cross_products, fixed_products = np.split(
        matrix.products_with("terms", 1 + len(covariates)), [m + 1]
    )
    allele_counts = cross_products[:m, 1]
    n_cases = int(fixed_products[0, 0])
    n = int(fixed_products[0, 1])

    # Regress the covariates out of the markers and the outcome, and standardise the markers.
    values, vectors = np.linalg.eigh(fixed_products[:, 1:])
    independent = values > 1e-12 * values.max()
    orthonormal = vectors[:, independent] / np.sqrt(values[independent])
    covariate_products = (cross_products[:, 1:] @ orthonormal).T
    means = allele_counts / max(n, 1)
    scale = np.append((means * (1 - means / 2)) ** -0.5, 1)[:, None]
    outcome_products = (
        cross_products[:, :1] - covariate_products.T @ covariate_products[:, m:]
    ) * scale
    dof = max(n - independent.sum(), 1)

    def multiply_gram(vectors: np.ndarray) -> np.ndarray:
        scaled = vectors * scale[:m]
        projections = covariate_products[:, :m]
        return (
            matrix.gram_times(scaled) - projections.T @ (projections @ scaled)
        ) * scale[:m]

    spectrum = Spectrum.of(multiply_gram, outcome_products[:m])
    # Rescale the eigenvalue counts to match the exact trace, which removes most of their noise.
    squares = matrix.sum(lambda _, dosages: np.square(dosages).sum(0), (m,))
    trace = (squares - np.square(covariate_products[:, :m]).sum(0)) @ np.square(
        scale[:m, 0]
    )
    counts = spectrum.counts * trace / max(spectrum.counts @ spectrum.values, 1e-9)
    spectrum = replace(spectrum, counts=counts)
    heritability = _estimate_heritability(
        spectrum, outcome_products[:m, 0], outcome_products[m, 0], dof
    )
    penalty = m * (1 / heritability - 1)
    chromosomes, chrom_indices = np.unique(matrix.markers["chrom"], return_inverse=True)
    loco_mask = chrom_indices[:, None] != np.arange(-1, len(chromosomes))
    ridge_coefs = spectrum.solve(
        np.broadcast_to(outcome_products[:m], loco_mask.shape), penalty, loco_mask, 1e-7
    )
    residual_weights = np.vstack([-ridge_coefs, np.ones(loco_mask.shape[1])])
    raw_weights = residual_weights * scale
    weights = np.block(
        [
            [np.zeros((m + 1, orthonormal.shape[1])), raw_weights],
            [orthonormal, -orthonormal @ covariate_products @ raw_weights],
        ]
    )
    return BackgroundModel(
        samples=materialize(
            matrix.times(weights, "terms").select("sample_id", "scores")
        ),
        n_samples=n,
        n_cases=n_cases,
        n_covariates=orthonormal.shape[1],
        chromosomes=chromosomes.tolist(),
        variances=(outcome_products[:, 0] @ residual_weights / dof).tolist(),
        calibration=_calibration_factor(spectrum, penalty, chrom_indices),
        heritability=heritability,
        ridge=RidgeFit(
            matrix,
            orthonormal,
            covariate_products[:, :m],
            scale[:m],
            chrom_indices,
            spectrum,
            penalty,
        ),
    )


def _scores_by_word(
    sample_indices: DataFrame, background: BackgroundModel
) -> DataFrame:
    """Group sample scores into blocks of 64, aligned with the words of packed genotypes."""
    grouped = sample_indices.join(background.samples, "sample_id").groupBy(
        F.expr("seat >> 6 AS word")
    )
    score_maps = grouped.agg(
        F.expr("map_from_entries(collect_list(struct(seat & 63, scores))) AS held")
    )
    return score_maps.selectExpr(
        "word", "transform(sequence(0L, 63L), bit -> held[bit]) AS by_bit"
    )


def _with_saddlepoint_tails(
    results: DataFrame, background: BackgroundModel
) -> DataFrame:
    """Apply the saddlepoint correction to ``log10p`` for scores extreme enough that skew matters."""
    residual_sql = f"scores[{background.n_covariates}]"
    bins = background.samples.groupBy(
        F.expr(f"floor({residual_sql} * {_RESIDUAL_BINS})")
    )
    histogram = collect_bounded(
        bins.agg(F.expr(f"avg({residual_sql})"), F.count("*")), "bins of residuals"
    )
    _, bin_means, sizes = np.reshape(sorted(histogram), (-1, 3)).T

    @F.arrow_udf("double")
    def apply_saddlepoint(log10p: pa.Array, z: pa.Array, counts: pa.Array) -> pa.Array:
        corrected, z = (
            np.array(column.to_numpy(zero_copy_only=False)) for column in (log10p, z)
        )
        in_tail = np.abs(z) > NORMAL_APPROX_THRESHOLD
        corrected[in_tail] = two_sided_log10p(
            z[in_tail], to_matrix(counts)[in_tail], bin_means, sizes / sizes.sum()
        )
        return pa.array(np.minimum(corrected, MAX_LOG10P), mask=np.isnan(corrected))

    counts = F.expr("array(n_samples - n_het - n_hom, n_het, n_hom)")
    corrected_log10p = apply_saddlepoint("log10p", F.expr("beta / se"), counts)
    return (
        repartition_across_cluster(results, "variant_id")
        .withColumn("log10p", corrected_log10p)
        .drop("n_het", "n_hom")
    )


def scan_against_background(
    calls: DataFrame,
    background: BackgroundModel,
    min_maf: float = 0,
    exact_from_z: float | None = None,
) -> DataFrame:
    """Test every variant called in a sample against the background model (step two).

    Returns ``alt_freq``, ``beta``, ``se`` and ``log10p`` per variant.
    ``beta`` is the linear effect divided by the variance of case status, which approximates the log
    odds ratio. Statistics are null below ``min_maf`` and where covariates explain all the dosage.
    Genotypes stay packed until after the join, to avoid shuffling one row per genotype.

    Variants whose ``|beta / se|`` is at least ``exact_from_z`` use their exact variance. Pass 0 to
    use it for all variants.
    """
    n = background.n_samples
    n_covariates = background.n_covariates
    loco_chromosomes = F.lit(background.chromosomes).cast("array<string>")
    residual_no = F.array_position(loco_chromosomes, chromosome())
    sample_indices = assign_sample_indices(
        calls, background.samples.select("sample_id")
    )
    packed = materialize(
        pack_genotypes(calls, sample_indices).withColumn(
            "residual_no", residual_no.cast("int")
        )
    )
    word_scores = materialize(_scores_by_word(sample_indices, background))
    # Every word has scores and at most one row per variant, so no pre-filter or salting is needed.
    word_scores = word_scores.hint(
        "broadcast"
        if can_broadcast(word_scores, measure_memory_size(word_scores))
        else "merge"
    )
    scores_sql = "by_bit[int(seat & 63)]"
    sums = (
        unpack_genotypes(packed.join(word_scores, "word"))
        .groupBy("variant_id", "residual_no")
        .agg(
            F.expr(f"try_divide(sum(dosage), {2 * n}) AS alt_freq"),
            F.expr("count_if(dosage = 1) AS n_het"),
            F.expr("count_if(dosage = 2) AS n_hom"),
            F.expr("sum(dosage * dosage) AS squares"),
            F.expr(
                f"sum(dosage * {scores_sql}[{n_covariates} + residual_no]) AS score"
            ),
            *(
                F.expr(f"sum(dosage * {scores_sql}[{k}]) AS along_{k}")
                for k in range(n_covariates)
            ),
        )
        .withColumn("variance", F.get(F.lit(background.variances), "residual_no"))
    )
    outcome_variance = background.n_cases * (n - background.n_cases) / max(n * n, 1)
    intermediates = {
        "_free": " - ".join(
            ["squares", *(f"pow(along_{k}, 2)" for k in range(n_covariates))]
        ),
        "_varies": "least(_free / squares, variance) > 1e-9D",
        "_testable": f"_varies AND {maf_filter_sql('alt_freq', min_maf)}",
        "_left": f"coalesce(_free - explained, {background.calibration}D * _free)",
        "_information": "IF(_testable, _left, NULL)",
    }
    effect = {
        "beta": f"try_divide(score / _information, {outcome_variance}D)",
        "se": f"try_divide(sqrt(variance / _information), {outcome_variance}D)",
    }
    columns = (
        "variant_id",
        f"{n}L AS n_samples",
        "n_het",
        "n_hom",
        "alt_freq",
        "beta",
        "se",
    )
    fits = with_derived_columns(
        sums.selectExpr("*", "double(NULL) AS explained"), intermediates, effect
    )
    if exact_from_z is not None:
        top_hits = fits.filter(f"abs(try_divide(beta, se)) >= {exact_from_z}")
        explained = background.ridge.explained(calls, top_hits)
        fits = with_derived_columns(
            sums.join(explained, "variant_id", "left"), intermediates, effect
        )
    results = with_log10p(fits.selectExpr(*columns), WALD_STATISTIC)
    return _with_saddlepoint_tails(results, background)
