"""Logistic mixed-model association scan over a sparse kinship matrix (Chen et al. 2016).

The null model is fitted by penalised quasi-likelihood, and every variant then gets a score test
with its exact variance. The kinship matrix is block diagonal by family, so families are
partitioned into bundles that tasks solve independently. Bundles share only the fixed effects and
the variance component ``tau``, and one pass evaluates many candidate values of those. Unrelated
samples differ only by arm and covariates, so each group of identical samples (a ``cell``) is
collapsed into one weighted representative.

The fixed effects are an intercept and any covariates. The latter have a wide normal prior, so the
fit exists even where they are collinear or some group has no cases.

A task holds a bundle's kinship edges in memory, about 50 bytes each, but never a dense matrix of
the bundle. The work on a large family is split across tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.family_effects import Families
from cohortscan.functions.formulas import with_derived_columns
from cohortscan.functions.saddlepoint import NORMAL_APPROX_THRESHOLD, two_sided_log10p
from cohortscan.functions.significance import MAX_LOG10P, with_log10p
from cohortscan.operators.association import WALD_STATISTIC, maf_filter_sql
from cohortscan.operators.cohorts import Arms
from cohortscan.operators.frequencies import select_dosages, deduplicate_calls
from cohortscan.operators.genotypes import partial_genotype_counts
from cohortscan.operators.graphs import connected_components
from cohortscan.operators.joins import (
    lookup_join,
    repartition_across_cluster,
    summary_join,
)
from cohortscan.sources.scratch import materialize

MAX_TAU = 2.0
# In log odds per unit, for covariates that vary by about one unit.
PRIOR_VARIANCE = 100.0

_BUNDLE_MEMBERS = 1024
# Work per task: columns of a family's trace, and the approximate number of a bundle's calls.
_TRACE_COLUMNS = 64
_SLICE_CALLS = 2_000_000
# Points per grid search. Each narrows tau to one interval, and the final value is interpolated.
_GRIDS = (33, 17, 17)
_MOST_PASSES = 100
_RESIDUAL_BINS = 256


def _unpack_families(bundle: pa.StructScalar) -> tuple[pa.Array, Families]:
    members, edges = (
        pa.RecordBatch.from_struct_array(field.values) for field in bundle.values()
    )
    ids = members["sample_id"]
    endpoints = np.array([pc.index_in(edges[f"sample_{side}"], ids) for side in "ab"])
    family, is_case, copies = (
        np.array(members[name]) for name in ("family", "is_case", "copies")
    )
    design = np.array(members["design"].flatten()).reshape(len(ids), -1)
    return ids, Families(
        family, is_case, design, copies, endpoints, np.array(edges["kinship"])
    )


def _with_design(members: DataFrame) -> tuple[DataFrame, int]:
    """Return members with a ``design`` vector (intercept, then ``covariates``) and its length."""
    covariates_sql = (
        "CAST(covariates AS array<double>)"
        if "covariates" in members.columns
        else "array()"
    )
    design_df = members.selectExpr(
        "sample_id", "is_case", f"concat(array(1D), {covariates_sql}) AS design"
    )
    width_sql = "IF(forall(design, x -> abs(x) < double('inf')), size(design), 0)"
    widths = [row[0] for row in design_df.selectExpr(width_sql).distinct().take(2)]
    if len(widths) != 1 or not widths[0]:
        raise ValueError(
            "there must be members, all with equally many finite covariates"
        )
    return design_df, widths[0]


def _unrelated_representatives(unrelated: DataFrame) -> DataFrame:
    """Return the lowest ``sample_id`` per ``cell`` as a singleton family, in bundles of kind 0."""
    cells = unrelated.groupBy("cell", "is_case", "design").agg(
        F.expr("min(sample_id) AS sample_id"), F.expr("count(*) AS copies")
    )
    cells = materialize(cells)
    bundle_sql = f"64 * pmod(cell, {1 + cells.count() // _BUNDLE_MEMBERS}) AS bundle"
    return cells.selectExpr("*", "sample_id AS family", "1L AS count", bundle_sql)


@dataclass(frozen=True)
class Pedigrees:
    """A study's members, partitioned into unrelated samples and bundles of whole families.

    Attributes:
        members: Each ``sample_id`` with its ``cell`` and its ``bundle`` (null if unrelated).
        stand_ins: The representative ``sample_id`` for each ``cell`` of unrelated samples.
        bundles: Each ``bundle`` with its ``size``, ``largest`` family size and ``content``.
    """

    members: DataFrame
    stand_ins: DataFrame
    bundles: DataFrame
    n_effects: int
    n_members: int
    n_cases: int

    @classmethod
    def of(cls, arms: Arms, kinship: DataFrame) -> "Pedigrees":
        """Build pedigrees from disjoint arms and a kinship table.

        The table must have ``sample_a``, ``sample_b`` and ``kinship``, with one row per pair.
        If the arms' members have an array of ``covariates``, the model adjusts for those.
        """
        design_df, n_effects = _with_design(arms.members)
        for join_key in ("sample_a", "sample_b"):
            member_ids = arms.members.selectExpr(f"sample_id AS {join_key}")
            kinship = lookup_join(kinship, member_ids, join_key, "left_semi", arms.size)
        edges = materialize(kinship)
        components = connected_components(
            edges.selectExpr("sample_a AS a", "sample_b AS b")
        )
        components = components.toDF("sample_id", "family")
        # Bucket families by size, since a bundle's largest family sets the cost for all of them.
        families = (
            components.groupBy("family")
            .count()
            .selectExpr("*", "ceil(log(8, count)) AS kind")
        )
        bundle_counts = families.groupBy("kind").agg(
            F.expr(f"ceil(sum(count) / {_BUNDLE_MEMBERS}) AS n")
        )
        assignments = summary_join(families, bundle_counts, "kind").selectExpr(
            "family", "count", "kind + 64 * pmod(xxhash64(family), n) AS bundle"
        )
        related = lookup_join(components, materialize(assignments), "family")
        members = design_df.selectExpr("*", "xxhash64(is_case, design) AS cell")
        members = materialize(members.join(related, "sample_id", "left"))
        representatives = _unrelated_representatives(members.filter("bundle IS NULL"))
        family_members = members.filter("bundle IS NOT NULL").selectExpr(
            "*", "1L AS copies"
        )
        member_sql = "struct(family, sample_id, is_case, design, copies)"
        bundle_members = (
            family_members.unionByName(representatives)
            .groupBy("bundle")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("max(count) AS largest"),
                F.expr(f"sort_array(collect_list({member_sql})) AS members"),
            )
        )
        bundle_edges = edges.join(
            members.selectExpr("sample_id AS sample_a", "bundle"), "sample_a"
        )
        bundle_edges = bundle_edges.groupBy("bundle").agg(
            F.expr(
                "sort_array(collect_list(struct(sample_a, sample_b, kinship))) AS links"
            )
        )
        bundles = bundle_members.join(bundle_edges, "bundle", "left").selectExpr(
            "bundle",
            "size",
            "largest",
            "struct(members, coalesce(links, array())) AS content",
        )
        return cls(
            members.select("sample_id", "cell", "bundle"),
            representatives.select("sample_id", "cell"),
            materialize(bundles),
            n_effects,
            arms.n_total,
            arms.n_cases,
        )


@dataclass(frozen=True)
class NullModel:
    """The fitted null model: the ``fixed`` effects (intercept first) and ``tau``."""

    pedigrees: Pedigrees
    fixed: np.ndarray
    tau: float
    covariance: np.ndarray

    @property
    def projections(self) -> list[str]:
        """Column names for a variant's ``g'SX``, one per fixed effect."""
        return [f"along_{i}" for i in range(len(self.fixed))]


def _sum_over_families(
    bundles: DataFrame, func: Callable[..., np.ndarray], *shape: int
) -> np.ndarray:
    """Apply ``func`` to each row's families and remaining columns, and sum in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for content, *args in zip(*batch.columns):
                total += func(
                    _unpack_families(content)[1], *(value.as_py() for value in args)
                )
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    partial_sums = bundles.mapInArrow(sum_partition, "place bigint, value double")
    indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    return np.bincount(indices, values).reshape(shape)


def fit_null_model(pedigrees: Pedigrees, max_tau: float = MAX_TAU) -> NullModel:
    """Fit the null model by grid search for the smallest ``tau`` with a non-positive score.

    This is the first local maximum of the restricted quasi-likelihood, or ``max_tau`` if there is
    none below it. Both arms must be non-empty.
    """
    n_effects = pedigrees.n_effects
    contents = materialize(
        repartition_across_cluster(pedigrees.bundles.select("content"))
    )
    shards = pedigrees.bundles.selectExpr(
        "*", f"ceil(largest / {_TRACE_COLUMNS}) AS n_shares"
    )
    shards = shards.selectExpr(
        "content", "explode(sequence(0, n_shares - 1))", "n_shares"
    )
    shards = materialize(repartition_across_cluster(shards))
    prior = np.diag(np.arange(n_effects) > 0) / PRIOR_VARIANCE

    def fit_fixed_effects(
        fixed: np.ndarray, taus: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """For each tau, return the fitted fixed effects, their covariance and the score of tau."""
        shape = (len(taus), 2 * n_effects + 1, n_effects + 1)
        for _ in range(_MOST_PASSES):
            moments = _sum_over_families(
                contents, lambda families: families.moments(fixed, taus), *shape
            )
            by_kinship, by_design = np.split(moments, [n_effects + 1], axis=1)
            gradient = by_design[:, :, 0] - fixed @ prior
            information = by_design[:, :, 1:] + prior
            covariance = np.linalg.inv(information)
            step = np.einsum("tij,tj->ti", covariance, gradient)
            if ((step * gradient).sum(1) < 1e-18 * information[:, 0, 0]).all():
                traces = _sum_over_families(
                    shards,
                    lambda families, *shard: families.traces(fixed, taus, *shard),
                    len(taus),
                )
                correction = (covariance * by_kinship[:, 1:, 1:]).sum((1, 2))
                return fixed, covariance, by_kinship[:, 0, 0] - traces + correction
            fixed = fixed + step / np.maximum(np.abs(step).max(1, keepdims=True), 1)
        raise ArithmeticError("the fixed effects don't converge")

    taus, fixed = np.array([0, max_tau]), np.zeros((2, n_effects))
    fixed[:, 0] = np.log(pedigrees.n_cases / (pedigrees.n_members - pedigrees.n_cases))
    for n_points in _GRIDS:
        grid = np.linspace(*taus, n_points)
        fitted, covariance, tau_scores = fit_fixed_effects(
            np.linspace(*fixed, n_points), grid
        )
        crossing = np.argmax(tau_scores <= 0) if (tau_scores <= 0).any() else -1
        if crossing in (0, -1):
            return NullModel(
                pedigrees, fitted[crossing], grid[crossing], covariance[crossing]
            )
        bracket = [crossing - 1, crossing]
        taus, fixed = grid[bracket], fitted[bracket]
    fraction = np.interp(0, -tau_scores[bracket], [0, 1])
    return NullModel(
        pedigrees,
        *(a + fraction * (b - a) for a, b in (fixed, taus, covariance[bracket])),
    )


def _score_sums_for_unrelated(calls: DataFrame, model: NullModel) -> DataFrame:
    """Compute partial score-test sums for unrelated samples.

    Every sample in a cell has the same per-allele contribution, so genotype counts are sufficient.
    """
    pedigrees = model.pedigrees
    parameters = (model.fixed, model.tau)

    def compute_allele_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, cells in (
            _unpack_families(content) for batch in batches for content in batch[0]
        ):
            indices = np.arange(len(ids))
            sums = cells.variant_sums(*parameters, indices, indices, np.ones(len(ids)))
            yield pa.record_batch({"sample_id": ids, "adds": list(sums.T)})

    schema = pedigrees.stand_ins.selectExpr(
        "sample_id", "array(0D) AS adds"
    ).schema.toNullable()
    contents = pedigrees.bundles.filter("largest = 1").select("content")
    terms = contents.mapInArrow(compute_allele_terms, schema).join(
        pedigrees.stand_ins, "sample_id"
    )
    counts = partial_genotype_counts(
        calls, pedigrees.members.filter("bundle IS NULL").drop("bundle")
    )
    return lookup_join(counts, materialize(terms.drop("sample_id")), "cell").selectExpr(
        "variant_id",
        "bigint(dosage) AS alleles",
        "bigint(n_het + 4 * n_hom) AS squares",
        "alleles * adds[0] AS score",
        "squares * adds[1] AS information",
        *(
            f"alleles * adds[{i}] AS {name}"
            for i, name in enumerate(model.projections, 2)
        ),
    )


def _score_sums_for_relatives(calls: DataFrame, model: NullModel) -> DataFrame:
    pedigrees = model.pedigrees
    parameters = (model.fixed, model.tau)
    slices_per_member = (1 + calls.count()) / pedigrees.n_members / _SLICE_CALLS
    related = pedigrees.bundles.filter("largest > 1")
    sliced = related.withColumn("n_slices", F.ceil(F.col("size") * slices_per_member))
    relatives = pedigrees.members.join(sliced, "bundle").select(
        "sample_id", "bundle", "n_slices"
    )
    genotypes = deduplicate_calls(
        lookup_join(select_dosages(calls), relatives, "sample_id")
    ).selectExpr("* EXCEPT (n_slices)", "pmod(xxhash64(variant_id), n_slices) AS slice")
    replicas = sliced.selectExpr(
        "bundle", "content", "explode(sequence(0L, n_slices - 1)) AS slice"
    )
    names = ("alleles", "squares", "score", "information", *model.projections)
    fields = [("variant_id", pa.string()), *((name, pa.float64()) for name in names)]

    def aggregate_slice(slice_calls: pa.Table, bundle: pa.Table) -> pa.Table:
        if not slice_calls.num_rows:
            return pa.schema(fields).empty_table()
        ids, families = _unpack_families(bundle["content"][0])
        variants = slice_calls["variant_id"].combine_chunks().dictionary_encode()
        variant_idx = np.array(variants.indices)
        dosage = np.array(slice_calls["dosage"], float)
        member_idx = np.array(pc.index_in(slice_calls["sample_id"], ids))
        counts = (np.bincount(variant_idx, dosage**power) for power in (1, 2))
        sums = families.variant_sums(*parameters, member_idx, variant_idx, dosage)
        return pa.table([variants.dictionary, *counts, *sums], pa.schema(fields))

    cogrouped = genotypes.groupBy("bundle", "slice").cogroup(
        replicas.groupBy("bundle", "slice")
    )
    return cogrouped.applyInArrow(
        aggregate_slice, ", ".join(f"{name} {dtype}" for name, dtype in fields)
    )


def _saddlepoint_log10p(model: NullModel) -> Column:
    """Build the saddlepoint ``log10p`` from genotype counts and the residual distribution.

    Low-risk carriers have a small variance, which can put a score outside the range that the pooled
    residuals support. The larger of the two variances is therefore used, and the p-value is floored
    at the probability of drawing exactly these carriers.
    """
    parameters = (model.fixed, model.tau, _RESIDUAL_BINS)
    n = model.pedigrees.n_members
    contents = model.pedigrees.bundles.select("content")
    bins = _sum_over_families(
        contents,
        lambda families: families.residual_histogram(*parameters),
        2,
        _RESIDUAL_BINS,
    )
    sizes, totals = bins[:, bins[0] > 0]
    bin_means, weights = totals / sizes, sizes / n

    @F.arrow_udf("double")
    def apply_saddlepoint(fits: pa.Array) -> pa.Array:
        log10p, z, score, alleles, squares = map(np.array, fits.flatten())
        n_hom = (squares - alleles) / 2
        in_tail = np.abs(z) > NORMAL_APPROX_THRESHOLD
        counts = np.column_stack([n - alleles + n_hom, alleles - 2 * n_hom, n_hom])
        pooled_std = np.sqrt(
            bin_means**2 @ weights * (squares - alleles**2 / n)[in_tail]
        )
        capped_z = np.minimum(np.abs(z[in_tail]), np.abs(score[in_tail]) / pooled_std)
        tail_log10p = two_sided_log10p(capped_z, counts[in_tail], bin_means, weights)
        log10p[in_tail] = np.minimum(
            tail_log10p, (alleles - n_hom)[in_tail] * np.log10(n)
        )
        return pa.array(np.minimum(log10p, MAX_LOG10P), mask=np.isnan(log10p))

    fit = F.expr("struct(normal_log10p, beta / se AS z, score, alleles, squares)")
    return apply_saddlepoint(fit).alias("log10p")


def score_variants(
    calls: DataFrame, model: NullModel, min_maf: float, saddlepoint: bool = False
) -> DataFrame:
    """Return ``tau``, ``beta``, ``se`` and ``log10p`` for every variant that a member carries.

    ``beta`` is the one-step estimate of the log odds ratio. ``beta``, ``se`` and ``log10p`` are
    null below ``min_maf`` and where dosage is constant. With few cases, the normal approximation
    overstates significance for rare variants. ``saddlepoint`` corrects this and keeps the
    uncorrected value as ``normal_log10p``.
    """
    n = model.pedigrees.n_members
    partial_sums = _score_sums_for_unrelated(calls, model).union(
        _score_sums_for_relatives(calls, model)
    )
    sums = partial_sums.groupBy("variant_id").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
    has_variance_sql = f"{n} * bigint(squares) != bigint(alleles) * bigint(alleles)"
    correction_sql = " + ".join(
        f"pow({' + '.join(f'{x}D * {name}' for x, name in zip(row, model.projections) if x)}, 2)"
        for row in np.linalg.cholesky(model.covariance, upper=True)
    )
    intermediates = {
        "_testable": f"{has_variance_sql} AND {maf_filter_sql(f'(alleles / {2 * n})', min_maf)}",
        "_variance": f"IF(_testable, information - ({correction_sql}), NULL)",
    }
    effect = {"beta": "try_divide(score, _variance)", "se": "pow(_variance, -0.5D)"}
    fits = with_derived_columns(sums, intermediates, {"tau": f"{model.tau}D"} | effect)
    if not saddlepoint:
        return with_log10p(fits.select("variant_id", "tau", *effect), WALD_STATISTIC)
    results = with_log10p(fits, WALD_STATISTIC, "normal_log10p")
    return results.select(
        "variant_id", "tau", *effect, _saddlepoint_log10p(model), "normal_log10p"
    )
