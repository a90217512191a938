"""Logistic regression of each marker on individual data, adjusted for sex, age and ancestry.

People with equal covariates and dosage are interchangeable, so the cluster reduces each marker to
counts of cases per such cell. Fitting those counts gives exactly the individual-level estimate, and
costs the same for a thousand people as for ten million.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.cell_regression import fit_grouped_logistic
from cohortscan.functions.significance import with_log10p
from cohortscan.operators.association import WALD_STATISTIC, maf_filter_sql
from cohortscan.operators.genotypes import (
    assign_sample_indices,
    pack_genotypes,
    count_packed_genotypes,
)
from cohortscan.operators.joins import tiled_cross_join, collect_bounded, lookup_join
from cohortscan.sources.scratch import materialize

COVARIATES = ("sex", "birth_year", "ancestry")
_CARRIER_COUNT_COLUMNS = ["hets", "homs", "het_cases", "hom_cases"]
_MAX_ANCESTRIES = 64


def with_covariate_array(members: DataFrame) -> DataFrame:
    """Replace the ``COVARIATES`` by numeric ``covariates``, keeping everyone.

    Birth years are standardised, and each ancestry but the commonest has an indicator, an unknown
    one too. An unknown year counts as the mean, and an unknown sex as halfway between the two.
    More than 64 ancestry labels are an error.
    """
    labels = members.groupBy("ancestry").count().orderBy(F.desc("count"), "ancestry")
    others = collect_bounded(labels, "ancestry labels", _MAX_ANCESTRIES)[1:]
    mean, spread = members.selectExpr(
        "avg(birth_year)", "stddev_pop(birth_year)"
    ).first()
    numbers = F.array(
        F.expr("CASE sex WHEN 'M' THEN 0.5D WHEN 'F' THEN -0.5D ELSE 0 END"),
        F.coalesce((F.col("birth_year") - F.lit(mean)) / (spread or 1), F.lit(0.0)),
        *(F.col("ancestry").eqNullSafe(row.ancestry).cast("double") for row in others),
    )
    return members.withColumn("covariates", numbers).drop(*COVARIATES)


def _count_by_covariates(members: DataFrame) -> DataFrame:
    """People and cases per combination of covariates, without the ancestries that lack an arm."""
    cells = members.groupBy("cell", *COVARIATES).agg(
        F.expr("count(*) AS people"), F.expr("count_if(is_case) AS cases")
    )
    # An ancestry has two cells for each year of birth, however many people it has.
    cases, people = (
        f"sum({name}) OVER (PARTITION BY ancestry)" for name in ("cases", "people")
    )
    judged = cells.selectExpr("*", f"{cases} > 0 AND {cases} < {people} AS has_both")
    return materialize(judged.filter("has_both").drop("has_both"))


def _fit_marker(cells: pa.Table) -> pa.Table:
    """Fit one marker, given its ``_CARRIERS`` in every cell."""
    cells = cells.sort_by("cell")
    ancestry, sex, years = (
        cells[name].to_numpy() for name in ("ancestry", "sex", "birth_year")
    )
    years = (years - years.mean()) / max(1.0, years.std())
    covariates = np.column_stack(
        [ancestry[:, None] == np.unique(ancestry), sex == "M", years]
    )
    design = np.column_stack(
        [np.tile(covariates, (3, 1)), np.repeat([0, 1, 2], len(cells))]
    )
    counts = np.zeros((2, 3, len(cells)))
    counts[:, 1:] = np.reshape(
        [cells[name].to_numpy() for name in _CARRIER_COUNT_COLUMNS], (2, 2, -1)
    )
    counts[:, 0] = [
        cells[name].to_numpy() for name in ("people", "cases")
    ] - counts.sum(1)
    fits = fit_grouped_logistic(design, *counts.reshape(2, 1, -1))
    estimates = (pa.array(row, mask=np.isnan(row)) for row in fits)
    return pa.table([cells["variant_id"][:1], *estimates], ["variant_id", "beta", "se"])


def fit_adjusted_models(
    calls: DataFrame, panel: DataFrame, members: DataFrame, min_maf: float
) -> DataFrame:
    """``n_samples``, ``beta``, ``se`` and Wald ``log10p`` for the panel's common markers.

    ``members`` are disjoint arms with the ``COVARIATES``. Those whose sex isn't 'F' or 'M', or who
    lack a covariate, are left out, and then so are ancestries with only cases or only controls.
    """
    described = members.filter("sex IN ('F', 'M')").dropna(subset=COVARIATES)
    described = described.withColumn("cell", F.xxhash64(*COVARIATES))
    cells = _count_by_covariates(described)
    n_samples = cells.agg(F.sum("people")).first()[0] or 0
    usable = lookup_join(described, cells.select("cell"), "cell", "left_semi")

    seats = assign_sample_indices(calls, usable.select("sample_id", "cell", "is_case"))
    tallies = count_packed_genotypes(
        pack_genotypes(
            lookup_join(calls, panel.select("a_id"), "a_id", "left_semi"), seats
        )
    )
    carriers = materialize(
        tallies.groupBy("variant_id", "cell").agg(
            F.expr("sum(n_het) AS hets"),
            F.expr("sum(n_hom) AS homs"),
            F.expr("sum(IF(is_case, n_het, 0)) AS het_cases"),
            F.expr("sum(IF(is_case, n_hom, 0)) AS hom_cases"),
        )
    )
    freq = F.expr(f"try_divide(sum(hets + 2 * homs), {2 * n_samples}) AS freq")
    common = (
        carriers.groupBy("variant_id").agg(freq).filter(maf_filter_sql("freq", min_maf))
    )
    fits = (
        tiled_cross_join(common.select("variant_id"), cells)
        .join(carriers, ["variant_id", "cell"], "left")
        .fillna(0, _CARRIER_COUNT_COLUMNS)
        .groupBy("variant_id")
        .applyInArrow(_fit_marker, "variant_id string, beta double, se double")
        .selectExpr("variant_id", f"{n_samples}L AS n_samples", "beta", "se")
    )
    return with_log10p(fits, WALD_STATISTIC)
