"""Two-marker logistic models: conditional and interaction tests.

Samples with the same pair of dosages are interchangeable, so each model is fitted exactly on a 3x3
contingency table.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.cell_regression import fit_grouped_logistic
from cohortscan.functions.significance import GENOME_WIDE_LOG10P, with_log10p
from cohortscan.operators import marker_pairs
from cohortscan.operators.association import WALD_STATISTIC
from cohortscan.operators.joins import lookup_join, repartition_across_cluster
from cohortscan.operators.marker_pairs import PackedPanel, with_chains
from cohortscan.operators.panel import to_matrix
from cohortscan.sources.scratch import materialize

_TIE_TOLERANCE = 1e-9


def _contingency_table_sql(total: int, prefix: str) -> str:
    """Build SQL for the nine cell counts, ordered by dosage of ``a`` and then ``b``.

    ``prefix`` is prepended to the input column names.
    """
    n11, n12, n21, n22 = (prefix + name for name in marker_pairs.JOINT)
    n01 = f"b.{prefix}hets - {n11} - {n21}"
    n02 = f"b.{prefix}homs - {n12} - {n22}"
    n10 = f"a.{prefix}hets - {n11} - {n12}"
    n20 = f"a.{prefix}homs - {n21} - {n22}"
    n00 = f"{total} - a.{prefix}hets - a.{prefix}homs - ({n01}) - ({n02})"
    return f"array({', '.join([n00, n01, n02, n10, n11, n12, n20, n21, n22])})"


def _with_fit(pairs: DataFrame, panel: PackedPanel, interaction: bool) -> DataFrame:
    """Fit each pair and add ``beta``, ``se`` and ``log10p``.

    These describe the interaction term if ``interaction`` is true, and ``b``'s dosage otherwise.
    """
    terms = [(1, a, b, a * b) for a, b in product(range(3), repeat=2)]
    design = np.array(terms, float)[:, : 3 + interaction]

    @F.arrow_udf("beta double, se double")
    def fit(sample_counts: pa.Array, case_counts: pa.Array) -> pa.Array:
        fits = fit_grouped_logistic(
            design, to_matrix(sample_counts), to_matrix(case_counts)
        )
        fields = [pa.array(row, mask=np.isnan(row)) for row in fits]
        return pa.StructArray.from_arrays(fields, ["beta", "se"])

    counts = map(
        F.expr,
        (
            _contingency_table_sql(panel.n_samples, ""),
            _contingency_table_sql(panel.n_cases, "case_"),
        ),
    )
    fitted = repartition_across_cluster(pairs, "a.marker", "b.marker").withColumn(
        "fit", fit(*counts)
    )
    return with_log10p(fitted.select("*", "fit.*"), WALD_STATISTIC)


def fit_pairwise_interactions(panel: PackedPanel) -> DataFrame:
    """Test every pair of markers for an interaction effect, adjusting for both main effects."""
    return _with_fit(panel.all_pairs(), panel, interaction=True).selectExpr(
        "a.variant_id AS variant_a",
        "b.variant_id AS variant_b",
        "n11 + n12 + n21 + n22 AS n_both",
        *("beta", "se", "log10p"),
    )


def condition_on_lead_markers(panel: PackedPanel, max_gap: int) -> DataFrame:
    """Test each marker conditional on the lead marker of its locus.

    The lead marker is the one most correlated with case status.
    """
    n = panel.n_samples
    columns = panel.markers.columns
    locus_key = ["chrom", "locus"]
    covariance = (
        f"{n} * (case_hets + 2 * case_homs) - {panel.n_cases} * (hets + 2 * homs)"
    )
    variance = f"{n} * (hets + 4 * homs) - (hets + 2 * homs) * (hets + 2 * homs)"
    markers = materialize(
        with_chains(panel.varying().markers, max_gap).selectExpr(
            "*", f"pow({covariance}, 2) / ({variance}) AS strength"
        )
    )
    peaks = markers.groupBy(*locus_key).agg(
        F.expr("max(strength) AS peak"),
        F.expr(f"ceil(count(*) / {marker_pairs.TILE_MARKERS}) AS parts"),
    )
    leads = (
        lookup_join(markers, peaks, locus_key)
        .filter(f"strength >= peak * {1 - _TIE_TOLERANCE}D")
        .groupBy(*locus_key, "parts")
        .agg(F.expr("min(marker) AS lead"))
    )
    with_lead = materialize(lookup_join(markers, materialize(leads), locus_key))
    left = with_lead.filter("marker = lead").selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    )
    right = with_lead.filter("marker != lead").selectExpr(
        "*", "pmod(xxhash64(marker), parts) AS part"
    )
    sides = (
        side.selectExpr(*columns, "struct(lead, part) AS tile")
        for side in (left, right)
    )
    return _with_fit(panel.pairs(*sides, "true"), panel, interaction=False).selectExpr(
        "b.variant_id",
        "a.variant_id AS lead_variant",
        *("beta", "se", "log10p"),
        f"coalesce(log10p > {GENOME_WIDE_LOG10P}D, false) AS is_independent",
    )
