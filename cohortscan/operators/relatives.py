"""Relatedness detection based on shared rare variants."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.frequencies import filter_identified_calls
from cohortscan.operators.graphs import connected_components, find_nodes_to_prune
from cohortscan.operators.joins import join_pair_lookup, lookup_join
from cohortscan.sources.scratch import materialize


@dataclass(frozen=True)
class RelatednessRule:
    """Relatives share at least ``min_shared`` variants with at most ``max_carriers`` carriers."""

    max_carriers: int = 20
    min_shared: int = 3


def rare_variant_carriers(
    calls: DataFrame, panel: DataFrame, rule: RelatednessRule
) -> DataFrame:
    """Return the sorted ``carriers`` of each rare variant outside the marker panel.

    ``max_carriers + 1`` carriers are enough to rule out a variant, so each task emits at most that
    many per variant. This avoids shuffling all carriers of a common variant to one partition.
    """
    off_panel = lookup_join(
        filter_identified_calls(calls), panel.select("a_id"), "a_id", "left_anti"
    )
    ranked_carriers = (
        off_panel.select("a_id", "sample_id")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY a_id ORDER BY sample_id) AS carrier_no",
        )
    )
    return (
        ranked_carriers.filter(f"carrier_no <= {rule.max_carriers + 1}")
        .groupBy("a_id")
        .agg(F.expr("sort_array(collect_list(sample_id)) AS carriers"))
        .filter(f"size(carriers) <= {rule.max_carriers}")
        .select("carriers")
    )


def find_related_pairs(carriers: DataFrame, rule: RelatednessRule) -> DataFrame:
    """Return ``sample_a``, ``sample_b`` and ``n_shared`` for every related pair.

    The carrier limit bounds the pairs per variant (190 for 20 carriers), so the number of pairs
    grows only linearly with the number of calls.
    """
    exploded = carriers.selectExpr(
        "carriers", "posexplode(carriers) AS (place, sample_a)"
    )
    pairs = exploded.selectExpr(
        "sample_a",
        f"explode(slice(carriers, place + 2, {rule.max_carriers})) AS sample_b",
    )
    shared_counts = pairs.groupBy("sample_a", "sample_b").agg(
        F.expr("count(*) AS n_shared")
    )
    return shared_counts.filter(f"n_shared >= {rule.min_shared}")


def with_shared_fraction(pairs: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add each sample's rare variant count and the fraction shared by the pair."""
    burdens = (
        carriers.selectExpr("explode(carriers) AS sample_id")
        .groupBy("sample_id")
        .count()
    )
    return join_pair_lookup(pairs, burdens.toDF("sample", "n"), "sample").selectExpr(
        *pairs.columns, "n_a", "n_b", "2 * n_shared / (n_a + n_b) AS sharing"
    )


def assign_families(samples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each sample a family: its connected component, identified by the lowest sample ID."""
    edges = pairs.selectExpr("sample_a AS a", "sample_b AS b")
    roots = connected_components(edges).toDF("sample_id", "root")
    families = roots.groupBy("root").agg(
        F.expr("min(sample_id) AS lowest"), F.expr("count(*) AS n")
    )
    return samples.join(
        lookup_join(roots, families, "root"), "sample_id", "left"
    ).selectExpr(
        "sample_id",
        "coalesce(lowest, sample_id) AS family_id",
        "coalesce(n, 1) AS family_size",
    )


def choose_unrelated(samples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Flag a large set of mutually unrelated samples as ``kept``.

    Samples with fewer relatives take priority, since keeping them excludes the fewest others.
    """
    pairs = materialize(pairs.select("sample_a", "sample_b"))
    endpoints = pairs.selectExpr("explode(array(sample_a, sample_b)) AS sample_id")
    degrees = endpoints.groupBy("sample_id").agg(F.expr("count(*) AS n_relatives"))
    a, b = (
        f"struct(n_{side} AS n_relatives, sample_{side} AS sample_id)" for side in "ab"
    )
    edges = join_pair_lookup(pairs, degrees.toDF("sample", "n"), "sample").selectExpr(
        f"least({a}, {b}) AS earlier", f"greatest({a}, {b}) AS later"
    )
    pruned = find_nodes_to_prune(edges).selectExpr("node.sample_id", "false AS kept")
    flagged = samples.join(degrees, "sample_id", "left").join(
        pruned, "sample_id", "left"
    )
    return flagged.fillna({"n_relatives": 0, "kept": True})
