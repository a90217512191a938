"""Near-duplicate detection helpers: tiled self-joins within buckets, and connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.graphs import connected_components, label_components
from cohortscan.operators.joins import lookup_join
from cohortscan.sources.scratch import materialize

TILE_ROWS = 1000


def collect_pair_sides(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each bounded group's ``member`` values into ``left`` or ``right`` by ``on_left``."""
    return (
        members.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("collect_list(member) FILTER (WHERE on_left) AS left"),
            F.expr("collect_list(member) FILTER (WHERE NOT on_left) AS right"),
        )
    )


def self_join_buckets(
    entries: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Self-join each bucket, representing the pairs as rows with two member lists.

    ``entries`` has the bucket ``keys``, an integer ``node`` and a ``member`` to collect. Skewed
    buckets are split into tiles of about ``tile_rows`` members, and each pair of tiles produces
    one row, as ``left`` and ``right``. If ``within`` is true, the tile is paired with itself and
    ``right`` is empty. Each pair in a bucket therefore appears in exactly one row, and row size
    doesn't grow with bucket size.
    """
    sizes = entries.groupBy(*keys).count().filter(f"count > {tile_rows}")
    tile_counts = materialize(
        sizes.selectExpr(*keys, f"int(ceil(count / {tile_rows})) AS tiles")
    )
    tiled = lookup_join(entries, tile_counts, keys, "left").selectExpr(
        *keys,
        "member",
        "int(pmod(xxhash64(node), coalesce(tiles, 1))) AS own",
        "explode(sequence(0, coalesce(tiles, 1) - 1)) AS other",
    )
    pair_members = tiled.selectExpr(
        *keys,
        "member",
        "own <= other AS on_left",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
    )
    grouped = collect_pair_sides(pair_members, [*keys, "low", "high"])
    tile_pairs = grouped.filter(
        "IF(low = high, size(left) > 1, size(left) > 0 AND size(right) > 0)"
    )
    return tile_pairs.selectExpr(*keys, "low = high AS within", "left", "right")


def find_spanning_edges(
    nodes: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a forest with the same components as ``edges``, two rows of indices into ``nodes``."""
    roots = label_components(len(nodes), edges)
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Set each ``node``'s ``leader`` to the minimum in its component, given edges ``a``, ``b``."""
    labeled = materialize(
        connected_components(edges).join(nodes.select("node", "leader"), "node")
    )
    component_leaders = materialize(
        labeled.groupBy("root").agg(F.expr("min(leader) AS best"))
    )
    node_leaders = lookup_join(labeled, component_leaders, "root").select(
        "node", "best"
    )
    joined = nodes.join(node_leaders, "node", "left")
    return joined.withColumn("leader", F.coalesce("best", "leader")).drop("best")
