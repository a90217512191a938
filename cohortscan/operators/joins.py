"""Join strategies that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from cohortscan.operators.key_filter import KeyFilter
from cohortscan.sources.scratch import materialize

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_SETTING = "spark.cohortscan.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

# Maximum number of label or aggregate rows collected to the driver.
FEW_ROWS = 50_000

_PROBE_SHARE = 0.01
_HOT_KEYS = 500
_STREAM_SALTS = 32
_TILE_ROWS = 1000


def collect_bounded(
    df: DataFrame, description: str, limit: int = FEW_ROWS
) -> list[Row]:
    """Collect a DataFrame expected to be small, raising ValueError if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def _payload_bytes_sql(value: str, kind: DataType) -> str:
    """Build SQL for the bytes that a value occupies beyond its eight-byte slot in a row."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(8L + octet_length({value}), 0)"
    if isinstance(kind, StructType):
        field_sizes = (
            _payload_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
        return " + ".join([f"{8 + 8 * len(kind)}L", *field_sizes])
    if isinstance(kind, ArrayType):
        item_size = _payload_bytes_sql("item", kind.elementType)
        return f"coalesce(aggregate({value}, 16L, (total, item) -> total + 8 + {item_size}), 0)"
    if isinstance(kind, AtomicType):
        return "0"
    raise TypeError(f"cannot measure values of type {kind.simpleString()}")


def memory_size(df: DataFrame) -> Column:
    """Return an aggregate estimating the size of ``df`` in a join's hash table, in bytes."""
    payload_sizes = (
        _payload_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr(
        f"coalesce(sum({24 + 8 * len(df.columns)}L + {' + '.join(payload_sizes)}), 0)"
    )


def measure_memory_size(df: DataFrame) -> int:
    """Run a Spark job to compute the ``memory_size`` of ``df``."""
    return df.agg(memory_size(df)).first()[0]


def repartition_across_cluster(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition even a small DataFrame across the whole cluster before its rows fan out."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(4 * parallelism, _shuffle_partitions(df)), *keys)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast size in bytes for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def can_broadcast(df: DataFrame, size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast limit for the session of ``df``."""
    return size <= broadcast_limit(df)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    The lookup is measured first, unless its ``memory_size`` is passed in. If it fits, it is
    broadcast to avoid shuffling the fact table. Otherwise 'inner', 'left_semi' and 'left_anti'
    joins use ``screened_join``. A 'left' join, where most rows tend to match, uses ``salted_join``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup, measure_memory_size(lookup) if size is None else size):
        return facts.join(F.broadcast(lookup), keys, how)
    if how in ("inner", "left_semi", "left_anti"):
        return screened_join(facts, lookup, keys, how)
    return salted_join(facts, lookup, keys, how)


def screened_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join using a Bloom filter, so that only fact rows that may match are shuffled.

    A filter within the broadcast limit rules out the other rows without a shuffle, and those that
    pass go through an exact join. It holds about 40 times as many keys as a broadcast lookup could.
    Beyond that, all fact rows are joined. A 'left' or 'left_anti' join scans the fact table once
    more than an 'inner' or 'left_semi' join, to add back the rows that the filter rejected.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a screened join can't be {how!r}")
    common_types = facts.select(*keys).union(lookup.select(*keys)).dtypes
    cast_keys = [f"CAST(`{name}` AS {dtype})" for name, dtype in common_types]
    lookup = lookup.filter(" AND ".join(f"{key} IS NOT NULL" for key in cast_keys))
    bloom_filter = KeyFilter.of(lookup, cast_keys, broadcast_limit(lookup))
    if bloom_filter is None:
        return salted_join(facts, lookup, keys, how)
    candidates, unmatched = bloom_filter.split(facts)
    joined = salted_join(candidates, lookup, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted across tasks and their lookup rows replicated for each salt.

    The salt is the row's source partition ID, so even identical rows are spread out. Hot keys are
    detected by sampling the fact table, which affects only the load balance, never the result.
    A stream can't be sampled in advance, so all of its keys are salted.
    """
    if facts.isStreaming:
        n_salts = F.lit(_STREAM_SALTS)
    else:
        key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
        key_counts = (
            facts.select(key_hash.alias("key"))
            .sample(_PROBE_SHARE, 0)
            .groupBy("key")
            .count()
        )
        hot_keys = [
            row.key for row in key_counts.orderBy(F.desc("count")).take(_HOT_KEYS)
        ]
        n_salts = F.when(key_hash.isin(hot_keys), _shuffle_partitions(facts)).otherwise(
            1
        )
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def summary_join(
    facts: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates, which are expensive but usually few, back to the fact table.

    Up to ``FEW_ROWS`` aggregate rows are computed just once and broadcast. Larger summaries are
    materialized and go through ``lookup_join``.
    """
    collected = summary.limit(FEW_ROWS + 1).toArrow()
    if collected.num_rows > FEW_ROWS:
        return lookup_join(facts, materialize(summary), on, how)
    local_summary = summary.sparkSession.createDataFrame(collected, summary.schema)
    return lookup_join(
        facts, local_summary, on, how, size=collected.nbytes + 32 * collected.num_rows
    )


def join_pair_lookup(pairs: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Look up ``<key>_a`` and ``<key>_b`` of each pair; the new columns get the same suffixes.

    Rows are repartitioned between the two joins, so that when both keys have many matches no single
    task has to produce all their combinations.
    """
    size = measure_memory_size(lookup)
    lookup_a, lookup_b = (
        lookup.toDF(*(f"{name}_{suffix}" for name in lookup.columns)) for suffix in "ab"
    )
    joined_a = repartition_across_cluster(
        lookup_join(pairs, lookup_a, f"{key}_a", size=size),
        *lookup_a.columns,
        f"{key}_b",
    )
    return lookup_join(joined_a, lookup_b, f"{key}_b", size=size)


def tiled_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join ``left`` and ``right``, for results that need the full Cartesian product.

    Both sides are hashed into tiles and each tile pair is joined within one task, so neither side
    has to be small.
    """
    right = materialize(right)
    n_left_tiles = _shuffle_partitions(left)
    n_right_tiles = 1 + right.count() // _TILE_ROWS
    tile_sql = "pmod(xxhash64(*), {})".format
    all_tiles_sql = "explode(sequence(0L, {} - 1))".format
    left = left.selectExpr(
        "*",
        f"{tile_sql(n_left_tiles)} AS _row",
        f"{all_tiles_sql(n_right_tiles)} AS _column",
    )
    right = right.selectExpr(
        "*",
        f"{all_tiles_sql(n_left_tiles)} AS _row",
        f"{tile_sql(n_right_tiles)} AS _column",
    )
    tile_keys = ["_row", "_column"]
    return (
        left.repartition(n_left_tiles, *tile_keys)
        .join(right, tile_keys)
        .drop(*tile_keys)
    )


def pair_within_buckets(items: DataFrame, bucket: str, identity: str) -> DataFrame:
    """Self-join items within each hash bucket, returning pairs as the structs ``a`` and ``b``.

    Items in singleton buckets, usually nearly all, are not shuffled. Large buckets are split into
    tiles, so that no task compares more than about ``_TILE_ROWS`` by ``_TILE_ROWS`` items.
    """
    shared_buckets = items.groupBy(bucket).count().filter("count > 1")
    shared_buckets = materialize(
        shared_buckets.selectExpr(bucket, f"ceil(count / {_TILE_ROWS}) AS _tiles")
    )
    tiled = lookup_join(items, shared_buckets, bucket)
    item_sql = f"struct({', '.join(name for name in items.columns if name != bucket)})"
    tile_sql = f"pmod(xxhash64({identity}), _tiles)"
    all_tiles_sql = "explode(sequence(0, _tiles - 1))"
    left = tiled.selectExpr(
        bucket, f"{tile_sql} AS _row", f"{all_tiles_sql} AS _column", f"{item_sql} AS a"
    )
    right = tiled.selectExpr(
        bucket, f"{all_tiles_sql} AS _row", f"{tile_sql} AS _column", f"{item_sql} AS b"
    )
    pairs = left.join(right.hint("merge"), [bucket, "_row", "_column"])
    return pairs.filter(f"a.{identity} < b.{identity}").select("a", "b")
