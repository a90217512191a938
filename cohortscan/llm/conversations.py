"""Detect structural faults in conversations and repair them with minimum-cost edits.

Text is shuffled once, to group rows by conversation, and never leaves the JVM. The edit search
only receives a conversation's shape: a string with a one-letter code per row.

A conversation that is too large for one task is split into parts. Each part is reduced to a single
transition between the four states, the same search over those transitions determines the states at
part boundaries, and the parts are repaired in parallel. The edits don't depend on the split points.
"""

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortscan.llm import hirschberg
from cohortscan.llm.batches import Batches
from cohortscan.llm.corpus import sanitize_text
from cohortscan.llm.hirschberg import END, START, UNUSABLE, EditCosts
from cohortscan.operators.joins import lookup_join
from cohortscan.sources.scratch import materialize

PART_BYTES = 4 << 20
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
# Estimated row size. The fixed overhead also bounds the number of rows per part.
_ROW_BYTES_SQL = "256L + octet_length(role) + octet_length(text)"
_TURN_ORDER_SQL = "turn, role, text"
_WHITE_SPACE = "decode(X'20090A0B0C0D', 'UTF-8')"
_TURN_CODE_SQL = f"""CASE WHEN fault IN ('blank', 'duplicate') THEN '{UNUSABLE}'
                   WHEN fault = 'truncated' THEN upper(initial) ELSE initial END"""


def _collect_turns(df: DataFrame, *cols: str) -> DataFrame:
    """Aggregate turns, which must have a ``repeated`` flag, into sorted ``rows`` and ``shape``."""
    last_char = f"right(trim(TRAILING {_WHITE_SPACE} FROM text), 1)"
    flagged = df.selectExpr(
        "*",
        f"""CASE WHEN {last_char} = '' THEN 'blank' WHEN repeated THEN 'duplicate'
                 WHEN {last_char} NOT IN ('.', '!', '?') THEN 'truncated' END AS fault""",
        "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial",
    )
    row = f"struct({_TURN_ORDER_SQL}, repeated, fault, {_TURN_CODE_SQL} AS letter)"
    grouped = flagged.groupBy("key", *cols).agg(
        F.expr(f"sort_array(collect_list({row})) AS rows")
    )
    return grouped.selectExpr("*", "array_join(rows.letter, '') AS shape")


def _build_single_parts(df: DataFrame) -> DataFrame:
    """Build a single part for each conversation."""
    repeated_sql = (
        "row_number() OVER (PARTITION BY key, role, text ORDER BY turn) > 1 AS repeated"
    )
    return _collect_turns(
        df.repartition("key").selectExpr("*", repeated_sql)
    ).selectExpr(
        "key",
        "rows",
        f"concat(shape, '{END}') AS shape",
        "0 AS part",
        "1 AS n_parts",
        f"{START} AS entry",
        f"{START} AS goal",
        "bigint(NULL) AS turn_before",
        "string(NULL) AS role_before",
    )


def _split_into_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into parts whose order is given by ``stretch`` and ``block``."""
    # Salt the range key with the source partition ID to spread out heavily duplicated rows.
    range_cols = ["key", *_TURN_ORDER_SQL.split(", "), "origin"]
    partitioned = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *range_cols
    )
    indexed = materialize(
        partitioned.sortWithinPartitions(*range_cols).selectExpr(
            "*",
            "unhex(sha2(concat(length(role), ':', role, text), 256)) AS digest",
            "spark_partition_id() AS stretch",
            "monotonically_increasing_id() AS place",
        )
    )
    digest_stats = indexed.groupBy("key", "digest").agg(F.min("place"), F.count("*"))
    duplicates = (
        digest_stats.toDF("key", "digest", "first", "n").where("n > 1").drop("n")
    )
    flagged = lookup_join(
        indexed, materialize(duplicates), ["key", "digest"], "left"
    ).selectExpr(
        "*",
        "coalesce(place > first, false) AS repeated",
        f"sum({_ROW_BYTES_SQL}) OVER (PARTITION BY key, stretch ORDER BY place) div {part_bytes} AS block",
    )
    return materialize(_collect_turns(flagged, "stretch", "block"))


def _with_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's start and end states, and the previous part's last turn and role."""
    steps = hirschberg.build_row_steps(costs)

    @F.arrow_udf("array<array<bigint>>")
    def compose_steps(shapes: pa.Array) -> pa.Array:
        sequences = ([steps[code] for code in shape] for shape in shapes.to_pylist())
        return pa.array(
            map(hirschberg.as_one_step, sequences), pa.list_(pa.list_(pa.int64()))
        )

    @F.arrow_udf("array<int>")
    def find_boundary_states(sequences: pa.Array) -> pa.Array:
        paths = (
            hirschberg.find_optimal_states([*seq.as_py(), steps[END]])
            for seq in sequences
        )
        return pa.array(paths, pa.list_(pa.int32()))

    last_row = (
        F.expr(f"element_at(rows, -1).{name} AS {name}") for name in ("turn", "role")
    )
    summaries = parts.select(
        "key", "stretch", "block", compose_steps("shape").alias("step"), *last_row
    )
    grouped = summaries.groupBy("key").agg(
        F.expr(
            "sort_array(collect_list(struct(stretch, block, step, turn, role))) AS parts"
        )
    )
    with_states = grouped.withColumn("states", find_boundary_states("parts.step"))
    part_sql = f"""struct(own.stretch AS stretch, own.block AS block, part, size(parts) AS n_parts,
        states[part] AS entry, IF(part + 1 = size(parts), {START}, states[part + 1]) AS goal,
        get(parts, part - 1).turn AS turn_before, get(parts, part - 1).role AS role_before)"""
    metadata = with_states.selectExpr(
        "key", f"inline(transform(parts, (own, part) -> {part_sql}))"
    )
    return lookup_join(
        parts, materialize(metadata), ["key", "stretch", "block"]
    ).selectExpr(
        "* EXCEPT (stretch, block, shape)",
        f"concat(shape, IF(part + 1 = n_parts, '{END}', '')) AS shape",
    )


def _build_edits_column(costs: EditCosts) -> Column:
    steps = hirschberg.build_row_steps(costs)
    list_fields = {"sources": pa.list_(pa.int32()), "roles": pa.list_(pa.string())}
    result_type = pa.struct({"cost": pa.int64(), "audit": pa.string()} | list_fields)

    @F.arrow_udf("cost bigint, audit string, sources array<int>, roles array<string>")
    def find_edits(
        shapes: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        # Deduplicate the inputs, since most conversations share their shape with many others.
        index_by_key: dict[tuple, int] = {}
        keys = zip(shapes.to_pylist(), start_states.to_pylist(), end_states.to_pylist())
        indices = [index_by_key.setdefault(key, len(index_by_key)) for key in keys]
        repairs = (
            hirschberg.find_min_cost_repair([steps[x] for x in shape], *states)
            for shape, *states in index_by_key
        )
        return pa.array(map(tuple, repairs), result_type).take(indices)

    return find_edits.asNondeterministic()("shape", "entry", "goal")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair conversations to an optional system message, then alternating user/assistant turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has one row per ID, or
    ``n_parts`` rows numbered by ``part`` for a conversation larger than about ``part_bytes``. To
    combine parts, sum the counts and concatenate ``audit`` and the repaired ``messages``.

    Only a row's first matching fault is counted: ``blank`` if it is all whitespace, ``duplicate``
    if its role and text appeared earlier, or ``truncated`` if it doesn't end in '.', '!' or '?'.
    Blank and duplicate rows are always deleted. ``gaps`` counts missing turn numbers, and
    ``illegal`` counts invalid role transitions. Roles are identified by their first letter.

    Rows are ordered by turn (nulls first), role and text. A null role or text is treated as empty,
    and rows with a null ID form one conversation. Text is never split or truncated, other columns
    are ignored, and an empty table yields no rows.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    key = F.expr("struct(conv_id) AS key")
    turn = F.expr("bigint(turn) AS turn")
    df = turns.select(key, turn, sanitize_text("role"), sanitize_text())
    sizes = df.groupBy("key").agg(F.expr(f"sum({_ROW_BYTES_SQL}) AS weight"))
    large_keys = materialize(sizes.where(f"weight > {part_bytes}").select("key"))
    parts = _build_single_parts(lookup_join(df, large_keys, "key", "left_anti"))
    if not large_keys.isEmpty():
        split_parts = _split_into_parts(
            lookup_join(df, large_keys, "key", "left_semi"), part_bytes
        )
        parts = parts.unionByName(_with_boundary_states(split_parts, costs))

    def sum_pairwise(name: str, pair_sql: str) -> str:
        lagged = f"slice(array_prepend(rows.{name}, {name}_before), 1, size(rows))"
        values = (
            f"zip_with({lagged}, rows.{name}, (a, b) -> IF(a IS NULL, 0, {pair_sql}))"
        )
        return f"aggregate({values}, 0L, (total, one) -> try_add(total, one))"

    illegal_sql = "int(concat(left(a, 1), left(b, 1)) NOT IN ('su', 'ua', 'au'))"
    faults = ("blank", "duplicate", "truncated")
    message_sql = """struct(coalesce(role, get(rows, source).role) AS role,
                        coalesce(get(rows, source).text, '') AS text)"""
    return parts.withColumn("edits", _build_edits_column(costs)).selectExpr(
        "key.conv_id",
        "part",
        "n_parts",
        f"{sum_pairwise('turn', 'IF(a = b, 0, try_subtract(b, a) - 1)')} AS gaps",
        *(
            f"bigint(size(filter(rows.fault, one -> one = '{name}'))) AS {name}"
            for name in faults
        ),
        f"{sum_pairwise('role', illegal_sql)} AS illegal",
        "edits.cost",
        "edits.audit",
        f"zip_with(edits.sources, edits.roles, (source, role) -> {message_sql}) AS messages",
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode saved ``repair_conversations`` output to ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are numbered consecutively from 0 across all parts of a conversation, without merging
    the parts. A conversation with no remaining messages yields no rows.
    """
    keyed = repaired.selectExpr("struct(conv_id) AS key", "part", "n_parts", "messages")
    sizes = keyed.where("n_parts > 1").selectExpr("key", "part", "size(messages) AS n")
    offset_sql = "sum(n) OVER (PARTITION BY key ORDER BY part) - n AS earlier"
    offsets = materialize(sizes.selectExpr("key", "part", offset_sql))
    with_offsets = lookup_join(keyed, offsets, ["key", "part"], "left")
    return with_offsets.selectExpr(
        "key.conv_id", "earlier", "posexplode(messages)"
    ).selectExpr(
        "conv_id", "coalesce(earlier, 0) + pos AS turn", "col.role", "col.text"
    )


def _aggregate_parts(batches: Batches) -> Iterator[tuple]:
    parts = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts, audits, digest = Counter(), [], sha256()
        for part in conv_parts:
            counts.update({name: part[name] for name in COUNT_COLUMNS})
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update(
                    b"\n" * (counts["filled"] > 0) + part["transcript"].encode()
                )
                counts["filled"] += 1
        yield (
            conv_id,
            *(counts[name] for name in COUNT_COLUMNS),
            "".join(audits),
            digest.hexdigest(),
        )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Summarize saved ``repair_conversations`` output as one row per conversation.

    ``repaired_sha256`` is the digest of the messages as ``role:text`` lines. It must be computed
    in order, so the parts of a large conversation are streamed through the hash one at a time.
    """
    lines = "transform(messages, message -> concat(message.role, ':', message.text))"
    parts = repaired.withColumn("transcript", F.array_join(F.expr(lines), "\n")).drop(
        "messages"
    )
    single_part = parts.where("n_parts = 1").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "sha2(transcript, 256) AS repaired_sha256"
    )
    schema = single_part.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Batches) -> Batches:
        for row in _aggregate_parts(batches):
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    multi_part = parts.where("n_parts > 1").repartition("conv_id")
    return single_part.union(
        multi_part.sortWithinPartitions("conv_id", "part").mapInArrow(
            merge_parts, schema
        )
    )
