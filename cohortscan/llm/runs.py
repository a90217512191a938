"""Shuffle 64-bit key-value pairs to segments by key range, packing many pairs into each row.

Per-row overhead would far exceed the size of a single pair, so each task sorts its pairs and sends
one compressed run to each destination. Runs stay long regardless of the number of segments, because
a task writes to at most ``FAN_OUT`` destinations; beyond that, another shuffle stage is added.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.batches import Batches
from cohortscan.llm.planes import compress_planes, decompress_planes

FAN_OUT = 4096
PAIRS_IN_MEMORY = 1 << 20

_RUNS = (
    "segment bigint, n bigint, steps array<binary>, values array<binary>, parcel binary"
)
_PLANES = pa.list_(pa.binary())
_FIELDS = {"segment": pa.int64(), "n": pa.int64(), "steps": _PLANES, "values": _PLANES}


class Run(NamedTuple):
    """Unsigned 64-bit keys and values. A run with a ``parcel`` payload has one pair and isn't merged."""

    keys: np.ndarray
    values: np.ndarray
    parcel: bytes | None = None

    @classmethod
    def of(cls, row: pa.StructScalar) -> "Run":
        """Deserialize a run from a row."""
        compressed = (row["steps"].as_py(), row["values"].as_py())
        n = row["n"].as_py()
        key_deltas, values = (decompress_planes(planes, n) for planes in compressed)
        return cls(np.cumsum(key_deltas), values, row["parcel"].as_py())


def iter_rows(batches: Batches) -> Iterator[pa.StructScalar]:
    """Iterate over the rows of the batches without converting them to Python objects."""
    return chain.from_iterable(batch.to_struct_array() for batch in batches)


def merged(runs: list[Run], add_up: bool) -> Run:
    """Merge ``runs`` into one sorted run and clear the list. With ``add_up``, sum values by key."""
    keys, values = (np.concatenate([run[field] for run in runs]) for field in (0, 1))
    runs.clear()
    order = keys.argsort()
    keys, values = keys[order], values[order]
    if not add_up:
        return Run(keys, values)
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return Run(keys[starts], np.add.reduceat(values, starts))


def _rows(run: Run, n_segments: int, span: int) -> pa.RecordBatch:
    """Split a sorted run into one row per ``span`` segments, keyed by the first segment's id."""
    segment_ids = ((run.keys >> 32) * n_segments >> 32).view(np.int64) // span * span
    rows = [
        {
            "segment": segment_ids[start],
            "n": end - start,
            "steps": compress_planes(
                np.diff(run.keys[start:end], prepend=np.uint64(0)), level=1
            ),
            "values": compress_planes(run.values[start:end], level=1),
            "parcel": run.parcel,
        }
        for start, end in pairwise(
            np.flatnonzero(np.diff(segment_ids, prepend=-1, append=-1))
        )
    ]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema(_FIELDS | {"parcel": pa.binary()})
    )


def _serialize_runs(
    make: Callable, cut: Callable, add_up: bool, batches: Batches
) -> Batches:
    buffer, buffer_size = [], 0
    for run in make(batches):
        if run.parcel is not None:
            yield cut(run)
        elif len(run.keys):
            buffer.append(run)
            buffer_size += max(len(run.keys), 64)
        if buffer_size >= PAIRS_IN_MEMORY:
            yield cut(merged(buffer, add_up))
            buffer_size = 0
    if buffer:
        yield cut(merged(buffer, add_up))


def _deserialize_runs(batches: Batches) -> Iterator[Run]:
    return map(Run.of, iter_rows(batches))


def shuffle_runs(
    source: DataFrame,
    make: Callable[[Batches], Iterable[Run]],
    n_segments: int,
    add_up: bool = False,
    lanes: int = 1,
    waiting: DataFrame | None = None,
) -> DataFrame:
    """Shuffle the runs that ``make`` yields from ``source`` into ``lanes`` partitions per segment.

    Within a partition, the segment's row from ``waiting`` comes first, then runs with a ``parcel``
    payload, then all other runs. With ``add_up``, values may be partially summed by key map-side.
    """
    n_stages = max(1, math.ceil(math.log(n_segments, FAN_OUT)))
    fan_out = math.ceil(n_segments ** (1 / n_stages))
    for span in (fan_out**remaining for remaining in reversed(range(n_stages))):
        split_run = partial(_rows, n_segments=n_segments, span=span)
        runs = source.mapInArrow(
            partial(_serialize_runs, make, split_run, add_up), _RUNS
        )
        runs = runs.withColumn("lane", F.spark_partition_id() % (span * lanes))
        if span == 1 and waiting is not None:
            replicated = waiting.selectExpr(
                "*", f"explode(sequence(0, {lanes - 1})) AS lane"
            )
            runs = runs.unionByName(replicated, allowMissingColumns=True)
        n_partitions = -(-n_segments // span) * span * lanes
        source = runs.repartitionById(
            n_partitions, F.expr(f"int(segment * {lanes} + lane)")
        )
        make = _deserialize_runs
    return source.sortWithinPartitions(F.isnotnull("n"), F.isnull("parcel"))
