"""Group a stream of sorted Arrow batches by key without loading a whole group into memory."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Batches]]:
    """Group consecutive rows by ``keys`` into (key values, batches). Keys must not be null."""

    def split_at_key_changes() -> Batches:
        for batch in batches:
            codes = [batch[name].dictionary_encode().indices for name in keys]
            boundaries = np.flatnonzero(np.diff(codes, prepend=-1, append=-1).any(0))
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    return groupby(
        split_at_key_changes(), lambda b: tuple(b[name][0].as_py() for name in keys)
    )
