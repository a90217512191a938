"""Count tokens per document in flat token files, which have separators but no index.

Files are split into blocks that tasks scan independently. A prefix scan over the block totals then
gives each block the start offset of its first document and the number of preceding documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.batches import Batches
from cohortscan.operators.joins import repartition_across_cluster
from cohortscan.sources.scratch import materialize
from cohortscan.sources.task_files import open_file

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_STRETCH = 1024
_FOUND = (
    "file string, block bigint, terminated boolean, ends array<int>, lengths array<int>"
)


def _find_document_ends(
    separator: int, id_bytes: int, block_tokens: int, batches: Batches
) -> Batches:
    """Yield the document end offsets within each block. End of file also ends a document."""
    block_bytes = block_tokens * id_bytes
    for batch in batches:
        for file, file_size, block in zip(*batch.to_pydict().values()):
            if file_size % id_bytes:
                raise ValueError(f"{file} does not hold whole ids of {id_bytes} bytes")
            remaining_bytes = file_size - block * block_bytes
            with open_file(file) as source:
                content = source.read_at(
                    min(block_bytes, remaining_bytes), block * block_bytes
                )
            ids = np.frombuffer(content, f"<u{id_bytes}")
            ends = np.flatnonzero(ids == separator) + 1
            terminated = remaining_bytes > block_bytes or bool(ids[-1] == separator)
            ends = (ends if terminated else np.append(ends, len(ids))).astype(np.int32)
            lengths = np.diff(ends, prepend=np.int32(0))
            columns = [[file], [block], [terminated]]
            columns += [
                pa.array([values], pa.list_(pa.int32())) for values in (ends, lengths)
            ]
            yield pa.record_batch(
                columns, ["file", "block", "terminated", "ends", "lengths"]
            )


def _with_prefix_totals(
    totals: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add the cumulative document count and last document end offset over the preceding rows."""
    window_clause = (
        f"OVER (PARTITION BY {partition_by} ORDER BY {order_by}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return totals.selectExpr(
        "*",
        f"coalesce(sum(n_ends) {window_clause}, 0) AS docs_before_{order_by}",
        f"coalesce(max(last_end) {window_clause}, 0) AS end_before_{order_by}",
    )


def _compute_block_offsets(found: DataFrame, block_tokens: int) -> DataFrame:
    """Compute the document count and last document end offset before each block.

    The prefix scan has two levels, so no window partition has to hold all blocks of a large file.
    """
    block_totals_df = found.selectExpr(
        "file",
        f"block div {_BLOCKS_PER_STRETCH} AS stretch",
        "block",
        "size(ends) AS n_ends",
        f"block * {block_tokens} + element_at(ends, -1) AS last_end",
    )
    group_totals_df = block_totals_df.groupBy("file", "stretch").agg(
        F.expr("sum(n_ends) AS n_ends"), F.expr("max(last_end) AS last_end")
    )
    prefix_totals_df = _with_prefix_totals(
        block_totals_df, "file, stretch", "block"
    ).join(_with_prefix_totals(group_totals_df, "file", "stretch"), ["file", "stretch"])
    return prefix_totals_df.selectExpr(
        "file",
        "block",
        "docs_before_stretch + docs_before_block AS docs_before",
        "greatest(end_before_stretch, end_before_block) AS end_before",
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files of unsigned little-endian token ids at ``path``.

    The columns are ``file``, ``position`` (zero-based document index in the file), ``start`` (token
    offset in the file), ``n_tokens`` (excluding the separator) and ``terminated``.

    Consecutive separators delimit an empty document. A document may span any number of blocks, but
    not files: ids after a file's last separator form a document that is not ``terminated``. Empty
    files and folders produce no rows. A file size that is not a multiple of ``id_bytes`` is an error.
    """
    if id_bytes not in (1, 2, 4, 8) or not 0 <= separator < 256**id_bytes:
        raise ValueError(f"{separator} is no id of {id_bytes} bytes")
    files_df = spark.read.format("binaryFile").load(path).filter("length > 0")
    blocks_df = files_df.selectExpr(
        "path AS file",
        "length",
        f"explode(sequence(0, (length - 1) div {block_tokens * id_bytes})) AS block",
    )
    find_ends = partial(_find_document_ends, separator, id_bytes, block_tokens)
    ends_df = repartition_across_cluster(blocks_df, "file", "block").mapInArrow(
        find_ends, _FOUND
    )
    ends_df = materialize(ends_df.filter("size(ends) > 0"))
    docs_df = ends_df.join(
        _compute_block_offsets(ends_df, block_tokens), ["file", "block"]
    ).selectExpr(
        "file",
        "docs_before",
        "end_before",
        f"block * {block_tokens} AS origin",
        "IF(terminated, -1, size(ends) - 1) AS unterminated",
        "posexplode(arrays_zip(ends, lengths)) AS (place, own)",
    )
    start_expr = "IF(place = 0, end_before, origin + own.ends - own.lengths)"
    return docs_df.selectExpr(
        "file",
        "docs_before + place AS position",
        f"{start_expr} AS start",
        f"origin + own.ends - {start_expr} - int(place != unterminated) AS n_tokens",
        "place != unterminated AS terminated",
    )
