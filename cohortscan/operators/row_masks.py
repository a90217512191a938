"""Bitmap row masks for filtering a wide table without shuffling it.

Each row of a Parquet table has an address: its file and its row index in that file. Selection logic
can run on narrow projections that include the address. The selected addresses are written to the
shared folder as one bitmap per file, and a second scan of the table applies them, with each task
reading only the bitmaps for its own files. Nothing is broadcast, so the query plan is the same
regardless of how many rows are selected.
"""

from collections.abc import Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.joins import lookup_join
from cohortscan.sources.files import Files
from cohortscan.sources.scratch import materialize, register_cleanup, get_shared_folder
from cohortscan.sources.task_files import open_file, write_file

# Maximum rows per bitmap page. Larger files use multiple bitmaps.
_PAGE_ROWS = 1 << 20
_ROW_PRESERVING = ("Project", "Filter", "SubqueryAlias", "View")


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether each row maps to a distinct row of a Parquet file."""
    plan_node = rows._jdf.queryExecution().analyzed()
    while plan_node.nodeName() in _ROW_PRESERVING and plan_node.deterministic():
        plan_node = plan_node.child()
    if plan_node.nodeName() == "LogicalRelation":
        with suppress(AnalysisException):
            return bool(
                rows.select(rows.metadataColumn("_metadata")["row_index"]).columns
            )
    return False


def ensure_parquet_scan(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as a plain Parquet scan, materializing it only if it isn't one already."""
    return rows if _is_parquet_scan(rows) else materialize(rows)


def _write_bitmap(folder: str, words: pa.Table) -> pa.Table:
    word_indices = words["word"].to_numpy()
    bitmap = np.zeros(word_indices.max() + 1, "<i8")
    bitmap[word_indices] = words["bits"].to_numpy()
    write_file(
        f"{folder}/{words['file'][0]}_{words['page'][0]}", lambda out: out.write(bitmap)
    )
    return words.select(["file"])[:1]


def _is_marked(folder: str, file_id: int, row_indices: np.ndarray) -> np.ndarray:
    """Return whether each row's bit is set. All indices must be in the same page of one file."""
    try:
        with open_file(
            f"{folder}/{file_id}_{row_indices[0] // _PAGE_ROWS}"
        ) as bitmap_file:
            bitmap = np.frombuffer(bitmap_file.read() + b"\0", np.uint8)
    except FileNotFoundError:
        # A missing bitmap means no rows are marked, but only if this task can access the folder.
        open_file(f"{folder}/complete").close()
        return np.zeros(len(row_indices), bool)
    return (
        bitmap.take(row_indices % _PAGE_ROWS >> 3, mode="clip") >> (row_indices & 7) & 1
        == 1
    )


class AddressableTable:
    """A table that can be filtered by row address.

    The input is materialized first unless it is already a Parquet scan.
    """

    def __init__(self, rows: DataFrame):
        self._rows = ensure_parquet_scan(rows)

    def _address(self) -> tuple[Column, Column]:
        metadata = self._rows.metadataColumn("_metadata")
        return F.xxhash64(metadata["file_path"]).alias("file"), metadata[
            "row_index"
        ].alias("number")

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``columns`` along with each row's ``address``."""
        return self._rows.select(*columns, F.struct(*self._address()).alias("address"))

    def _marked(self, addresses: DataFrame) -> Column:
        spark = self._rows.sparkSession
        files = Files(spark)
        scratch = files.new_folder(get_shared_folder(spark), "row-masks")
        folder = files.ensure_folder(scratch.path)
        register_cleanup(scratch)
        words = addresses.groupBy(
            F.expr("address.file AS file"),
            F.expr(f"address.number div {_PAGE_ROWS} AS page"),
            F.expr(f"address.number % {_PAGE_ROWS} div 64 AS word"),
        ).agg(F.expr("bit_or(shiftleft(1L, int(address.number % 64))) AS bits"))
        pages = words.groupBy("file", "page")
        pages.applyInArrow(
            lambda page: _write_bitmap(folder, page), "file bigint"
        ).count()
        files.publish(f"{folder}/complete", "")

        @F.arrow_udf("boolean")
        def is_marked(file_ids: pa.Array, row_indices: pa.Array) -> pa.Array:
            file_ids = file_ids.to_numpy()
            row_indices = row_indices.to_numpy()
            boundaries = 1 + np.flatnonzero(
                np.diff(file_ids) | np.diff(row_indices // _PAGE_ROWS)
            )
            runs = zip(
                np.split(file_ids, boundaries), np.split(row_indices, boundaries)
            )
            return pa.array(
                np.concatenate(
                    [_is_marked(folder, ids[0], indices) for ids, indices in runs]
                )
            )

        return is_marked(*self._address())

    def only(self, addresses: DataFrame) -> DataFrame:
        """Keep the rows whose ``address`` is in ``addresses``. Writes the bitmaps eagerly."""
        return self._rows.filter(self._marked(addresses))

    def without(self, addresses: DataFrame) -> DataFrame:
        """Drop the rows whose ``address`` is in ``addresses``. Writes the bitmaps eagerly."""
        return self._rows.filter(~self._marked(addresses))


def row_mask_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Run a 'left_semi' or 'left_anti' join, shuffling at most the join keys and row addresses."""
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"a join in place can't be {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    table = AddressableTable(facts)
    matched = lookup_join(
        table.select(*join_keys), lookup.select(*join_keys), join_keys, "left_semi"
    )
    return table.only(matched) if how == "left_semi" else table.without(matched)
