"""Panel genotypes as dense tiles, for methods that walk along the chromosomes.

A tile is a block of consecutive markers for a group of samples. Its size is fixed, however many
samples there are and however long a chromosome is, and it travels packed, two bits to a genotype.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.genotypes import pack_genotypes
from cohortscan.operators.joins import (
    tiled_cross_join,
    lookup_join,
    repartition_across_cluster,
)
from cohortscan.operators.marker_pairs import PackedPanel
from cohortscan.operators.ranking import with_rank
from cohortscan.sources.scratch import materialize

TILE_KEY = ["chrom", "block", "group"]


@dataclass(frozen=True)
class TileShape:
    """A tile has ``markers`` of its own, ``flank`` more on either side, and 64 samples per word."""

    markers: int = 1024
    words: int = 32
    flank: int = 0


def build_tiles(
    panel: PackedPanel, shape: TileShape, missing: DataFrame | None = None
) -> DataFrame:
    """One row per ``TILE``, for ``Tile.each``. ``missing`` marks a ``sample_id`` and ``a_id``."""
    ranked = with_rank(panel.markers, ["marker"], ["chrom"]).selectExpr(
        "*", "rank - 1 AS place", f"(n_ranked - 1) div {shape.markers} AS last_block"
    )
    first = f"greatest(place - {shape.flank}, 0) div {shape.markers}"
    last = f"least((place + {shape.flank}) div {shape.markers}, last_block)"
    placed = ranked.selectExpr("*", f"explode(sequence({first}, {last})) AS block")
    marker = f"""struct(place, place div {shape.markers} = block AS is_own, variant_id, bp,
                        try_divide(hets + 2 * homs, {2 * panel.n_samples}) AS frequency)"""
    blocks = placed.groupBy("chrom", "block").agg(
        F.expr(f"sort_array(collect_list({marker})) AS markers")
    )
    groups = panel.seats.groupBy(F.expr(f"seat div {64 * shape.words} AS group")).agg(
        F.expr("sort_array(collect_list(struct(seat, sample_id))) AS samples")
    )

    words = panel.words.selectExpr("marker", "word", "carriers", "homs", "0L AS gaps")
    if missing is not None:
        numbers = panel.markers.selectExpr("variant_id AS a_id", "marker")
        gaps = lookup_join(missing, numbers, "a_id")
        gaps = pack_genotypes(
            gaps.selectExpr("sample_id", "marker AS a_id", "'' AS type"), panel.seats
        )
        words = words.union(
            gaps.selectExpr("variant_id", "word", "0L", "0L", "carriers")
        )
    located = lookup_join(
        words, placed.select("marker", "chrom", "block", "place"), "marker"
    )
    located = repartition_across_cluster(
        located.withColumn("group", F.expr(f"word div {shape.words}")), *TILE_KEY
    )
    filled = located.groupBy(*TILE_KEY).agg(
        F.expr("collect_list(struct(place, word, carriers, homs, gaps)) AS words")
    )
    # A tile in which nobody carries anything has no words, but is a tile all the same.
    frames = repartition_across_cluster(tiled_cross_join(groups, blocks), *TILE_KEY)
    return materialize(frames.join(filled.hint("merge"), TILE_KEY, "left"))


class Tile(NamedTuple):
    """A tile inside a task.

    Attributes:
        row: Its row of ``tiles``, with any columns that were added to it.
        markers: By ``place`` on the chromosome, each ``variant_id``, ``bp`` and ALT ``frequency``.
            ``is_own`` is false in the flanks.
        dosages, missing: Markers by samples.
    """

    row: pa.RecordBatch
    sample_ids: pa.Array
    markers: pa.RecordBatch
    dosages: np.ndarray
    missing: np.ndarray

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Tile"]:
        """Unpack rows of ``tiles``, one at a time."""
        for row in (
            batch.slice(number, 1) for batch in batches for number in range(len(batch))
        ):
            markers = pa.RecordBatch.from_struct_array(row["markers"].flatten())
            seats, sample_ids = row["samples"].flatten().flatten()
            place, word, *layers = map(np.array, row["words"].flatten().flatten())
            first_word, last_word = (seats[end].as_py() >> 6 for end in (0, -1))
            packed = np.zeros((3, len(markers), last_word - first_word + 1), "<i8")
            cells = slice(None), place - markers["place"][0].as_py(), word - first_word
            np.bitwise_or.at(packed, cells, np.array(layers))
            bits = np.unpackbits(packed.view(np.uint8), axis=2, bitorder="little")
            carriers, homs, gaps = bits.take(np.array(seats) - 64 * first_word, axis=2)
            yield cls(row, sample_ids, markers, carriers + homs, gaps == 1)

    def key(self, name: str) -> object:
        """The value of one of the row's plain columns."""
        return self.row[name][0].as_py()
