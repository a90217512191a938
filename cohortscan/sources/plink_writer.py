"""Write genotypes of selected variants as PLINK 1 binary filesets from the executors.

The format is dense, so it suits common markers rather than all rare variants. The variant-by-sample
matrix is partitioned into tiles of bounded size, each written as a separate fileset. Calls are
shuffled to their tile bit-packed at 64 samples per word, which also deduplicates them. They are
sorted in file order, so a task streams them out without holding a whole fileset in memory.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.sorted_batches import Batches, groups
from cohortscan.operators.genotypes import pack_genotypes
from cohortscan.operators.joins import lookup_join
from cohortscan.operators.ranking import with_rank
from cohortscan.sources.files import Files
from cohortscan.sources.plink_reader import BED_MAGIC
from cohortscan.sources.scratch import ScratchScope, materialize
from cohortscan.sources.task_files import write_file
from cohortscan.sources.vcf_writer import parse_exportable_locus, is_exportable

# Lookup table that spreads a byte's bits over the even bit positions of a 16-bit value.
_BIT_SPREAD_TABLE = np.array([int(f"{byte:b}", 4) for byte in range(256)], "<u2")
_CHUNK_BYTES = 1 << 20
# Readers discover filesets by their .bed file, so it is written last.
_SUFFIXES = ("bim", "fam", "bed")
_SAMPLE_LINE = r"""IF(string(sample_id) RLIKE r'^\S+\z',
    concat_ws(char(9), sample_id, sample_id, 0, 0, coalesce(sex, 0), coalesce(status, -9)),
    raise_error(concat('PLINK cannot hold the sample id "', sample_id, '"')))"""
_VARIANT_LINE = (
    "concat_ws(char(9), chrom, a_id, 0, bp, reverse(split(alleles, char(9))))"
)


@dataclass(frozen=True)
class PlinkLayout:
    """Maximum samples, variants and genotype bytes per fileset. One task writes each fileset."""

    samples_per_fileset: int = 1 << 20
    variants_per_fileset: int = 1 << 16
    bed_bytes: int = 128 << 20

    def __post_init__(self):
        if self.samples_per_fileset <= 0 or self.samples_per_fileset % 64:
            raise ValueError("samples_per_fileset must be a positive multiple of 64")


@dataclass(frozen=True)
class _Tiling:
    """An ``n_variants`` by ``n_samples`` matrix partitioned into ``height`` by ``width`` tiles."""

    n_variants: int
    n_samples: int
    height: int
    width: int

    def shape(self, part: int, batch: int) -> tuple[int, int]:
        return (
            min(self.height, self.n_variants - part * self.height),
            min(self.width, self.n_samples - batch * self.width),
        )


def _write_lines(rows: Batches, output: pa.NativeFile) -> None:
    for batch in rows:
        output.write("\n".join([*batch["line"].to_pylist(), ""]).encode())


def _write_bed(height: int, width: int, rows: Batches, output: pa.NativeFile) -> None:
    """Write packed genotypes, sorted by ``row``, to a .bed file one chunk of rows at a time."""
    n_words = math.ceil(width / 64)
    chunk_rows = max(1, _CHUNK_BYTES // (16 * n_words))
    keyed_batches = (
        batch.append_column("band", pa.array(np.array(batch["row"]) // chunk_rows))
        for batch in rows
    )
    chunks = groups(keyed_batches, "band")
    next_key, next_batches = next(chunks, (None, ()))
    output.write(BED_MAGIC)
    for chunk_idx, start_row in enumerate(range(0, height, chunk_rows)):
        codes = np.full(
            (min(chunk_rows, height - start_row), n_words, 8), 0xFFFF, "<u2"
        )
        if next_key == (chunk_idx,):
            for batch in next_batches:
                carriers, homs = (
                    _BIT_SPREAD_TABLE[
                        batch[name].to_numpy().view(np.uint8).reshape(-1, 8)
                    ]
                    for name in ("carriers", "homs")
                )
                indices = (
                    batch["row"].to_numpy() - start_row,
                    batch["column"].to_numpy() // 64,
                )
                codes[indices] = ~(carriers | homs << 1)
            next_key, next_batches = next(chunks, (None, ()))
        bed = codes.view(np.uint8).reshape(len(codes), -1)[:, : math.ceil(width / 4)]
        bed[:, -1] &= 0xFF >> 2 * (-width % 4)
        output.write(bed.tobytes())


def _write_filesets(folder: str, tiling: _Tiling, rows: Batches) -> Batches:
    for (part, batch, file_idx), file_rows in groups(rows, "part", "batch", "file"):
        uri = f"{folder}/batch-{batch:05d}-part-{part:05d}.{_SUFFIXES[file_idx]}"
        if _SUFFIXES[file_idx] == "bed":
            write_file(uri, partial(_write_bed, *tiling.shape(part, batch), file_rows))
            yield pa.record_batch({"address": [uri]})
        else:
            write_file(uri, partial(_write_lines, file_rows))


def _index_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and add a zero-based index by id (``seat``) and the .fam ``line``."""

    def unique_value_or_null(column: str, expr: str) -> str:
        expr = expr if column in samples.columns else "int(NULL)"
        return f"IF(min({expr}) = max({expr}), min({expr}), NULL)"

    unique_samples = (
        samples.filter("sample_id IS NOT NULL")
        .groupBy("sample_id")
        .agg(
            F.expr(
                unique_value_or_null(
                    "sex", "CASE sex WHEN 'M' THEN 1 WHEN 'F' THEN 2 END"
                )
            ).alias("sex"),
            F.expr(unique_value_or_null("is_case", "1 + int(is_case)")).alias("status"),
        )
    )
    ranked = with_rank(materialize(unique_samples), ["sample_id"])
    return ranked.selectExpr("sample_id", "rank - 1 AS seat", f"{_SAMPLE_LINE} AS line")


def _index_variants(variants: DataFrame) -> DataFrame:
    """Deduplicate variants and add a zero-based genome-order ``number`` and the .bim ``line``."""
    loci = (
        variants.filter(is_exportable())
        .select("a_id")
        .distinct()
        .withColumns(parse_exportable_locus())
    )
    order_by = [
        F.expr("try_cast(chrom AS int)").asc_nulls_last(),
        "chrom",
        "bp",
        "a_id",
    ]
    ranked = with_rank(materialize(loci), order_by)
    return ranked.selectExpr("a_id", "rank - 1 AS number", f"{_VARIANT_LINE} AS line")


def _build_tile_rows(
    calls: DataFrame, variant_index: DataFrame, sample_index: DataFrame, tiling: _Tiling
) -> DataFrame:
    """Build .bim/.fam lines and packed .bed words, partitioned by tile and sorted in file order."""
    selected_calls = lookup_join(
        calls.select("sample_id", "a_id", "type"), variant_index.drop("line"), "a_id"
    )
    packed = pack_genotypes(
        selected_calls.selectExpr("sample_id", "number AS a_id", "type"),
        sample_index.drop("line"),
    )
    packed = packed.selectExpr(
        "variant_id AS number", "64 * word AS seat", "carriers", "homs"
    )
    row_exprs = (
        f"number div {tiling.height} AS part",
        f"number % {tiling.height} AS row",
    )
    column_exprs = (
        f"seat div {tiling.width} AS batch",
        f"seat % {tiling.width} AS `column`",
    )
    all_parts = (
        f"explode(sequence(0L, {(tiling.n_variants - 1) // tiling.height})) AS part"
    )
    all_batches = (
        f"explode(sequence(0L, {(tiling.n_samples - 1) // tiling.width})) AS batch"
    )
    bim = variant_index.selectExpr(*row_exprs, all_batches, "0 AS file", "line")
    fam = sample_index.selectExpr(all_parts, *column_exprs, "1 AS file", "line")
    rows = (
        packed.selectExpr(*row_exprs, *column_exprs, "2 AS file", "carriers", "homs")
        .unionByName(bim, allowMissingColumns=True)
        .unionByName(fam, allowMissingColumns=True)
    )
    position = F.coalesce("row", "column")
    return rows.repartition("part", "batch").sortWithinPartitions(
        "part", "batch", "file", position
    )


def write_plink(
    calls: DataFrame,
    variants: DataFrame,
    samples: DataFrame,
    path: str,
    layout: PlinkLayout = PlinkLayout(),
) -> int:
    """Write genotypes of ``samples`` at ``variants`` to a new folder and return the fileset count.

    ``variants`` must have ``a_id``; rows that fail ``is_exportable`` are dropped. ``samples`` must
    have ``sample_id`` and may have ``sex`` ('F' or 'M') and ``is_case``, which are written as
    unknown when duplicate rows conflict. A sample's ALT allele count at a variant is two if any of
    its calls is 'hom', one if it has only other calls, and zero otherwise. ALT is the first allele.
    No filesets are written if there are no samples or no variants. The ``_SUCCESS`` marker is
    written last.
    """
    files = Files(calls.sparkSession)
    files.require_absent(path)
    with ScratchScope():
        variant_index = _index_variants(variants)
        sample_index = _index_samples(samples)
        width = layout.samples_per_fileset
        n_variants = variant_index.count()
        n_samples = sample_index.count()
        row_bytes = 16 * max(1, math.ceil(min(n_samples, width) / 64))
        height = max(1, min(layout.variants_per_fileset, layout.bed_bytes // row_bytes))
        tiling = _Tiling(n_variants, n_samples, height, width)
        folder = files.ensure_folder(path)
        n_filesets = 0
        if n_variants and n_samples:
            rows = _build_tile_rows(calls, variant_index, sample_index, tiling)
            write_partition = partial(_write_filesets, folder, tiling)
            n_filesets = rows.mapInArrow(write_partition, "address string").count()
    files.publish(f"{folder}/_SUCCESS", "")
    return n_filesets
