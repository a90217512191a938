"""Write genotype calls to VCF 4.2 files from the executors.

A VCF file has a cell for every sample at every variant, so a single biobank-wide file would be
almost entirely '0/0'. Samples are therefore hash-partitioned into batches, and each batch's files
contain only the variants its samples carry. Large batches are further sharded by genomic window.

Raw calls are shuffled once, with no Spark-side sort. Each task is assigned whole files totalling
about a million calls, which it deduplicates and sorts locally.

Each file has a sidecar block index that ``read_vcf`` uses for region queries.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from operator import methodcaller

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.calls import dosage
from cohortscan.operators.joins import lookup_join, measure_memory_size
from cohortscan.sources import bgzf
from cohortscan.sources.files import Files
from cohortscan.sources.scratch import ScratchScope, materialize
from cohortscan.sources.task_files import write_file
from cohortscan.sources.task_sizes import overridden, limit_task_size
from cohortscan.sources.vcf_reader import FIXED_COLUMNS, INDEX_SUFFIX, Block

_FORMAT_HEADERS = """\
##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">
##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Read depth">
##FORMAT=<ID=GQ,Number=1,Type=Integer,Description="Genotype quality">
"""
_LOCUS_PATTERN = r"^[A-Za-z0-9_]+?_[1-9][0-9]{0,8}_[ACGTN]+_[ACGTN]+\z"
_METRIC_COLUMNS = ("read_depth", "quality")
_WINDOW_BP = 1_000_000
_CELLS_AT_ONCE = 1 << 20
# A batch is skewed if its call count exceeds this multiple of the mean.
_SKEW_FACTOR = 2
# Write tasks buffer all their Arrow batches, so Spark can skip the per-row batch size check.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1}


@dataclass(frozen=True)
class VcfLayout:
    """Target sizes for files and indexed blocks, and whether to use BGZF compression.

    Small files share a write task, up to about ``calls_per_task`` calls.
    """

    samples_per_file: int = 128
    calls_per_file: int = 4_000_000
    records_per_block: int = 1024
    compressed: bool = False
    calls_per_task: int = 1 << 20


def is_exportable() -> Column:
    """Return whether ``a_id`` encodes a contig, position and two alleles that are valid in VCF."""
    return F.coalesce(F.col("a_id").rlike(_LOCUS_PATTERN), F.lit(False))


def _build_header(samples: pa.Array, contigs: pa.StringArray) -> bytes:
    contig_headers = "".join(f"##contig=<ID={name}>\n" for name in contigs)
    columns = "\t".join([*FIXED_COLUMNS, *map(str, samples)])
    return (
        f"##fileformat=VCFv4.2\n{contig_headers}{_FORMAT_HEADERS}{columns}\n".encode()
    )


def _build_records(variant_ids: pa.StringArray) -> pa.RecordBatch:
    """Parse distinct variant ids into records sorted by locus, dropping non-exportable ids.

    The ``opening`` column holds the fixed VCF fields that start each line.
    """
    variant_ids = variant_ids.filter(
        pc.match_substring_regex(variant_ids, _LOCUS_PATTERN)
    )
    id_parts = pc.split_pattern(variant_ids, "_", max_splits=3, reverse=True)
    chrom, bp, ref, alt = (pc.list_element(id_parts, i) for i in range(4))
    prefixes = pc.binary_join_element_wise(
        chrom, bp, ".", ref, alt, ".\t.\t.\tGT:DP:GQ", "\t"
    )
    locus = {"chrom": chrom, "bp": bp.cast(pa.int64()), "ref": ref, "alt": alt}
    records = pa.record_batch(locus | {"a_id": variant_ids, "opening": prefixes})
    return records.sort_by([(name, "ascending") for name in locus])


@dataclass(frozen=True)
class _SparseCallMatrix:
    """A sparse record-by-sample matrix for one VCF file.

    ``cells`` holds the entries other than '0/0', and ``places`` their ascending row-major indices.
    """

    records: pa.RecordBatch
    samples: pa.Array
    places: np.ndarray
    cells: pa.StringArray

    def lines(self) -> Iterator[bytes]:
        """Yield one VCF line per record, formatting a bounded number of cells at a time.

        Consecutive '0/0' cells are copied as a single run, so their cost is negligible.
        """
        n_samples = len(self.samples)
        repeat_hom_ref = partial(pc.binary_repeat, "\t0/0")
        rows_per_chunk = 1 + _CELLS_AT_ONCE // n_samples
        for start in range(0, len(self.records), rows_per_chunk):
            prefixes = self.records["opening"][start : start + rows_per_chunk]
            offsets = self.places.searchsorted(
                (start + np.arange(len(prefixes) + 1)) * n_samples
            )
            chunk = slice(offsets[0], offsets[-1])
            offsets = offsets - offsets[0]
            column_idx = self.places[chunk] % n_samples
            left_padding = repeat_hom_ref(
                np.minimum(np.diff(self.places[chunk], prepend=-1) - 1, column_idx)
            )
            right_padding = repeat_hom_ref(n_samples - 1 - column_idx[offsets[1:] - 1])
            cells = pc.binary_join_element_wise(left_padding, self.cells[chunk], "\t")
            sample_data = pc.binary_join(pa.ListArray.from_arrays(offsets, cells), "")
            lines = pc.binary_join_element_wise(
                prefixes, sample_data, right_padding, ""
            )
            yield from lines.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _dense_rank(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values (nulls first) and each row's zero-based dense rank."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    order = pc.array_sort_indices(encoded.dictionary, null_placement="at_start")
    return (
        encoded.dictionary.take(order),
        np.argsort(order).astype(np.int32)[encoded.indices],
    )


def _build_call_matrices(calls: pa.Table) -> Iterator[tuple[int, _SparseCallMatrix]]:
    """Yield each file's id and call matrix. ``calls`` must contain every call for those files.

    Each distinct variant id is parsed, and each distinct number formatted, once across all files.
    """
    variant_ids = calls["a_id"].combine_chunks().dictionary_encode()
    records = _build_records(variant_ids.dictionary)
    record_idx = np.array(
        pc.index_in(variant_ids.dictionary, records["a_id"]).fill_null(-1)
    )[variant_ids.indices]
    records = records.select(["chrom", "bp", "opening"])
    (file_ids, file_idx), (samples, sample_idx) = _dense_rank(
        calls["file"]
    ), _dense_rank(calls["sample_id"])
    (dosages, *metrics), ranks = zip(
        *(_dense_rank(calls[name]) for name in ("dosage", *_METRIC_COLUMNS))
    )
    formatted_values = [pa.array(["0/0", "0/1", "1/1"]).take(dosages)]
    formatted_values += [values.cast(pa.string()).fill_null(".") for values in metrics]

    exportable_idx = np.flatnonzero(record_idx >= 0)
    sorted_idx = exportable_idx[np.argsort(file_idx[exportable_idx], stable=True)]
    for start, stop in pairwise(
        np.flatnonzero(np.diff(file_idx[sorted_idx], prepend=-1, append=-1))
    ):
        call_idx = sorted_idx[start:stop]
        file_sample_idx, column_idx = np.unique(
            sample_idx[call_idx], return_inverse=True
        )
        order = np.argsort(
            record_idx[call_idx].astype(np.int64) * len(file_sample_idx) + column_idx
        )
        call_idx, column_idx = call_idx[order], column_idx[order]
        is_new_record = np.diff(record_idx[call_idx], prepend=-1) > 0
        flat_idx = (np.cumsum(is_new_record) - 1) * len(file_sample_idx) + column_idx
        cell_starts = np.flatnonzero(np.diff(flat_idx, prepend=-1))
        max_ranks = (np.maximum.reduceat(rank[call_idx], cell_starts) for rank in ranks)
        cells = pc.binary_join_element_wise(
            *map(pc.take, formatted_values, max_ranks), ":"
        )
        matrix = _SparseCallMatrix(
            records.take(record_idx[call_idx[is_new_record]]),
            samples.take(file_sample_idx),
            flat_idx[cell_starts],
            cells,
        )
        yield file_ids[file_idx[call_idx[0]]].as_py(), matrix


def _write_vcf_file(
    sheet: _SparseCallMatrix, layout: VcfLayout, output: pa.NativeFile
) -> dict:
    """Write a call matrix as VCF in single-chromosome blocks, and return the block index."""
    encode = bgzf.compress if layout.compressed else bytes
    lines = sheet.lines()
    index = []
    contigs = sheet.records["chrom"].dictionary_encode()
    bp = np.array(sheet.records["bp"])
    offset = output.write(encode(_build_header(sheet.samples, contigs.dictionary)))
    boundaries = np.flatnonzero(np.diff(contigs.indices, prepend=-1, append=-1))
    for chrom, (low, high) in zip(contigs.dictionary.to_pylist(), pairwise(boundaries)):
        for start, stop in pairwise(
            [*range(low, high, layout.records_per_block), high]
        ):
            length = output.write(
                encode(b"\n".join([*islice(lines, stop - start), b""]))
            )
            index.append(
                Block(chrom, int(bp[start]), int(bp[stop - 1]), offset, length)
            )
            offset += length
    return {
        "size": offset + output.write(bgzf.END_OF_FILE * layout.compressed),
        "blocks": index,
    }


def _deduplicate_skewed_batches(
    calls: DataFrame, skewed_batches: DataFrame
) -> DataFrame:
    """Deduplicate skewed batches early, so a repeatedly sequenced sample can't overload a task."""
    if not (size := measure_memory_size(skewed_batches)):
        return calls
    skewed_calls = lookup_join(calls, skewed_batches, "batch", "left_semi", size)
    other_calls = lookup_join(calls, skewed_batches, "batch", "left_anti", size)
    max_exprs = (F.max(name).alias(name) for name in ("dosage", *_METRIC_COLUMNS))
    return other_calls.unionByName(
        skewed_calls.groupBy("batch", "sample_id", "a_id").agg(*max_exprs)
    )


def parse_exportable_locus() -> dict[str, Column]:
    """Parse an exportable ``a_id`` into locus columns. Contig names may contain underscores."""
    suffix = "substring_index(a_id, '_', -3)"
    return {
        "chrom": F.expr(f"left(a_id, length(a_id) - length({suffix}) - 1)"),
        "bp": F.expr(f"bigint(substring_index({suffix}, '_', 1))"),
        "alleles": F.expr("replace(substring_index(a_id, '_', -2), '_', char(9))"),
    }


def write_vcf(calls: DataFrame, path: str, layout: VcfLayout = VcfLayout()) -> int:
    """Write calls that satisfy ``is_exportable`` to a new folder, and return the VCF file count.

    Duplicate calls for a sample and variant are merged into one genotype: '1/1' if any is 'hom',
    otherwise '0/1', with the maximum read depth and quality. The ``_SUCCESS`` marker is written
    last.
    """
    files = Files(spark := calls.sparkSession)
    files.require_absent(path)
    folder = files.ensure_folder(path)
    with ScratchScope(), limit_task_size(spark), overridden(spark, _ARROW_BATCH_CONF):
        calls_per_sample = materialize(calls.groupBy("sample_id").count())
        n_calls, n_samples = calls_per_sample.selectExpr(
            "coalesce(sum(count), 0)", "count(sample_id)"
        ).first()
        n_batches = max(1, math.ceil(n_samples / layout.samples_per_file))
        n_shards = 1 + n_calls // (n_batches * layout.calls_per_file)
        batch_col = F.expr(f"pmod(xxhash64(sample_id), {n_batches}) AS batch")
        calls_per_batch = calls_per_sample.groupBy(batch_col).agg(
            F.expr("sum(count) AS n_calls")
        )
        skewed_batches = calls_per_batch.filter(
            f"n_calls > {_SKEW_FACTOR * n_calls // n_batches}"
        ).select("batch")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffered, n_files = list(batches), 0
            for file_id, matrix in (
                _build_call_matrices(pa.Table.from_batches(buffered))
                if buffered
                else ()
            ):
                name = "batch-{:05d}-part-{:05d}".format(*divmod(file_id, n_shards))
                uri = f"{folder}/{name}.vcf{'.gz' * layout.compressed}"
                index = json.dumps(
                    write_file(uri, partial(_write_vcf_file, matrix, layout))
                )
                write_file(uri + INDEX_SUFFIX, methodcaller("write", index.encode()))
                n_files += 1
            yield pa.record_batch({"n_files": [n_files]})

        metric_cols = (
            x if x in calls.columns else F.expr(f"int(NULL) AS {x}")
            for x in _METRIC_COLUMNS
        )
        projected_calls = calls.select(
            batch_col, "sample_id", "a_id", dosage().alias("dosage"), *metric_cols
        )
        export_calls = _deduplicate_skewed_batches(
            projected_calls.filter("a_id IS NOT NULL"), materialize(skewed_batches)
        )
        shard_expr = "0"
        if n_shards > 1:
            export_calls = export_calls.filter(is_exportable()).withColumns(
                parse_exportable_locus()
            )
            shard_expr = f"pmod(xxhash64(chrom, bp div {_WINDOW_BP}), {n_shards})"
        keyed_calls = export_calls.selectExpr(
            f"batch * {n_shards} + {shard_expr} AS file", *projected_calls.columns[1:]
        )
        n_tasks = max(
            spark.sparkContext.defaultParallelism, 1 + n_calls // layout.calls_per_task
        )
        n_tasks = min(n_tasks, n_batches * n_shards)
        partitioned_calls = keyed_calls.repartitionById(
            n_tasks, F.expr(f"int(file % {n_tasks})")
        )
        n_written = (
            partitioned_calls.mapInArrow(write_partition, "n_files bigint")
            .agg(F.sum("n_files"))
            .first()[0]
        )
    files.publish(f"{folder}/_SUCCESS", "")
    return n_written or 0
