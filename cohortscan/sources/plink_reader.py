"""Read PLINK 1 binary filesets into a DataFrame of genotype calls.

A fileset lists its samples in a ``.fam`` file and its variants in a ``.bim`` file. Its ``.bed``
file has one row per variant, with two bits per sample. A variant's row is identified only by its
``.bim`` line number, so a first pass counts the lines in each split (byte range) of the ``.bim``
file, and a cumulative sum gives each split's first row. Tasks then decode the splits in parallel.
With a region filter, only the rows of matching variants are read.
"""

import math
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortscan.sources import bgzf
from cohortscan.sources.files import Files
from cohortscan.sources.scratch import materialize
from cohortscan.sources.task_files import file_sizes, open_file
from cohortscan.sources.vcf_reader import Region

# Magic bytes of a variant-major .bed file, and its two-bit genotype codes.
BED_MAGIC = b"\x6c\x1b\x01"
TWO_COPIES, MISSING, ONE_COPY, NO_COPY = range(4)
# PLINK's codes for the human chromosomes after 22. 25 and XY are the pseudo-autosomal region of X.
HUMAN_CONTIGS = {"23": "X", "24": "Y", "25": "X", "XY": "X", "26": "MT"}
SPLIT_BYTES = 64 << 20

_READ_BUFFER_BYTES = 1 << 18
# Each byte can expand to four calls, so even a single variant's row is decoded in chunks.
_CHUNK_BYTES = 1 << 15
_SPLIT_SCHEMA = "fileset string, bed_bytes bigint, start bigint, stop bigint"
_CALLS_SCHEMA = """sample_id string, chrom string, bp bigint, ref_allele string, alt_allele string,
    type string"""

Batches = Iterator[pa.RecordBatch]


def _read_records(
    uri: str, start: int = 0, stop: int | None = None
) -> Iterator[list[bytes]]:
    """Yield the six fields of each line in a split of a .fam or .bim file."""
    with open_file(uri) as file:
        for chunk in bgzf.read_split_lines(
            file, start, file.size() if stop is None else stop, _READ_BUFFER_BYTES
        ):
            for fields in filter(None, map(bytes.split, chunk.splitlines())):
                if len(fields) != 6:
                    raise ValueError(f"{uri} has a line of {len(fields)} fields, not 6")
                yield fields


def _read_variants(
    split: dict, region: Region, contigs: Mapping[str, str]
) -> tuple[int, dict[int, tuple]]:
    """Return a split's variant count and its loci in ``region``, keyed by index in the split."""
    n_lines, loci = 0, {}
    for fields in _read_records(
        f"{split['fileset']}.bim", split["start"], split["stop"]
    ):
        chrom_code, _, _, bp, alt, ref = map(bytes.decode, fields)
        chrom = contigs.get(chrom_code, chrom_code)
        if region.chrom in (None, chrom) and region.start <= int(bp) <= region.end:
            loci[n_lines] = (chrom, int(bp), ref, alt)
        n_lines += 1
    return n_lines, loci


def _count_lines(
    region: Region, contigs: Mapping[str, str], batches: Batches
) -> Batches:
    for splits in batches:
        parsed_splits = (
            _read_variants(split, region, contigs) for split in splits.to_pylist()
        )
        n_lines, n_selected = map(
            pa.array, zip(*((n, len(loci)) for n, loci in parsed_splits))
        )
        yield splits.append_column("n_lines", n_lines).append_column(
            "n_wanted", n_selected
        )


def decode_carriers(
    rows: np.ndarray, n_samples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, sample index and code of each ALT carrier in a matrix of .bed bytes."""
    row_idx, byte_idx = np.nonzero(rows != 0xFF)
    codes = rows[row_idx, byte_idx, None] >> np.arange(0, 8, 2, np.uint8) & 3
    match_idx, bit_pair_idx = np.nonzero((codes == ONE_COPY) | (codes == TWO_COPIES))
    sample_idx = 4 * byte_idx[match_idx] + bit_pair_idx
    valid = sample_idx < n_samples
    return (
        row_idx[match_idx][valid],
        sample_idx[valid],
        codes[match_idx, bit_pair_idx][valid],
    )


def _consecutive_runs(indices: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Split ascending indices into consecutive runs of at most ``max_length``."""
    for run in np.split(indices, 1 + np.flatnonzero(np.diff(indices) > 1)):
        yield from (
            run[start : start + max_length] for start in range(0, len(run), max_length)
        )


def _decode_split(
    split: dict, loci: dict[int, tuple], samples: pa.StringArray
) -> Batches:
    uri = f"{split['fileset']}.bed"
    row_bytes = math.ceil(len(samples) / 4)
    with open_file(uri) as bed:
        if bed.read_at(len(BED_MAGIC), 0) != BED_MAGIC:
            raise ValueError(f"{uri} is not a .bed file with a row per variant")
        if bed.size() != len(BED_MAGIC) + row_bytes * split["n_variants"]:
            raise ValueError(
                f"{uri} doesn't have the size that its .bim and .fam files imply"
            )
        for run in _consecutive_runs(
            np.fromiter(loci, np.int64), max(1, _CHUNK_BYTES // max(row_bytes, 1))
        ):
            offset = len(BED_MAGIC) + row_bytes * (split["first"] + int(run[0]))
            rows = np.frombuffer(bed.read_at(row_bytes * len(run), offset), np.uint8)
            locus_columns = [pa.array(values) for values in zip(*map(loci.get, run))]
            for chunk_start in range(0, row_bytes, _CHUNK_BYTES):
                chunk = rows.reshape(len(run), row_bytes)[
                    :, chunk_start : chunk_start + _CHUNK_BYTES
                ]
                row_idx, sample_idx, codes = decode_carriers(
                    chunk, len(samples) - 4 * chunk_start
                )
                chrom, bp, ref, alt = (column.take(row_idx) for column in locus_columns)
                yield pa.record_batch(
                    {
                        "sample_id": samples.take(4 * chunk_start + sample_idx),
                        "chrom": chrom,
                        "bp": bp,
                        "ref_allele": ref,
                        "alt_allele": alt,
                        "type": pa.array(["het", "hom"]).take(
                            (codes == TWO_COPIES).view(np.uint8)
                        ),
                    }
                )


def _decode_splits(
    region: Region, contigs: Mapping[str, str], batches: Batches
) -> Batches:
    @lru_cache(maxsize=1)
    def read_sample_ids(fileset: str) -> pa.StringArray:
        sample_ids = (fields[1] for fields in _read_records(f"{fileset}.fam"))
        chunks = [
            pa.array(chunk, pa.string()) for chunk in batched(sample_ids, _CHUNK_BYTES)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    for split in (split for splits in batches for split in splits.to_pylist()):
        _, loci = _read_variants(split, region, contigs)
        yield from _decode_split(split, loci, read_sample_ids(split["fileset"]))


def _plan_splits(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Split each .bim file into byte ranges, about one per ``split_bytes`` of its .bed file."""
    uri = Files(spark).address(path)
    sizes = file_sizes(uri)
    if uri in sizes:
        sizes |= file_sizes(f"{uri.removesuffix('.bed')}.bim")
    prefixes = [
        name[:-4] for name in sorted(sizes) if re.search(r"/[^/._][^/]*\.bed$", name)
    ]
    if missing_bim := [prefix for prefix in prefixes if f"{prefix}.bim" not in sizes]:
        raise FileNotFoundError(f"{missing_bim[0]}.bed has no .bim file beside it")
    columns = {"fileset": pa.array(prefixes, pa.string())} | {
        f"{ext}_bytes": pa.array(
            [sizes[f"{prefix}.{ext}"] for prefix in prefixes], pa.int64()
        )
        for ext in ("bed", "bim")
    }
    filesets = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", f"1 + bim_bytes div (1 + bed_bytes div {split_bytes}) AS step"
    )
    starts = filesets.selectExpr("*", "explode(sequence(0L, bim_bytes, step)) AS start")
    splits = starts.selectExpr("fileset", "bed_bytes", "start", "start + step AS stop")
    return splits.repartition(spark.sparkContext.defaultParallelism, "fileset", "start")


def read_plink(
    spark: SparkSession,
    path: str,
    region: str = "",
    id_type: str = "bigint",
    contigs: Mapping[str, str] = HUMAN_CONTIGS,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read genotype calls from one ``.bed`` file's fileset, or recursively from a folder.

    Returns one row per sample and variant with at least one ALT allele; missing genotypes are
    omitted. The columns are ``sample_id``, ``a_id``, the locus and ``type``. A variant's first
    allele is treated as ALT, and samples are identified by within-family id. ``contigs`` maps
    chromosome codes to names, and ``region`` (e.g. 'X' or '7:1000-2000') uses the mapped names.
    As in PLINK, variants with a negative position are excluded.
    """
    filter_args = Region.parse(region), dict(contigs)
    split_counts = _plan_splits(spark, path, split_bytes).mapInArrow(
        partial(_count_lines, *filter_args),
        f"{_SPLIT_SCHEMA}, n_lines bigint, n_wanted bigint",
    )
    split_offsets = split_counts.selectExpr(
        "*",
        "sum(n_lines) OVER (PARTITION BY fileset ORDER BY start) - n_lines AS first",
        "sum(n_lines) OVER (PARTITION BY fileset) AS n_variants",
    )
    splits = materialize(split_offsets.filter("n_wanted > 0"))
    selected_bytes = (
        splits.selectExpr("sum(n_wanted / n_variants * bed_bytes)").first()[0] or 0
    )
    n_tasks = max(
        math.ceil(selected_bytes / split_bytes), spark.sparkContext.defaultParallelism
    )
    partitioned_splits = splits.repartitionByRange(
        n_tasks, "fileset", "start"
    ).sortWithinPartitions("fileset")
    return partitioned_splits.mapInArrow(
        partial(_decode_splits, *filter_args), _CALLS_SCHEMA
    ).selectExpr(
        f"CAST(sample_id AS {id_type}) AS sample_id",
        "concat_ws('_', chrom, bp, ref_allele, alt_allele) AS a_id",
        "* EXCEPT (sample_id)",
    )
