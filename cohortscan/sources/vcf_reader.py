"""Spark data source that reads genotype calls from VCF files.

Plain or compressed files are split into byte ranges that tasks parse with Arrow. Like the genotype
table, the output is sparse: it has one row per sample and ALT allele that the sample carries, so a
multiallelic record is split into several variants.

If a file has a tabix or CSI index, or a block index from ``write_vcf``, a region query reads only
the overlapping blocks, and the other splits of a large file are pruned. In unindexed files, records
outside the region are filtered out before their sample columns are parsed.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, datasource

from cohortscan.sources import bgzf, tabix
from cohortscan.sources.files import Files
from cohortscan.sources.task_files import file_sizes, open_file

INDEX_SUFFIX = ".blocks"
# The VCF columns that precede the sample columns.
FIXED_COLUMNS = (
    "#CHROM",
    "POS",
    "ID",
    "REF",
    "ALT",
    "QUAL",
    "FILTER",
    "INFO",
    "FORMAT",
)
SPLIT_BYTES = 16 << 20

_SCHEMA = """sample_id string, chrom string, bp bigint, ref_allele string, alt_allele string,
    genotype string, type string, read_depth int, quality int"""
_CHUNK_BYTES = 2 << 20


class Block(NamedTuple):
    """A block index entry that maps an interval on one chromosome to its records' byte range."""

    chrom: str
    first_bp: int
    last_bp: int
    offset: int
    length: int


@dataclass(frozen=True)
class Region:
    """An inclusive interval on one chromosome, or on all chromosomes if ``chrom`` is None."""

    chrom: str | None = None
    start: int = 0
    end: int = 2**62

    @classmethod
    def parse(cls, text: str) -> "Region":
        """Parse a region such as 'X', '7:1000-2000' or '7:1000-'. '' means the whole genome."""
        if match := re.fullmatch(r"(.+):(\d+)-(\d*)", text):
            return cls(match[1], int(match[2]), int(match[3] or cls.end))
        return cls(text or None)

    def overlaps(self, block: Block) -> bool:
        """Return whether the block may contain records in this region."""
        positions_overlap = self.start <= block.last_bp and block.first_bp <= self.end
        return positions_overlap and self.chrom in (None, block.chrom)


def read_sample_names(file: pa.NativeFile) -> list[str]:
    """Read the sample names from the VCF header."""
    for chunk in bgzf.read_split_lines(file, 0, file.size(), 1):
        if match := re.search(rb"^#CHROM\t[^\r\n]*|^[^#\r\n]", chunk, re.MULTILINE):
            if match[0].startswith(b"#"):
                return match[0].decode().split("\t")[len(FIXED_COLUMNS) :]
            break
    raise ValueError("there is no #CHROM line before the records")


def _take_list_elements(
    lists: pa.ListArray, rows: np.ndarray, indices: np.ndarray
) -> pa.Array:
    """Return ``lists[row][index]`` for each pair, or null for a negative or out-of-bounds index."""
    offsets = np.array(lists.offsets)
    out_of_bounds = (indices < 0) | (indices >= np.diff(offsets)[rows])
    return lists.values.take(pa.array(offsets[rows] + indices, mask=out_of_bounds))


def _parse_integers(values: pa.StringArray) -> pa.Int32Array:
    """Parse strings as integers, rounding because some variant callers emit decimal qualities."""
    nullable_values = pc.if_else(pc.is_in(values, pa.array([".", ""])), None, values)
    return pc.round(nullable_values.cast(pa.float64())).cast(pa.int32())


def _parse_alt_alleles(genotype: str) -> list[dict]:
    """Return the index and zygosity of each distinct ALT allele in a GT value.

    The zygosity is 'hom' if all alleles are identical, which includes haploid calls.
    """
    alleles = re.split("[/|]", genotype)
    zygosity = "hom" if len(set(alleles)) == 1 else "het"
    return [
        {"number": int(n), "type": zygosity}
        for n in sorted(set(alleles) - {"0", ".", ""})
    ]


def parse_records(text: bytes, samples: list[str], region: Region) -> pa.RecordBatch:
    """Parse complete VCF lines into calls, skipping missing genotypes and records without GT."""
    lines = pa.array(
        [line for line in text.splitlines() if line[:1] not in b"#"], pa.string()
    )
    records = pc.split_pattern(lines, "\t", max_splits=len(FIXED_COLUMNS))
    chrom, bp = pc.list_element(records, 0), pc.list_element(records, 1).cast(
        pa.int64()
    )
    mask = (region.start <= np.array(bp)) & (np.array(bp) <= region.end)
    if region.chrom is not None:
        mask &= np.array(pc.equal(chrom, region.chrom))
    mask &= np.array(pc.match_substring_regex(pc.list_element(records, 8), "^GT(:|$)"))
    records, chrom, bp = (column.filter(mask) for column in (records, chrom, bp))
    ref, alts, formats, sample_data = (
        pc.list_element(records, i) for i in (3, 4, 8, 9)
    )

    cells = pc.split_pattern(sample_data, "\t")
    if (np.array(cells.value_lengths()) != len(samples)).any():
        raise ValueError(f"a record doesn't have the header's {len(samples)} samples")
    candidate_idx = np.flatnonzero(
        pc.invert(pc.is_in(cells.flatten(), pa.array(["0/0", "0|0", "./."])))
    )
    fields = pc.split_pattern(cells.flatten().take(candidate_idx), ":")
    genotypes = pc.list_element(fields, 0).dictionary_encode()
    alleles_type = pa.list_(pa.struct({"number": pa.int32(), "type": pa.string()}))
    allele_lookup = pa.array(
        map(_parse_alt_alleles, genotypes.dictionary.to_pylist()), alleles_type
    )
    called_alleles = allele_lookup.take(genotypes.indices)
    cell_idx = np.array(pc.list_parent_indices(called_alleles))
    allele_idx, zygosity = called_alleles.flatten().flatten()
    record_idx, sample_idx = np.divmod(candidate_idx[cell_idx], len(samples))
    alt = _take_list_elements(
        pc.split_pattern(alts, ","), record_idx, np.array(allele_idx) - 1
    )
    if alt.null_count:
        raise ValueError("a genotype names an ALT allele that its record doesn't have")

    encoded_formats = formats.dictionary_encode()
    format_keys = [fmt.split(":") for fmt in encoded_formats.dictionary.to_pylist()]

    def parse_format_field(key: str) -> pa.Int32Array:
        key_idx = np.array(
            [keys.index(key) if key in keys else -1 for keys in format_keys], int
        )
        return _parse_integers(
            _take_list_elements(
                fields, cell_idx, key_idx[np.array(encoded_formats.indices)[record_idx]]
            )
        )

    return pa.record_batch(
        {
            "sample_id": pa.array(samples).take(sample_idx),
            "chrom": chrom.take(record_idx),
            "bp": bp.take(record_idx),
            "ref_allele": ref.take(record_idx),
            "alt_allele": alt,
            "genotype": genotypes.dictionary_decode().take(cell_idx),
            "type": zygosity,
            "read_depth": parse_format_field("DP"),
            "quality": parse_format_field("GQ"),
        }
    )


def _read_block_index(uri: str, file_size: int) -> list[Block] | None:
    """Read a file's block index, or return None if it is missing or its file size doesn't match."""
    try:
        with open_file(uri + INDEX_SUFFIX) as index_file:
            index = json.loads(index_file.read())
    except FileNotFoundError:
        return None
    return (
        [Block(*entry) for entry in index["blocks"]]
        if index["size"] == file_size
        else None
    )


def _read_tabix_spans(uri: str, region: Region) -> list[tabix.Span] | None:
    if region.chrom is None:
        return None
    return tabix.region_spans(uri, region.chrom, region.start, region.end)


def get_split_offsets(
    uri: str, file_size: int, region: Region, split_bytes: int
) -> Sequence[int]:
    """Return the start offsets of the splits that may contain records in the region.

    If the file fits in a single split, reading its index is deferred to the task.
    """
    if region.chrom is None or file_size <= split_bytes:
        return range(0, file_size, split_bytes)
    if (index := _read_block_index(uri, file_size)) is not None:
        offsets = (block.offset for block in index if region.overlaps(block))
    elif (spans := _read_tabix_spans(uri, region)) is not None:
        offsets = (virtual_offset >> 16 for virtual_offset, _ in spans)
    else:
        offsets = range(0, file_size, split_bytes)
    return sorted({offset - offset % split_bytes for offset in offsets})


def _read_split_chunks(
    file: pa.NativeFile, uri: str, start: int, stop: int, region: Region
) -> Iterator[bytes] | None:
    """Return a split's text chunks, or None if an index shows no overlap with the region."""
    if (index := _read_block_index(uri, file.size())) is not None:
        overlapping = [
            block
            for block in index
            if start <= block.offset < stop and region.overlaps(block)
        ]
        chunks = (
            bgzf.decompress(file.read_at(block.length, block.offset))
            for block in overlapping
        )
    elif (spans := _read_tabix_spans(uri, region)) is not None:
        overlapping = tabix.spans_in_split(spans, start, stop)
        chunks = (
            chunk
            for span in overlapping
            for chunk in bgzf.read_lines_between(file, *span, _CHUNK_BYTES)
        )
    else:
        return bgzf.read_split_lines(file, start, stop, _CHUNK_BYTES)
    return chunks if overlapping else None


def read_range(
    uri: str, start: int, stop: int, region: Region
) -> Iterator[pa.RecordBatch]:
    """Yield the region's calls from the lines or indexed blocks assigned to a byte range."""
    with open_file(uri) as file:
        if (chunks := _read_split_chunks(file, uri, start, stop, region)) is None:
            return
        try:
            samples, buffer = read_sample_names(file), bytearray()
            for chunk in chunks if samples else ():
                buffer += chunk + b"\n"
                if len(buffer) >= _CHUNK_BYTES:
                    yield parse_records(bytes(buffer), samples, region)
                    buffer.clear()
            if buffer:
                yield parse_records(bytes(buffer), samples, region)
        except ValueError as error:
            raise ValueError(f"{uri} is not valid VCF: {error}") from error


@dataclass
class _RangePartition(datasource.InputPartition):
    ranges: list[tuple[str, int, int]]


class _VcfReader(datasource.DataSourceReader):
    def __init__(self, options: dict):
        self._path = options["path"]
        self._split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self._region = Region.parse(options.get("region") or "")

    def partitions(self) -> Sequence[_RangePartition]:
        """Plan input partitions, splitting large files and packing small files together."""
        partitions, total_bytes = {}, 0
        for uri, file_size in sorted(file_sizes(self._path).items()):
            if re.search(r"/[^/._][^/]*\.vcf(\.b?gz)?$", uri):
                for start in get_split_offsets(
                    uri, file_size, self._region, self._split_bytes
                ):
                    partition = partitions.setdefault(
                        (total_bytes + start) // self._split_bytes, _RangePartition([])
                    )
                    partition.ranges.append((uri, start, start + self._split_bytes))
                total_bytes += file_size
        return list(partitions.values()) or [_RangePartition([])]

    def read(self, partition: _RangePartition) -> Iterator[pa.RecordBatch]:
        for uri, start, stop in partition.ranges:
            yield from read_range(uri, start, stop, self._region)


class VcfSource(datasource.DataSource):
    """The 'cohortscan_vcf' data source, with options ``region`` and ``split_bytes``.

    The region is passed as an option instead of through filter pushdown because Spark 4.1 reuses
    one reader per loaded Python source, so a pushed filter would also apply to all later queries.
    """

    @classmethod
    def name(cls) -> str:
        return "cohortscan_vcf"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema: object) -> _VcfReader:
        return _VcfReader(self.options)


def read_vcf(
    spark: SparkSession,
    path: str,
    region: str = "",
    id_type: str = "bigint",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a VCF file, or all VCF files under a folder recursively, as a genotype table.

    In addition to ``sample_id``, ``a_id``, ``type``, ``read_depth`` and ``quality``, the result has
    each call's locus and raw ``genotype``. ``region`` is a string such as '7' or '7:1000-2000'.
    """
    spark.dataSource.register(VcfSource)
    options = {"region": region, "split_bytes": split_bytes}
    calls = spark.read.load(
        Files(spark).address(path), VcfSource.name(), _SCHEMA, **options
    )
    return calls.selectExpr(
        f"CAST(sample_id AS {id_type}) AS sample_id",
        "concat_ws('_', chrom, bp, ref_allele, alt_allele) AS a_id",
        "* EXCEPT (sample_id)",
    )
