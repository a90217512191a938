"""Compare region queries using tabix and CSI indexes against a full scan and filter.

The records are synthetic, and the indexes are built here according to the format specifications.
"""

import os
import random
import struct
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pytest

from cohortscan.sources import bgzf
from cohortscan.sources.vcf_reader import (
    Region,
    get_split_offsets,
    read_range,
    read_vcf,
)
from tests.support import rows_of

HEADER = "##fileformat=VCFv4.2\n#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT 7\n"
CONTIGS = ["chr1", "chr2", "chrX"]
BGZF_BLOCK_SIZE = 150
# Index suffix -> (min_shift, depth), where min_shift is log2 of the smallest bin width.
BINNING_SCHEMES = {".tbi": (14, 5), ".csi": (12, 6)}


def generate_records() -> list[tuple[str, int, int]]:
    """Return sorted (contig, start, end) records. Long deletions exercise the wider bins."""
    rng = random.Random(0)
    positions = sorted([1, 16_384, 16_385, 16_385, *rng.sample(range(1, 900_000), 150)])
    lengths = [0] * 12 + [5_000, 40_000]
    return [
        (contig, bp, bp + rng.choice(lengths)) for contig in CONTIGS for bp in positions
    ]


RECORDS = generate_records()


def build_contig_index(entries: list[tuple], suffix: str) -> bytes:
    (min_shift, depth), bins, windows = BINNING_SCHEMES[suffix], defaultdict(list), {}
    for start_bp, end_bp, start_offset, end_offset in entries:
        first_window, last_window = start_bp - 1 >> min_shift, end_bp - 1 >> min_shift
        for window in range(first_window, last_window + 1):
            windows.setdefault(window, start_offset)
        height = next(
            n for n in range(depth + 1) if first_window // 8**n == last_window // 8**n
        )
        chunks = bins[
            (8 ** (depth - height) - 1) // 7 + first_window // 8**height,
            first_window - first_window % 8**height,
        ]
        # Indexers merge a bin's chunks that share a BGZF block, so chunks of two bins can overlap.
        chunks.append(
            (
                (
                    chunks.pop()[0]
                    if chunks and chunks[-1][1] >> 16 == start_offset >> 16
                    else start_offset
                ),
                end_offset,
            )
        )
    pseudo_bin = (8 ** (depth + 1) - 1) // 7 + 1
    bins[pseudo_bin, None] = [(entries[0][2], entries[-1][3]), (len(entries), 0)]
    index = struct.pack("<i", len(bins))
    for (bin_id, window), chunks in bins.items():
        index += struct.pack("<I", bin_id)
        index += struct.pack("<Q", windows.get(window, 0)) * (suffix == ".csi")
        index += struct.pack(f"<i{2 * len(chunks)}Q", len(chunks), *sum(chunks, ()))
    linear_index = list(
        accumulate((windows.get(n, 0) for n in range(max(windows) + 1)), max)
    )
    return index + struct.pack(
        f"<i{len(linear_index)}Q", len(linear_index), *linear_index
    ) * (suffix == ".tbi")


def write_indexed_vcf(folder: Path, suffix: str) -> Path:
    lines = [
        HEADER,
        *(f"{contig} {bp} . A G . . END={end} GT 0/1\n" for contig, bp, end in RECORDS),
    ]
    text = "".join(lines).replace(" ", "\t").encode()
    blocks = [
        bgzf.compress(text[n : n + BGZF_BLOCK_SIZE])
        for n in range(0, len(text), BGZF_BLOCK_SIZE)
    ]
    (path := folder / "calls.vcf.gz").write_bytes(b"".join(blocks) + bgzf.END_OF_FILE)
    block_offsets = [0, *accumulate(map(len, blocks))]
    virtual_offsets = [
        block_offsets[n // BGZF_BLOCK_SIZE] << 16 | n % BGZF_BLOCK_SIZE
        for n in accumulate(map(len, lines))
    ]
    entries = [
        (*record, start, end)
        for record, start, end in zip(RECORDS, virtual_offsets, virtual_offsets[1:])
    ]

    contig_names = "\0".join([*CONTIGS, ""]).encode()
    contig_count = struct.pack("<i", len(CONTIGS))
    tabix_header = (
        struct.pack("<7i", 2, 1, 2, 0, ord("#"), 0, len(contig_names)) + contig_names
    )
    index = {
        ".tbi": b"TBI\1" + contig_count + tabix_header,
        ".csi": b"CSI\1"
        + struct.pack("<3i", *BINNING_SCHEMES[suffix], len(tabix_header))
        + tabix_header
        + contig_count,
    }[suffix]
    for contig in CONTIGS:
        index += build_contig_index(
            [entry[1:] for entry in entries if entry[0] == contig], suffix
        )
    Path(f"{path}{suffix}").write_bytes(bgzf.compress(index) + bgzf.END_OF_FILE)
    return path


def read_loci(path: Path, region: Region, split_bytes: int = 10**6) -> list[tuple]:
    offsets = get_split_offsets(str(path), path.stat().st_size, region, split_bytes)
    batches = (
        batch
        for n in offsets
        for batch in read_range(str(path), n, n + split_bytes, region)
    )
    return [(row["chrom"], row["bp"]) for batch in batches for row in batch.to_pylist()]


def get_expected_loci(region: Region) -> list[tuple]:
    bp_range = range(region.start, region.end + 1)
    return [
        (contig, bp)
        for contig, bp, _ in RECORDS
        if contig == region.chrom and bp in bp_range
    ]


@pytest.mark.parametrize("suffix", BINNING_SCHEMES)
def test_reads_each_record_once_for_any_region_and_split_size(tmp_path, suffix):
    path = write_indexed_vcf(tmp_path, suffix)
    rng = random.Random(1)
    regions = [Region(contig) for contig in (*CONTIGS, "chr9")] + [
        Region("chr2", 10**7)
    ]
    regions += [Region("chr2", bp, bp) for bp in (1, 16_384, 16_385)]
    for _ in range(40):
        bounds = sorted(rng.choice(RECORDS)[1] + rng.randint(-1, 1) for _ in range(2))
        regions.append(Region(rng.choice(CONTIGS), *bounds))
    for region in regions:
        for split_bytes in (333, 10**6):
            assert read_loci(path, region, split_bytes) == get_expected_loci(region)


@pytest.mark.parametrize("suffix", BINNING_SCHEMES)
def test_region_query_prunes_unrelated_blocks_and_splits(spark, tmp_path, suffix):
    path = write_indexed_vcf(tmp_path, suffix)
    region = Region("chr2", 400_000, 500_000)
    content = bytearray(path.read_bytes())
    split_bytes = len(content) // 10
    # Corrupt large ranges on either side of the queried region, leaving the header intact.
    for offset in (split_bytes, 6 * split_bytes):
        content[offset : offset + 3 * split_bytes] = b"x" * 3 * split_bytes
    path.write_bytes(content)
    Path(f"{path}{suffix}").touch()
    actual = read_vcf(
        spark, str(tmp_path), "chr2:400000-500000", split_bytes=split_bytes
    )
    assert rows_of(actual.select("chrom", "bp")) == get_expected_loci(region) != []
    assert set(get_split_offsets(str(path), len(content), region, split_bytes)) <= {
        4 * split_bytes,
        5 * split_bytes,
    }


def test_corrupt_index_is_reported_and_stale_index_is_ignored(tmp_path):
    path = write_indexed_vcf(tmp_path, ".tbi")
    (index_path := Path(f"{path}.tbi")).write_bytes(bgzf.compress(b"TBI\1cut"))
    with pytest.raises(ValueError, match="index of .*calls.vcf.gz is damaged"):
        read_loci(path, Region("chr2"))
    os.utime(index_path, (0, 0))
    assert read_loci(path, Region("chr2")) == get_expected_loci(Region("chr2"))
