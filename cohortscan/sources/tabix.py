"""Locate a genomic region in a BGZF file using an externally generated tabix or CSI index.

Both formats cover a chromosome with nested bins, each one eighth the width of its parent, and list
the file spans that contain each bin's records. Spans are aligned to line boundaries and expressed
as the virtual offsets accepted by ``bgzf.read_lines_between``.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator
from contextlib import suppress

from cohortscan.sources.task_files import get_modified_time, open_file

# (min_shift, depth): log2 of the smallest bin width, and the number of levels below the root.
# These are fixed for tabix, whereas CSI stores them in its header.
_TABIX_BINNING = (14, 5)

Span = tuple[int, int]


class _IndexReader(io.BytesIO):
    """Sequential reader for the little-endian fields of an index."""

    def take(self, fmt: str) -> tuple:
        return struct.unpack(f"<{fmt}", self.read(struct.calcsize(f"<{fmt}")))

    def count(self) -> int:
        return self.take("i")[0]

    def contig_names(self) -> list[str]:
        """Read the contig names, skipping six integers that describe the indexed file's columns."""
        return self.read(self.take("7i")[-1]).decode().split("\0")[:-1]


def _bin_range(bin_id: int, min_shift: int, depth: int) -> range:
    """Return the 1-based positions a bin covers, or an empty range for the metadata pseudo-bin."""
    for level in range(depth + 1):
        if bin_id < 8**level:
            width = 8 ** (depth - level) << min_shift
            return range(1 + bin_id * width, 1 + (bin_id + 1) * width)
        bin_id -= 8**level
    return range(0)


def _overlapping_spans(
    reader: _IndexReader, chrom: str, start: int, end: int
) -> Iterator[Span]:
    """Yield the spans of bins that overlap a region, clipped to the region's offset bounds."""
    magic = reader.read(4)
    if is_tabix := magic == b"TBI\1":
        (min_shift, depth), _, contigs = (
            _TABIX_BINNING,
            reader.count(),
            reader.contig_names(),
        )
    elif magic == b"CSI\1":
        min_shift, depth, header_bytes = reader.take("3i")
        contigs, _ = (
            _IndexReader(reader.read(header_bytes)).contig_names(),
            reader.count(),
        )
    else:
        raise ValueError("it is neither tabix nor CSI")
    if chrom not in contigs:
        return
    for _ in range(contigs.index(chrom) + 1):
        bins = []
        for _ in range(reader.count()):
            bin_id, first_offset = (
                (*reader.take("I"), 0) if is_tabix else reader.take("IQ")
            )
            bins.append((bin_id, first_offset, reader.read(16 * reader.count())))
        linear_index = reader.take(f"{reader.count()}Q") if is_tabix else ()

    # The offset of the first overlapping record is stored per window in tabix, and per bin in CSI.
    min_offset, max_offset, overlapping = (
        max([0, *linear_index[: 1 + (start - 1 >> min_shift)]]),
        2**64,
        [],
    )
    for bin_id, first_offset, span_bytes in bins:
        positions, spans = _bin_range(bin_id, min_shift, depth), struct.iter_unpack(
            "<QQ", span_bytes
        )
        if positions.start > end:
            max_offset = min([max_offset, *(low for low, _ in spans)])
        elif positions and start < positions.stop:
            overlapping += spans
        if positions and positions.start <= start:
            min_offset = max(min_offset, first_offset)
    yield from (
        (max(low, min_offset), min(high, max_offset)) for low, high in overlapping
    )


def _read_index(uri: str) -> bytes | None:
    for suffix in (".csi", ".tbi"):
        with suppress(FileNotFoundError), open_file(uri + suffix) as index_file:
            if get_modified_time(uri + suffix) >= get_modified_time(uri):
                return index_file.read()
    return None


def region_spans(uri: str, chrom: str, start: int, end: int) -> list[Span] | None:
    """Return sorted, non-overlapping file spans covering every record from ``start`` to ``end``.

    Returns None if the index is missing or older than the data file.
    """
    if (index_bytes := _read_index(uri)) is None:
        return None
    try:
        candidates = sorted(
            _overlapping_spans(
                _IndexReader(gzip.decompress(index_bytes)), chrom, start, end
            )
        )
    except (ValueError, EOFError, gzip.BadGzipFile, struct.error, zlib.error) as exc:
        raise ValueError(f"the index of {uri} is damaged: {exc}") from exc
    spans, previous_end = [], 0
    for low, high in candidates:
        if high > max(low, previous_end):
            spans.append((max(low, previous_end), high))
            previous_end = high
    return spans


def spans_in_split(spans: list[Span], start: int, stop: int) -> list[Span]:
    """Filter sorted ``spans`` to those that start in a byte range, merging adjacent ones."""
    merged = []
    for low, high in spans:
        if start <= low >> 16 < stop:
            merged.append(
                (merged.pop()[0] if merged and merged[-1][1] == low else low, high)
            )
    return merged
