"""Line-aligned reads of byte ranges in plain or compressed text files.

BGZF, the standard compression format in genomics, is a series of small gzip members (blocks) that
each store their length. A reader can start at any block, so the file is splittable like plain text.
Ordinary gzip is not splittable: the first split yields the entire file.
"""

import gzip
import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa

# BGZF block header from the SAM specification. It is followed by the block size minus one.
_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0"
_HEADER_PATTERN = re.compile(b"\x1f\x8b\x08\x04.{6}\x06\0BC\x02\0", re.DOTALL)
_BLOCK_TEXT_BYTES = 0xFF00
_CHUNK_BYTES = 1 << 16
# zlib's highest greedy level. Higher levels take three times as long on long runs of '0/0'.
_COMPRESSION_LEVEL = 3

# Pairs of (text chunk, whether the chunk starts within the byte range).
Chunks = Iterator[tuple[bytes, bool]]


def _compress_block(text: bytes) -> bytes:
    body = zlib.compress(text, _COMPRESSION_LEVEL, wbits=-15) + struct.pack(
        "<II", zlib.crc32(text), len(text)
    )
    return _HEADER + struct.pack("<H", len(_HEADER) + len(body) + 1) + body


END_OF_FILE = _compress_block(b"")


def compress(text: bytes) -> bytes:
    """Compress text into complete BGZF blocks."""
    starts = range(0, len(text), _BLOCK_TEXT_BYTES)
    return b"".join(
        _compress_block(text[start : start + _BLOCK_TEXT_BYTES]) for start in starts
    )


def decompress(data: bytes) -> bytes:
    """Decompress complete gzip members. Plain text is returned unchanged."""
    return gzip.decompress(data) if data.startswith(_HEADER[:2]) else data


def _read_plain_chunks(file: pa.NativeFile, offset: int, stop: int) -> Chunks:
    while offset < file.size():
        length = min(_CHUNK_BYTES, stop - offset) if offset < stop else _CHUNK_BYTES
        yield file.read_at(length, offset), offset < stop
        offset += length


def _read_blocks(
    file: pa.NativeFile, offset: int, stop: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed text of each block that starts in ``[offset, stop)``."""
    while offset < stop:
        length = 1 + struct.unpack("<H", file.read_at(2, offset + len(_HEADER)))[0]
        yield offset, gzip.decompress(file.read_at(length, offset))
        offset += length


def _read_bgzf_chunks(file: pa.NativeFile, start: int, stop: int) -> Chunks:
    match = _HEADER_PATTERN.search(file.read_at(_CHUNK_BYTES + len(_HEADER), start))
    for offset, text in (
        _read_blocks(file, start + match.start(), file.size()) if match else ()
    ):
        yield text, offset < stop


def _read_chunks(file: pa.NativeFile, start: int, stop: int) -> Chunks:
    header = file.read_at(len(_HEADER), 0)
    if _HEADER_PATTERN.match(header):
        yield from _read_bgzf_chunks(file, start, stop)
    elif not header.startswith(_HEADER[:2]):
        yield from _read_plain_chunks(file, start, stop)
    elif start == 0:
        file.seek(0)
        stream = gzip.GzipFile(fileobj=file)
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk, True


def read_split_lines(
    file: pa.NativeFile, start: int, stop: int, batch_bytes: int
) -> Iterator[bytes]:
    """Yield the lines that belong to a byte range, in batches of about ``batch_bytes``.

    A line belongs to the range that contains the preceding newline, so ranges that partition a
    file yield each line exactly once.
    """
    buffer, skip_first_line = bytearray(), start > 0
    for chunk, in_range in _read_chunks(file, start, stop):
        if not in_range:
            line_tail, newline, _ = chunk.partition(b"\n")
            buffer += b"" if skip_first_line else line_tail
            if newline or skip_first_line:
                break
            continue
        if skip_first_line:
            _, newline, chunk = chunk.partition(b"\n")
            skip_first_line = not newline
        buffer += chunk
        if len(buffer) >= batch_bytes and b"\n" in chunk:
            batch, _, buffer = buffer.rpartition(b"\n")
            yield bytes(batch)
    yield bytes(buffer)


def read_lines_between(
    file: pa.NativeFile, start: int, stop: int, batch_bytes: int
) -> Iterator[bytes]:
    """Yield the complete lines between two virtual offsets, in batches of about ``batch_bytes``.

    A virtual offset is a block's file offset followed by a 16-bit offset into its uncompressed text.
    """
    buffer = bytearray()
    for offset, text in _read_blocks(file, start >> 16, 1 + (stop - 1 >> 16)):
        buffer += (
            chunk := text[max(start - (offset << 16), 0) : stop - (offset << 16)]
        )
        if len(buffer) >= batch_bytes and b"\n" in chunk:
            batch, _, buffer = buffer.rpartition(b"\n")
            yield bytes(batch)
    yield bytes(buffer)
