"""Bit- and byte-shuffle compression: group the same bit or byte of every value into one plane.

The high-order planes of small integers are nearly constant, so they compress very well.
"""

from collections.abc import Sequence

import numpy as np
import zstandard


def compress_planes(
    values: np.ndarray, plane_bits: int = 8, level: int = 3
) -> list[bytes]:
    """Return one zstandard frame per 1-bit or 8-bit plane of little-endian ints, lowest first."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    if plane_bits == 1:
        planes = [
            np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)
        ]
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(plane) for plane in planes]


def decompress_planes(
    frames: Sequence[bytes], count: int, plane_bits: int = 8
) -> np.ndarray:
    """Decode ``count`` unsigned integers from the ``frames`` produced by ``compress_planes``."""
    decompressor = zstandard.ZstdDecompressor()
    byte_width = len(frames) * plane_bits // 8
    byte_matrix = np.zeros((count, byte_width), np.uint8)
    for plane_idx, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if plane_bits == 1:
            byte_matrix[:, plane_idx // 8] |= np.unpackbits(plane, count=count) << (
                plane_idx % 8
            )
        else:
            byte_matrix[:, plane_idx] = plane
    return byte_matrix.view(f"<u{byte_width}").ravel()
