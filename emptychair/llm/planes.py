"""Bit-plane and byte-plane compression for blocks of ids.

The high bits of ids vary much less than the low bits. Transposing ids into planes lets each plane be compressed
according to its own distribution, and all-zero high planes are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8


def compress_planes(
    ids: np.ndarray, plane_bits: int = BYTE_PLANES, level: int = 1
) -> list[bytes]:
    """Compress unsigned 32-bit ``ids`` into one Zstandard frame per plane, least significant plane first."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    frames = []
    for shift in range(0, int(ids.max(initial=0)).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        frames.append(
            compressor.compress(
                np.packbits(plane & 1) if plane_bits == BIT_PLANES else plane
            )
        )
    return frames


def decompress_planes(
    frames: Sequence[bytes], count: int, plane_bits: int = BYTE_PLANES
) -> np.ndarray:
    """Decode ``count`` ids from ``frames`` produced by :func:`compress_planes`. A corrupt frame raises an error."""
    ids = np.zeros(count, "<u4")
    decompressor = zstandard.ZstdDecompressor()
    for plane_idx, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        values = (
            np.unpackbits(plane, count=count) if plane_bits == BIT_PLANES else plane
        )
        ids |= values.astype("<u4") << plane_idx * plane_bits
    return ids
