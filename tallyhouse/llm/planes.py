"""Byte-plane and bit-plane compression for unsigned 32-bit integers.

A *plane* holds the same byte or bit position of every value. The high-order planes of token IDs
barely vary, so separate planes compress better than the interleaved bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

BIT, BYTE = 1, 8


def compress(values: np.ndarray, plane_bits: int = BYTE, level: int = 3) -> list[bytes]:
    """Return one Zstandard frame per plane, lowest first, omitting those above the top set bit."""
    if plane_bits not in (BIT, BYTE):
        raise ValueError("a plane has 1 or 8 bits")
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    frames = []
    for shift in range(0, int(values.max(initial=0)).bit_length(), plane_bits):
        plane = (values >> shift).astype(np.uint8)
        frames.append(
            compressor.compress(np.packbits(plane & 1) if plane_bits == BIT else plane)
        )
    return frames


def decompress(
    frames: Sequence[bytes], count: int, plane_bits: int = BYTE
) -> np.ndarray:
    """Restore the ``count`` values passed to :func:`compress`. A corrupt frame raises an error."""
    decompressor = zstandard.ZstdDecompressor()
    values = np.zeros(count, "<u4")
    for index, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if plane_bits == BIT:
            plane = np.unpackbits(plane, count=count)
        values |= plane.astype(np.uint32) << (index * plane_bits)
    return values
