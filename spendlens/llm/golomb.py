"""Golomb coding of sorted whole numbers, with a power of two as divisor."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Code sorted, distinct, non-negative int64 values by their gaps.

    The first byte is the number of remainder bits.  All unary quotients come
    next, then all remainders, so both can be read back as whole arrays.
    """
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=-1) - 1
    width = max(0, int(np.log2(max(1.0, 0.69 * float(gaps.mean())))))
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.ones(int(ends[-1]), np.uint8)
    unary[ends - 1] = 0
    rests = (gaps[:, None] >> np.arange(width, dtype=np.int64)) & 1
    return bytes([width]) + np.packbits(np.concatenate([unary, rests.astype(np.uint8).ravel()])).tobytes()


def decode(code: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``encode`` was given."""
    if not count:
        return np.zeros(0, np.int64)
    width, bits = code[0], np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    ends = np.flatnonzero(bits == 0)[:count]
    rests = bits[ends[-1] + 1:ends[-1] + 1 + count * width].reshape(count, width).astype(np.int64)
    gaps = (np.diff(ends, prepend=-1) - 1 << width) + (rests << np.arange(width, dtype=np.int64)).sum(axis=1)
    return np.cumsum(gaps + 1) - 1
