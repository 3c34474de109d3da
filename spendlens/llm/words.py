"""Words of whole texts as flat numpy arrays.

A word is a longest run of bytes other than the six ASCII white-space
characters.  Texts arrive as Arrow columns and are handled a few megabytes at a
time, so memory stays bounded whatever the batch holds; one very long text
forms a piece of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
WHITE = b"\t\n\x0b\x0c\r "
_IS_WHITE = np.isin(np.arange(256), list(WHITE))
_KEEP = (np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)) - np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word hashes with their byte ranges; ``first[i]:first[i + 1]`` are text i's words."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``limit`` bytes of ``column``."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = end - start
    h = mix(left.astype(np.uint64) + _STEP)
    live, at = np.flatnonzero(left > 0), start.copy()
    while len(live):
        n = left[live]
        lane = lanes[at[live]]
        short = n < 8
        lane[short] &= _KEEP[n[short]]
        h[live] = mix(h[live] * _STEP ^ lane)
        live = live[n > 8]
        left[live] -= 8
        at[live] += 8
    return h


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Every word of every text."""
    white = _IS_WHITE[data]
    starts = ~white
    starts[1:] &= white[:-1]
    ends = ~white
    ends[:-1] &= white[1:]
    # a text that starts or ends inside a run of word bytes cuts the run
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts[inner] = ~white[inner]
    ends[inner - 1] = ~white[inner - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(hash_ranges(data, start, end), start, end, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbouring words, in order."""
    n = max(0, len(hashes) - width + 1)
    h = np.zeros(n, np.uint64)
    for i in range(width):
        h = h * _STEP + hashes[i:i + n]
    return mix(h)
