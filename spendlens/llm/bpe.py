"""Byte-level BPE with a segment tree.

A text is split by a pattern and every distinct part is encoded once per task.
The leaves of a part's tree hold the rank of the pair that starts at each byte,
so its root is the leftmost pair of lowest rank.  Merging it changes three
leaves, and updates climb from there.  Parts of similar length are merged
together, one numpy step for all of them.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from spendlens.llm.words import pieces

#: The split pattern that the byte-level vocabularies were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PARTS = 200_000
_NONE = np.iinfo(np.int64).max
_PLACE = 32


class Codec:
    """Encodes and decodes by a list of byte strings in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = np.empty(max(ranks.values()) + 1, object)
        self.tokens[list(ranks.values())] = list(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {(ranks[t[:i]] << 32 | ranks[t[i:]]): r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        self._pairs = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)
        self._known: dict[str, tuple[int, ...]] = {}
        self._split = regex.compile(PATTERN)

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The tree's value for pairs of tokens: rank and then place, or ``_NONE``."""
        pair = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pair) & (left >= 0) & (right >= 0), self._merged[at] << _PLACE | place, _NONE)

    def merge(self, parts: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Encode parts of at most ``width`` bytes, a power of two."""
        n, row = len(parts), np.arange(len(parts))
        # a column on either side stands for the ends of the part
        token = np.full((n, width + 2), -1, np.int64)
        size = np.array([len(p) for p in parts])
        inside = np.arange(width) < size[:, None]
        token[:, 1:-1][inside] = self.bytes[np.frombuffer(b"".join(parts), np.uint8)]
        after, before = np.tile(np.arange(width + 2) + 1, (n, 1)), np.tile(np.arange(width + 2) - 1, (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)
        place = np.arange(width)
        tree[:, width:] = self._leaf(token[:, 1:-1], token[:, 2:], place)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        while len(row := row[tree[row, 1] < _NONE]):
            best = tree[row, 1]
            a = (best & ((1 << _PLACE) - 1)) + 1
            b = after[row, a]
            c, z = after[row, b], before[row, a]
            token[row, a], token[row, b] = best >> _PLACE, -1
            after[row, a], before[row, np.minimum(c, width + 1)] = c, a
            leaf = np.stack([a, b, np.maximum(z, 1)], axis=1) - 1
            tree[row, width + leaf[:, 1]] = _NONE
            tree[row, width + leaf[:, 0]] = self._leaf(token[row, a], token[row, np.minimum(c, width + 1)], a - 1)
            has = z > 0
            tree[row[has], width + z[has] - 1] = self._leaf(token[row[has], z[has]], token[row[has], a[has]], z[has] - 1)
            node, up = (width + leaf) >> 1, row[:, None]
            while node[0, 0]:
                tree[up, node] = np.minimum(tree[up, 2 * node], tree[up, 2 * node + 1])
                node >>= 1
        return [tuple(t[t >= 0].tolist()) for t in token]

    def _learn(self, parts: set[str]) -> None:
        """Encode new parts, grouped by length so that a group's trees stay within a few megabytes."""
        by_width: dict[int, list[str]] = {}
        for part in parts:
            whole = self.ranks.get(raw := part.encode())
            if whole is not None:
                self._known[part] = (whole,)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append(part)
        for width, group in by_width.items():
            step = max(1, (1 << 18) // width)
            for i in range(0, len(group), step):
                some = group[i:i + step]
                self._known.update(zip(some, self.merge([p.encode() for p in some], width)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of each text."""
        parts = [self._split.findall(t) for t in texts]
        if len(self._known) > KNOWN_PARTS:
            self._known.clear()
        self._learn(set(chain.from_iterable(parts)).difference(self._known))
        return [list(chain.from_iterable(map(self._known.__getitem__, p))) for p in parts]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self.tokens[ids])


@functools.lru_cache(maxsize=2)
def load_codec(lines: bytes) -> Codec:
    """A codec from the lines of a rank file: a base64 token and its rank."""
    return Codec({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines.splitlines())})


def encode(docs: DataFrame, lines: bytes, text: str = "text") -> DataFrame:
    """Replace the text by ``ids``, its token ids.  Null and empty texts have none.

    An ``ids`` column that is there already gives way.

    ``lines`` is the content of a rank file, a few hundred kilobytes, which
    goes to the executors with the task.
    """
    others = [c for c in docs.columns if c not in (text, "ids")]
    shared = docs.sparkSession.sparkContext.broadcast(lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(shared.value)
        for batch in batches:
            for piece in pieces(batch, text, 1 << 20):
                ids = codec.encode([t or "" for t in piece.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*[piece.column(c) for c in others], pa.array(ids, pa.list_(pa.int32()))], [*others, "ids"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.mapInArrow(run, ", ".join([*fields, "ids array<int>"]))


def decode(encoded: DataFrame, lines: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(shared.value)
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            out = [codec.decode(flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(run, ", ".join([*fields, "decoded binary"]))
