"""Name the parts of word sequences so that equal parts get equal names.

Recompression replaces runs of one symbol, then in rounds pairs of neighbours,
by new symbols.  Which neighbours pair up depends only on the two symbols, and
a symbol's name is a hash of what it replaces.  So every partition gives the
same name to the same words without asking the others, and a passage that
occurs in two texts has the same symbols in both, except near its ends.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spendlens.llm.words import mix

_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
#: Stands for the unknown words beyond the end of a text.
BEYOND = 1 << 40


class Symbols(NamedTuple):
    """Symbols in text order.

    A symbol stands for the words ``start`` to ``end``; it forms in the same
    way wherever the words ``low`` to ``high`` around it are the same.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _context(s: Symbols, opens: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``low`` of the symbol before and ``high`` of the one after, within a text."""
    low, high = np.roll(s.low, 1), np.roll(s.high, -1)
    low[opens], high[closes] = -BEYOND, BEYOND
    return np.minimum(low, s.low), np.maximum(high, s.high)


def recompress(words: np.ndarray, first: np.ndarray, rounds: int) -> Symbols:
    """The symbols of texts whose words lie end to end; text i has words first[i]:first[i + 1]."""
    at = np.arange(len(words))
    s = Symbols(words, at, at + 1, at, at + 1)
    if not len(words):
        return s
    edge = np.zeros(len(words) + 1, bool)
    edge[first] = True
    low, high = _context(s, edge[s.start], edge[s.end])
    begins = edge[s.start] | (words != np.roll(words, 1))
    head = np.flatnonzero(begins)
    tail = np.append(head[1:], len(words)) - 1
    length = (tail - head + 1).astype(np.uint64)
    name = np.where(length > 1, mix(words[head] * _LEFT + length), words[head])
    s = Symbols(name, s.start[head], s.end[tail], low[head], high[tail])
    for turn in np.arange(1, rounds + 1, dtype=np.uint64):
        opens, closes = edge[s.start], edge[s.end]
        left = (mix(s.name ^ (turn << np.uint64(32))) & np.uint64(1)).astype(bool)
        joins = left & ~np.roll(left, -1) & ~closes
        joined = np.roll(joins, 1)
        before, after = _context(s, opens, closes)
        low, high = np.where(left, s.low, before), np.where(left, after, s.high)
        second = np.flatnonzero(joins) + 1
        name, end = s.name.copy(), s.end.copy()
        name[joins] = mix(s.name[joins] * _LEFT + s.name[second] * _RIGHT)
        end[joins] = s.end[second]
        low[joins] = np.minimum(s.low[joins], s.low[second])
        high[joins] = np.maximum(s.high[joins], s.high[second])
        s = Symbols(*(x[~joined] for x in (name, s.start, end, low, high)))
    return s
