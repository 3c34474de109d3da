"""Judge documents by boosted trees over text statistics.

Every whole text is measured once.  A sample of labelled documents, bounded by
``SAMPLE``, trains the trees; the model then scores all documents where they
are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import boosting
from spendlens.llm.words import pieces, split_words, utf8, windows

SAMPLE = 20_000
KEEP_FROM = 0.5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Further counts that only the trees read.
DETAILS = ["n_lines", "n_upper", "n_digits", "n_punctuation", "n_distinct_words", "n_twins"]
#: The trees' features and how the score may move as each grows.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "upper": -1, "digits": 0,
            "punctuation": 0, "distinct": 1, "twins": -1, "line_words": 0}


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks lie between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def measure(text: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` and ``DETAILS`` of each text; null counts as empty."""
    data, offsets = utf8(text)
    words = split_words(data, offsets)
    starts = (data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(starts)])
    word_chars = np.concatenate([[0], np.cumsum(chars[words.end] - chars[words.start])])
    out = {
        "n_words": np.diff(words.first), "word_chars": np.diff(word_chars[words.first]),
        "n_symbols": _per_text(_IS_SYMBOL[data], offsets), "n_upper": _per_text((data >= 65) & (data <= 90), offsets),
        "n_digits": _per_text((data >= 48) & (data <= 57), offsets),
        "n_punctuation": _per_text((data == 46) | (data == 44) | (data == 33) | (data == 63), offsets),
    }
    for name in ("n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_twins"):
        out[name] = np.zeros(len(offsets) - 1, np.int64)
    body = memoryview(data)
    for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
        if a == b:
            continue
        own = words.hashes[a:b]
        lines = [x for x in bytes(body[offsets[i]:offsets[i + 1]]).split(b"\n") if x.strip()]
        out["n_lines"][i] = len(lines)
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
        out["n_distinct_words"][i] = len(np.unique(own))
        out["n_twins"][i] = np.count_nonzero(own[1:] == own[:-1])
        runs = windows(own, REPEAT_WORDS)
        _, where, counts = np.unique(runs, return_inverse=True, return_counts=True)
        again = np.flatnonzero(counts[where] > 1)
        edges = np.zeros(len(own) + 1, np.int64)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + REPEAT_WORDS, -1)
        out["n_repeat_words"][i] = np.count_nonzero(np.cumsum(edges))
    return out


def _features(m: dict[str, np.ndarray]) -> np.ndarray:
    words, chars = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1)
    lines = np.maximum(m["n_lines"], 1)
    return np.stack([
        np.log1p(m["n_words"]), m["word_chars"] / words, m["n_symbols"] / chars, m["n_dup_lines"] / lines,
        m["n_repeat_words"] / words, m["n_upper"] / chars, m["n_digits"] / chars, m["n_punctuation"] / words,
        m["n_distinct_words"] / words, m["n_twins"] / words, np.minimum(words / lines, 200)], axis=1)


def _fails(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> boosting.Trees:
    """Fit the trees to at most ``sample`` labelled documents, chosen by a hash of their key.

    Null labels are left out.  Without labelled documents every text scores as good.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(sample))
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "_label")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                x = _features(measure(piece.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(x), pa.list_(pa.float64())), piece.column("_label")], ["x", "y"])

    # sorted, so that the fitted trees do not depend on the order in which rows arrive
    got = sorted(rows.mapInArrow(counts, "x array<double>, y int").collect())
    if not got:
        none = np.zeros((1, 1))
        return boosting.Trees(none.astype(int) - 1, none, none, 10.0)
    return boosting.fit(np.array([r["x"] for r in got]), np.array([r["y"] for r in got], float),
                        np.array(list(FEATURES.values())))


def judge(docs: DataFrame, model: boosting.Trees, text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``COUNTS``, ``base_failed``, ``quality_score`` and ``kept`` to each row, and drop the text.

    A document fails outright with fewer than ``LEAST_WORDS`` words or with
    more than a fifth of its words in repeated five-word windows; otherwise it
    stays if it scores at least ``keep_from``.  Columns of the same names give way.  Null and empty texts fail.
    """
    added = [*COUNTS, "base_failed", "quality_score", "kept"]
    others = [c for c in docs.columns if c not in (text, *added)]
    out = docs.select(*others).schema
    fields = [*[f"`{f.name}` {f.dataType.simpleString()}" for f in out], *[f"{c} long" for c in COUNTS],
              "base_failed boolean", "quality_score double", "kept boolean"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                m = measure(piece.column(text))
                failed, good = _fails(m), boosting.score(model, _features(m))
                yield pa.RecordBatch.from_arrays(
                    [*[piece.column(c) for c in others], *[pa.array(m[c]) for c in COUNTS], pa.array(failed),
                     pa.array(good), pa.array(~failed & (good >= keep_from))],
                    [*others, *added])

    return docs.mapInArrow(run, ", ".join(fields))


def keep_good(docs: DataFrame, model: boosting.Trees, text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns; texts are read once and not shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                m = measure(piece.column(text))
                yield piece.filter(pa.array(~_fails(m) & (boosting.score(model, _features(m)) >= keep_from)))

    return docs.mapInArrow(run, docs.schema)
