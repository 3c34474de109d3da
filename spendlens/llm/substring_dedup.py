"""Remove passages that an earlier document already has.

A passage counts from ``WINDOW`` words.  Texts are stored once in compressed
packs of many documents.  A pack settles repeats among its own documents; only
what other packs may hold travels, once per pack, so a passage that every
document has costs a few bytes per pack.

Comparing every window of the collection would still move several times its
size, so recompressed symbols go first: a window can only occur in another pack
if every symbol that it alone determines does.  That leaves few windows of
fresh text.  The rest are compared by 96-bit fingerprints of their words.

Symbols and windows travel as lists, cut by the key range of the group that
compares them, and answers return to the packs.  The number of ranges follows
the number of packs, so a group stays within memory whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.recompression import recompress
from spendlens.llm.words import PIECE_BYTES, mix, pieces, split_words, utf8, windows
from spendlens.session import cut_lineage

WINDOW = 13
ROUNDS = 3

#: Packs whose keys one group of the comparison holds on average, at most.
PACKS_PER_OWNER = 8

_SYMBOLS = "pack long, owner int, keys array<long>"
_WINDOWS = "pack long, owner int, keys array<long>, checks array<int>, docs array<long>"
_ANSWER = "pack long, keys array<long>"


def _pack(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """A row per few megabytes of documents."""
    name = TaskContext.get().partitionId() << 32
    for batch in batches:
        for piece in pieces(batch, limit=limit):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(piece)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([sink.getvalue().to_pybytes()])], ["pack", "texts"])
            name += 1


def _unpack(packs: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, pa.RecordBatch]]:
    for name, texts in zip(packs["pack"], packs["texts"]):
        with pa.ipc.open_stream(texts.as_buffer()) as stream:
            yield name.as_py(), stream.read_next_batch()


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _parcels(pack: int, owners: int, keys: np.ndarray, **more: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distinct sorted keys with what belongs to them, a row per owner."""
    owner = ((keys >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int32)
    names, starts = np.unique(owner, return_index=True)
    if len(names):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(names), pack)), pa.array(names), *[_lists(v, starts) for v in (keys, *more.values())]],
            ["pack", "owner", "keys", *more])


def _symbols(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, piece in _unpack(batch):
                symbols, useful = _within_window(split_words(*utf8(piece.column("text"))))
                yield from _parcels(pack, owners, np.unique(symbols.name[useful]))

    return run


def _within_window(words):
    """The texts' symbols, and which of them join words and can be determined by one window."""
    symbols = recompress(words.hashes, words.first, ROUNDS)
    return symbols, (symbols.high - symbols.low <= WINDOW) & (symbols.end - symbols.start > 1)


def _answer(packs: np.ndarray, keys: np.ndarray) -> pa.Table:
    """The keys for each pack, a row per pack."""
    order = np.argsort(packs, kind="stable")
    names, starts = np.unique(packs[order], return_index=True)
    return pa.table({"pack": pa.array(names, pa.int64()), "keys": _lists(keys[order], starts)})


def _in_other_packs(sent: pa.Table) -> pa.Table:
    """Tell each pack which of its keys another pack has too."""
    keys = _flat(sent["keys"])
    packs = np.repeat(sent["pack"].to_numpy(), pc.list_value_length(sent["keys"]).to_numpy())
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    found = order[np.append(same, False) | np.append(False, same)]
    return _answer(packs[found], keys[found])


def _in_earlier_documents(sent: pa.Table) -> pa.Table:
    """Tell each pack which of its windows a document before all of its own has."""
    keys, checks, docs = (_flat(sent[name]) for name in ("keys", "checks", "docs"))
    packs = np.repeat(sent["pack"].to_numpy(), pc.list_value_length(sent["keys"]).to_numpy())
    order = np.lexsort((docs, checks, keys))
    new = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0))
    first = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    found = order[docs[order] > first]
    return _answer(packs[found], keys[found])


def _windows(piece: pa.RecordBatch):
    """The words of each text, all windows' hashes, first words and documents."""
    words = split_words(*utf8(piece.column("text")))
    last = np.repeat(words.first[1:], np.diff(words.first)) - WINDOW
    at = np.flatnonzero(np.arange(len(words.hashes)) <= last)
    doc = piece.column("doc").to_numpy()[np.searchsorted(words.first, at, "right") - 1]
    return words, windows(words.hashes, WINDOW)[at], at, doc


def _first_documents(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each stands first, its smallest document, and each entry's place among them."""
    names, index, place = np.unique(keys, return_index=True, return_inverse=True)
    first = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(first, place, docs)
    return names, index, first, place


def _covered(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any range from low to high, end exclusive."""
    edges = np.bincount(low, minlength=size + 1) - np.bincount(high, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def _answers(answers: pa.Table) -> np.ndarray:
    return _flat(answers["keys"]).view(np.uint64) if len(answers) else np.zeros(0, np.uint64)


def _candidates(owners: int):
    def run(packs: pa.Table, answers: pa.Table) -> pa.Table:
        elsewhere, out = _answers(answers), []
        for pack, piece in _unpack(packs):
            words, keys, at, doc = _windows(piece)
            symbols, useful = _within_window(words)
            own = np.flatnonzero(useful)[~np.isin(symbols.name[useful], elsewhere)]
            spoiled = _covered(np.maximum(0, symbols.high[own] - WINDOW), symbols.low[own] + 1, len(words.hashes))[at]
            names, index, first, _ = _first_documents(keys[~spoiled], doc[~spoiled])
            checks = windows(mix(words.hashes), WINDOW)[at[~spoiled][index]].astype(np.uint32).view(np.int32)
            out += _parcels(pack, owners, names, checks=checks, docs=first)
        schema = pa.schema([("pack", pa.int64()), ("owner", pa.int32()), ("keys", pa.list_(pa.int64())),
                            ("checks", pa.list_(pa.int32())), ("docs", pa.list_(pa.int64()))])
        return pa.Table.from_batches([b.cast(schema) for b in out], schema)

    return run


def _cut(packs: pa.Table, answers: pa.Table) -> pa.Table:
    repeated, docs, counts, removed, kept = _answers(answers), [], [], [], []
    for _, piece in _unpack(packs):
        words, keys, at, doc = _windows(piece)
        names, _, first, place = _first_documents(keys, doc)
        again = at[np.isin(names, repeated)[place] | (doc > first[place])]
        gone = _covered(again, again + WINDOW, len(words.hashes))
        docs += piece.column("doc").to_pylist()
        for text, a, b in zip(piece.column("text").to_pylist(), words.first, words.first[1:]):
            counts.append(b - a)
            removed.append(np.count_nonzero(gone[a:b]))
            kept.append(b" ".join(compress((text or "").encode().split(), ~gone[a:b])).decode())
    return pa.table({"doc": pa.array(docs, pa.int64()), "n_words": pa.array(counts, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_words``, ``n_removed`` and the ``text`` that stays.

    A word goes if it lies in a window of ``WINDOW`` words that also starts in
    a document with a smaller key.  Windows are judged on the texts as given.
    The words that stay are joined by single spaces.  Null, empty and shorter
    texts lose nothing.  Keys are whole numbers; rows that repeat a key count
    as one document, so they do not remove each other's words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    packs = cut_lineage(rows.mapInArrow(partial(_pack, limit=PIECE_BYTES), "pack long, texts binary"), "packs")
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), packs.count() // PACKS_PER_OWNER)
    shared = packs.mapInArrow(_symbols(owners), _SYMBOLS).groupBy("owner").applyInArrow(_in_other_packs, _ANSWER)
    suspects = packs.groupBy("pack").cogroup(shared.groupBy("pack")).applyInArrow(_candidates(owners), _WINDOWS)
    repeated = cut_lineage(suspects.groupBy("owner").applyInArrow(_in_earlier_documents, _ANSWER), "repeats")
    return (packs.groupBy("pack").cogroup(repeated.groupBy("pack"))
            .applyInArrow(_cut, "doc long, n_words long, n_removed long, text string").withColumnRenamed("doc", key))
