"""Score documents by a bigram model with deleted interpolation.

The probability of a word mixes its share after the word before, its share in
the whole collection and an equal share for every known word.  How far a
context can be trusted depends on how often it was seen, so contexts are
bucketed by frequency.  Each bucket's weight is learned by expectation
maximisation on documents that were left out of the counts it weighs.

Texts are stored once in compressed packs.  A pack sends the distinct words and
word pairs it holds, with its counts, to the owners of their hash ranges; the
owners add up and answer with totals for exactly these.  No task and no process
holds the counts of the whole collection, however large its vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import _STEP, mix, pieces, split_words, utf8
from spendlens.session import cut_lineage

PACK_BYTES = 4 << 20
#: Packs whose counts one owner adds up at a time.
PACKS_PER_OWNER = 4
KEY_BITS = 54
SMOOTHING = 0.1
#: Ratios and counts are binned at this many steps per doubling when weights are learned.
STEPS = 16
BUCKETS = 64

SCORED, WEIGHING, COUNTED = 0, 1, 2
_END = np.uint64(0x5E27D0C5)

_PACK = "pack long, part int, texts binary"
_SENT = "pack long, part int, owner int, size int, keys binary, counts binary"
_ANSWER = "pack long, owner int, size int, counts binary, others binary, figures array<long>, seen array<int>, held array<long>"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per few megabytes of documents of one part, in lower case."""
    name = TaskContext.get().partitionId() << 32
    waiting: dict[int, list[pa.RecordBatch]] = {SCORED: [], WEIGHING: [], COUNTED: []}

    def flush(part: int) -> pa.RecordBatch:
        nonlocal name
        table = pa.Table.from_batches(waiting[part]).combine_chunks()
        waiting[part] = []
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        name += 1
        return pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([part], pa.int32()), pa.array([sink.getvalue().to_pybytes()])], ["pack", "part", "texts"])

    for batch in batches:
        for piece in pieces(batch, limit=PACK_BYTES):
            parts = piece.column("part").to_numpy()
            for part, docs in waiting.items():
                own = piece.filter(pa.array(parts == part)).select(["key", "text"])
                if own.num_rows:
                    docs.append(own)
                    if sum(d.nbytes for d in docs) >= PACK_BYTES:
                        yield flush(part)
    yield from [flush(part) for part, docs in waiting.items() if docs]


def _documents(texts: pa.Scalar) -> pa.Table:
    with pa.ipc.open_stream(texts.as_buffer()) as stream:
        return stream.read_all().combine_chunks()


def _tokens(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token and of each token with the one before, and where documents start.

    A document's words are followed by one end token, which also precedes its
    first word.  The lowest bit of a key tells pairs from single tokens.
    """
    data, offsets = utf8(docs["text"].chunk(0))
    data = data + (((data >= 65) & (data <= 90)) * np.uint8(32)).astype(np.uint8)
    words = split_words(data, offsets)
    tokens = np.insert(words.hashes, words.first[1:], _END)
    pairs = mix(np.roll(tokens, 1) * _STEP + tokens)
    drop = np.uint64(64 - KEY_BITS)
    keys = [(mix(h) >> drop).astype(np.int64) & ~1 | kind for kind, h in enumerate((tokens, pairs))]
    return *keys, words.first[:-1] + np.arange(len(words.first) - 1)


def _code(keys: np.ndarray) -> bytes:
    """Sorted keys as gaps of as many bytes as the largest needs."""
    gaps = np.diff(keys, prepend=0)
    width = (int(gaps.max()).bit_length() + 7) // 8
    return bytes([width]) + gaps.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _decode(code: bytes, size: int) -> np.ndarray:
    gaps = np.zeros((size, 8), np.uint8)
    gaps[:, :code[0]] = np.frombuffer(code, np.uint8, offset=1).reshape(size, code[0])
    return np.cumsum(gaps.view("<i8").ravel())


def _squeeze(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype("<i8").tobytes(), codec="zstd", asbytes=True)


def _loosen(counts: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts, decompressed_size=8 * size, codec="zstd", asbytes=True), "<i8")


def _by_owner(keys: np.ndarray, owners: int) -> Iterator[tuple[int, int, slice]]:
    """Each owner that has any of the sorted keys, with the start of its range and the slice of them."""
    span = 2 * ((1 << KEY_BITS) // (2 * owners) + 1)
    cuts = np.searchsorted(keys, np.arange(owners + 1) * span)
    return ((owner, owner * span, slice(a, b)) for owner, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)


def _send(owners: int):
    """Each pack's distinct keys and how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, part, texts in zip(batch["pack"], batch["part"], batch["texts"]):
                single, pairs, _ = _tokens(_documents(texts))
                keys, counts = np.unique(np.concatenate([single, pairs]), return_counts=True)
                rows = [(pack.as_py(), part.as_py(), owner, s.stop - s.start, _code(keys[s] - low), _squeeze(counts[s]))
                        for owner, low, s in _by_owner(keys, owners)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    ["pack", "part", "owner", "size", "keys", "counts"])

    return run


def _level(x: np.ndarray) -> np.ndarray:
    return np.rint(STEPS * np.log2(x)).astype(np.int64)


def _add_up(sent: pa.Table) -> pa.Table:
    """Answer each pack with the counts of its keys over all training documents.

    Packs of the weighing part also get the counts without that part.  A
    further row has the owner's share of the tokens and known words, with and
    without that part, and how many of the part's tokens were seen how often
    in the rest.
    """
    sizes, parts = sent["size"].to_pylist(), sent["part"].to_numpy()
    keys = np.concatenate([_decode(k, n) for k, n in zip(sent["keys"].to_pylist(), sizes)])
    counts = np.concatenate([_loosen(c, n) for c, n in zip(sent["counts"].to_pylist(), sizes)])
    part = np.repeat(parts, sizes)
    distinct, where = np.unique(keys, return_inverse=True)
    held, counted = (np.bincount(where, counts * (part == p), len(distinct)).astype(np.int64) for p in (WEIGHING, COUNTED))
    both, ends = held + counted, np.cumsum([0, *sizes])
    ranges = [where[a:b] for a, b in zip(ends, ends[1:])]
    word = distinct & 1 == 0
    seen = np.where(counted > 0, _level(np.maximum(counted, 1)), -1)[word]
    levels, at = np.unique(seen, return_inverse=True)
    figures = [int(x) for x in (both[word].sum(), (both[word] > 0).sum(), counted[word].sum(), (counted[word] > 0).sum())]
    n = len(sizes)
    return pa.table({
        "pack": pa.array([*sent["pack"].to_pylist(), None], pa.int64()),
        "owner": pa.array([*sent["owner"].to_pylist(), None], pa.int32()), "size": pa.array([*sizes, None], pa.int32()),
        "counts": pa.array([*[_squeeze(both[r]) for r in ranges], None], pa.binary()),
        "others": pa.array([*[_squeeze(counted[r]) if p == WEIGHING else None for r, p in zip(ranges, parts)], None], pa.binary()),
        "figures": pa.array([None] * n + [figures], pa.list_(pa.int64())),
        "seen": pa.array([None] * n + [levels], pa.list_(pa.int32())),
        "held": pa.array([None] * n + [np.bincount(at, held[word], len(levels)).astype(np.int64)], pa.list_(pa.int64()))})


def learn_weight(log_ratio: np.ndarray, tokens: np.ndarray, rounds: int = 100) -> float:
    """The weight of the first of two estimates that makes held-out tokens most likely.

    ``log_ratio`` is the binary logarithm of the first estimate over the
    second, minus infinity where the first is 0; ``tokens`` says how many have
    it.  Half a token is added for either side, so that neither ever gets
    weight 0.
    """
    ratio, weight = np.exp2(log_ratio), 0.5
    for _ in range(rounds):
        first = weight * ratio / (weight * ratio + 1 - weight)
        weight = float((first @ tokens + 0.5) / (tokens.sum() + 1))
    return weight


def _counts(answers: pa.Table, column: str = "counts") -> np.ndarray:
    """The pack's answers in the order of its keys."""
    rows = sorted(zip(answers["owner"].to_pylist(), answers[column].to_pylist(), answers["size"].to_pylist()))
    return np.concatenate([_loosen(c, n) for _, c, n in rows])


def _estimates(single: np.ndarray, pairs: np.ndarray, counts: np.ndarray, tokens: int, known: int, mixed: float):
    """How often each token occurs, and with the one before it, and its probability without context.

    The end token of the last document stands before the first word too, so
    rolling the counts by one gives those of the contexts.
    """
    _, where = np.unique(np.concatenate([single, pairs]), return_inverse=True)
    own, both = np.split(counts[where], 2)
    return own, both, mixed * own / max(tokens, 1) + (1 - mixed) / (known + 1)


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, else one bucket per doubling of the frequency."""
    return np.where(context > 0, 1 + np.log2(np.maximum(context, 1)).astype(np.int64), 0)


def _compare(tokens: int, known: int, mixed: float):
    """Count the weighing part's tokens by context bucket and by how the two estimates compare."""

    def run(packs: pa.Table, answers: pa.Table) -> pa.Table:
        single, pairs, _ = _tokens(_documents(packs["texts"][0]))
        own, both, alone = _estimates(single, pairs, _counts(answers, "others"), tokens, known, mixed)
        context = np.roll(own, 1)
        ratio = np.maximum(both, 1) / np.maximum(context, 1) / alone
        cells = np.stack([_bucket(context), np.where(both > 0, _level(ratio), np.iinfo(np.int32).min)], axis=1)
        cells, held = np.unique(cells[context > 0], axis=0, return_counts=True)
        return pa.table({"bucket": pa.array(cells[:, 0], pa.int32()), "level": pa.array(cells[:, 1], pa.int32()),
                         "held": pa.array(held, pa.int64())})

    return run


def _score(tokens: int, known: int, mixed: float, weights: np.ndarray, key_type: pa.DataType):
    def run(packs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _documents(packs["texts"][0])
        single, pairs, starts = _tokens(docs)
        own, both, alone = _estimates(single, pairs, _counts(answers), tokens, known, mixed)
        context = np.roll(own, 1)
        weight = weights[_bucket(context)]
        model = np.log10(weight * both / np.maximum(context, 1) + (1 - weight) * alone)
        base = np.log10((own + SMOOTHING) / (tokens + SMOOTHING * (known + 1)))
        return pa.table({
            "key": docs["key"].cast(key_type), "part": pa.array(np.full(len(starts), packs["part"][0].as_py(), np.int32)),
            "n_tokens": pa.array(np.diff(np.append(starts, len(own)))),
            "n_known": pa.array(np.add.reduceat((own > 0).astype(np.int64), starts)),
            "base_score": pa.array(np.add.reduceat(base, starts)), "score": pa.array(np.add.reduceat(model, starts))})

    return run


def tenth(key: str) -> Column:
    """A number from 0 to 9 that depends on the key alone."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 10


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Documents whose key falls into ``tenth`` 0 are held out: they are scored,
    and nothing is learned from them.  Of the others, tenth 1 sets the weights
    and then joins the counts.  Words are compared in lower case (A-Z); one end
    token follows each text.  ``n_known`` tokens occur in the training texts,
    which have ``train_tokens``.  ``score`` is the base-10 logarithm of the
    text's probability, ``base_score`` that of a unigram model which adds
    ``SMOOTHING`` to every count.  Null and empty texts are a lone end token.
    Rows that repeat a key or a text count each.  An empty table gives an empty
    result; without training documents every token has probability 1.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema[key].dataType
    part = F.when(tenth(key) == 0, SCORED).when(tenth(key) == 1, WEIGHING).otherwise(COUNTED)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), part.cast("int").alias("part"))
    packs = cut_lineage(rows.mapInArrow(_pack, _PACK), "text-packs")
    owners = max(1, packs.count() // PACKS_PER_OWNER)
    answers = cut_lineage(packs.mapInArrow(_send(owners), _SENT).groupBy("owner").applyInArrow(_add_up, _ANSWER), "totals")

    totals = answers.where("pack IS NULL")
    figures = totals.select([F.sum(F.col("figures")[i]) for i in range(4)]).first()
    tokens, known, counted, counted_known = (int(x or 0) for x in figures)
    rows = totals.select(F.inline(F.arrays_zip("seen", "held"))).groupBy("seen").agg(F.sum("held").alias("held")).collect()
    seen, held = (np.array([r[c] for r in rows], float) for c in ("seen", "held"))
    mixed = learn_weight(np.where(seen >= 0, seen / STEPS + np.log2((counted_known + 1) / max(counted, 1)), -np.inf), held) if tokens else 0.0

    answers = answers.where("pack IS NOT NULL").select("pack", "owner", "size", "counts", "others")
    compared = (packs.where(F.col("part") == WEIGHING).groupBy("pack")
                .cogroup(answers.where("others IS NOT NULL").groupBy("pack"))
                .applyInArrow(_compare(counted, counted_known, mixed), "bucket int, level int, held long")
                .groupBy("bucket", "level").agg(F.sum("held").alias("held")).collect())
    weights = np.zeros(BUCKETS)
    bucket, level, held = (np.array([r[c] for r in compared], float) for c in ("bucket", "level", "held"))
    for b in range(1, BUCKETS):
        own = bucket == b
        weights[b] = weights[b - 1]
        if own.any():
            weights[b] = learn_weight(np.where(level[own] > np.iinfo(np.int32).min, level[own] / STEPS, -np.inf), held[own])

    scored = packs.groupBy("pack").cogroup(answers.drop("others").groupBy("pack")).applyInArrow(
        _score(tokens, known, mixed, weights, to_arrow_type(kind)),
        f"key {kind.simpleString()}, part int, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("key").alias(key), (F.col("part") == SCORED).alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
