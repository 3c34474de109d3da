"""Find near-duplicate documents by the overlap of their five-word shingles.

One hash function orders all shingles and a document's sketch is the lowest few
of its set.  Documents with equal sets are represented by one of them.  For the
rest, inverted lists of sketch values bring candidates together, an estimate
from the union of two sketches drops poor pairs, and the Jaccard similarity of
the full sets decides.

Lists can be long: many documents may quote one passage, and a family of copies
shares all its values.  Therefore a document enters only the lists of its
rarest values, as few as must include one that a similar document enters too.
A list first links its documents to one of them.  Only documents of lists that
still hold several components are compared further, through lists of the
rarest shingles of their full sets, where long lists are compared block by
block and return only the pairs that join components.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.words import pieces, split_words, utf8, windows
from spendlens.session import cut_lineage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
SKETCH = 16
#: Of two sketches of ``SKETCH`` values, similar sets share at least this many (all but two in a million at the limit).
SHARED = 6
ESTIMATE = 1024
#: Five standard deviations of an estimate from ``ESTIMATE`` values.
SLACK = 0.06
BLOCK = 256
#: Lists of up to this many documents give all their pairs.
PAIRED = 4
COLUMNS = 8192

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = utf8(texts)
    words = split_words(_LOWER[data], offsets)
    for a, b in zip(words.first, words.first[1:]):
        yield np.unique(windows(words.hashes[a:b], min(SHINGLE_WORDS, b - a)) if b > a else words.hashes[:0])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            sets = list(_sets(piece.column("text")))
            prints = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()),
                 pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc", "n", "print", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc"),
                 pa.array([s.view(np.int64) for s in _sets(piece.column("text"))], pa.list_(pa.int64()))],
                ["doc", "shingles"])


def _estimate(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of two sets from the hashes up to the lower of their sketches' ends."""
    return shared / np.maximum(a + b - shared, 1)


def _ends(sketch: np.ndarray) -> np.uint64:
    """Up to which hash a sketch holds all of its set."""
    return sketch[-1] if len(sketch) == ESTIMATE else np.uint64(2 ** 64 - 1)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar."""
    for batch in batches:
        left, right = ([np.asarray(x.values).view(np.uint64) for x in batch.column(c)] for c in ("left", "right"))
        keep = []
        for x, y in zip(left, right):
            p, q = x[:ESTIMATE], y[:ESTIMATE]
            end = min(_ends(p), _ends(q))
            shared = len(np.intersect1d(p, q, assume_unique=True))
            good = _estimate(shared, np.searchsorted(p, end, "right"), np.searchsorted(q, end, "right"))
            if good >= SIMILAR_PERCENT / 100 - SLACK:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared))
            else:
                keep.append(False)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _overlaps(sketches: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many values each sketch of ``i`` shares with each of ``j``, counted some columns at a time."""
    owner = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
    _, where, held = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[where]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(i), len(j)), np.float32)
    for start in range(0, int(column[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sketches), COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        shared += holds[i] @ holds[j].T
    return shared


def _compare_blocks(rows: pa.Table) -> pa.Table:
    """Pairs of documents, one of either block, that join the components they belong to.

    Sets that fit into a sketch are compared exactly, others by an estimate.
    Pairs that are surely similar are returned only as a spanning forest, so a
    family of copies gives fewer pairs than it has members; pairs that the
    estimate leaves open are returned if the forest does not join them.
    """
    doc, component, first = (rows[c].to_numpy() for c in ("doc", "component", "is_first"))
    sketches = [np.asarray(x.values).view(np.uint64) for x in rows["sketch"]]
    ends = np.array([_ends(s) for s in sketches])
    size = np.array([np.searchsorted(s, np.minimum(ends, e), "right") for s, e in zip(sketches, ends)])
    i = np.flatnonzero(first)
    j = np.flatnonzero(~first) if (~first).any() else i
    shared = _overlaps(sketches, i, j)
    union = size[np.ix_(i, j)] + size.T[np.ix_(i, j)] - shared
    whole = np.array([len(s) < ESTIMATE for s in sketches])
    slack = np.where(whole[i][:, None] & whole[j], 0, 100 * SLACK)
    sure = 100 * shared >= (SIMILAR_PERCENT + slack) * union
    label, a, b = np.unique(component, return_inverse=True)[1], [], []
    for x, near in zip(i, sure):
        near = j[near & (label[j] != label[x])]
        if len(near):
            joined, at = np.unique(label[near], return_index=True)
            a += [x] * len(at)
            b += list(near[at])
            label[np.isin(label, joined)] = label[x]
    x, y = np.nonzero(~sure & (100 * shared >= (SIMILAR_PERCENT - slack) * union) & (label[i][:, None] != label[j]))
    a, b = doc[np.array([*a, *i[x]], int)], doc[np.array([*b, *j[y]], int)]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _rarest(rows: DataFrame, size: str, allowed) -> DataFrame:
    """Of rows (doc, value), those that may meet a similar document.

    Values are taken rarest first, in one order for all documents, as many as
    ``allowed`` of ``size``.  Values that one document alone holds use up their
    places but meet nobody.
    """
    common = rows.groupBy("value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    of_doc = Window.partitionBy("doc")
    return (rows.join(common, "value")
            .withColumns({"_rank": F.row_number().over(of_doc.orderBy("held", "value")), "_known": F.count(F.lit(1)).over(of_doc)})
            .where(F.col("_rank") + F.col(size) - F.col("_known") <= allowed).select("doc", "value"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda key, name: sets.select(F.col("doc").alias(key), F.col("shingles").alias(name))
    return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").mapInArrow(_similar, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_shingles``, ``component_id`` and ``kept``.

    Words are compared with A-Z in lower case.  A text of fewer than five words
    is one shingle.  Documents are linked when their sets' intersection is at
    least ``SIMILAR_PERCENT`` of the union; ``component_id`` is the smallest
    key that a document reaches over links, and that document is kept.  Null,
    empty and blank texts have no shingles and are linked with nothing.  Keys
    are whole numbers; rows that repeat a key share its fate.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sketched = cut_lineage(rows.mapInArrow(_sketches, "doc long, n long, print binary, sketch array<long>"), "sketches")
    classes = sketched.where("n > 0").groupBy("print").agg(F.min("doc").alias("chosen"))
    members = cut_lineage(sketched.join(classes, "print", "left"), "members")
    chosen = members.where("doc = chosen").select("doc", "sketch").dropDuplicates(["doc"])

    kept = F.size("sketch")
    lists = cut_lineage(_rarest(
        chosen.select("doc", kept.alias("size"), F.explode("sketch").alias("value")), "size",
        F.col("size") - F.floor(F.col("size") * SHARED / SKETCH) + 1), "lists")
    heads = lists.groupBy("value").agg(F.min("doc").alias("a"), F.max("doc").alias("_last")).where("a < _last").select("value", "a")
    paired = lists.join(heads, "value")
    sets = cut_lineage(rows.join(paired.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
                       .mapInArrow(_full_sets, "doc long, shingles array<long>"), "shingle-sets")
    links = cut_lineage(_verified(paired.where("doc > a").select("a", F.col("doc").alias("b")).distinct(), sets), "links")

    found = connected_components(links)
    further = _shingle_lists(_labelled(lists, found), sets)
    for across in (False, True):
        links = cut_lineage(links.unionByName(_compare_lists(_labelled(further, found), sets, across)), "links")
        found = connected_components(links)
    return (members.join(found, members["chosen"] == found["node"], "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "chosen", "doc").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def _labelled(lists: DataFrame, found: DataFrame) -> DataFrame:
    """List entries with the component of their document."""
    return cut_lineage(lists.join(found.withColumnRenamed("node", "doc"), "doc", "left")
                       .withColumn("component", F.coalesce("component", "doc")), "labelled")


def _open_lists(labelled: DataFrame) -> DataFrame:
    """The lists that hold several components, with their length ``n``."""
    return (labelled.groupBy("value")
            .agg(F.count(F.lit(1)).alias("n"), (F.min("component") < F.max("component")).alias("open"))
            .where("open").drop("open"))


def _shingle_lists(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Lists of the rarest shingles of documents whose components meet in a list of sketch values."""
    docs = labelled.join(_open_lists(labelled).where("n > 2"), "value", "left_semi").select("doc").distinct()
    shingles = sets.join(docs, "doc", "left_semi").select("doc", F.size("shingles").alias("size"), F.explode("shingles").alias("value"))
    fewest = F.ceil(F.col("size") * SIMILAR_PERCENT / 100)
    return cut_lineage(_rarest(shingles, "size", F.col("size") - fewest + 1), "rare-shingles")


def _compare_lists(labelled: DataFrame, sets: DataFrame, across: bool) -> DataFrame:
    """Links between components that meet in a list.

    Long lists are cut into blocks.  Blocks are first compared within
    themselves, which joins most families; ``across`` then compares different
    blocks of the lists that are still open.
    """
    rows = labelled.join(_open_lists(labelled), "value")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda other: other != F.col("_block")) if across else F.array("_block")
    spread = (rows.where(F.col("n") > (BLOCK if across else PAIRED))
              .join(sets.select("doc", F.slice("shingles", 1, ESTIMATE).alias("sketch")), "doc")
              .withColumn("_block", block).withColumn("_other", F.explode(others))
              .select("value", "doc", "component", "sketch", F.least("_block", "_other").alias("i"),
                      F.greatest("_block", "_other").alias("j"), (F.col("_block") <= F.col("_other")).alias("is_first")))
    pairs = spread.groupBy("value", "i", "j").applyInArrow(_compare_blocks, "a long, b long")
    if not across:
        short = rows.where(F.col("n") <= PAIRED)
        other = short.select("value", F.col("doc").alias("b"), F.col("component").alias("_other"))
        pairs = pairs.unionByName(short.join(other, "value").where("doc < b and component <> _other")
                                  .select(F.col("doc").alias("a"), "b"))
    return _verified(pairs.distinct(), sets)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns."""
    gone = near_duplicates(docs, key, text).where(~F.col("kept")).select(key)
    return docs.join(gone, key, "left_anti")
