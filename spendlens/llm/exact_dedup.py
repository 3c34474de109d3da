"""Find documents whose texts are equal but for white space.

Most texts have no copy, so they are not shuffled to learn that.  Each
partition sends its sorted fingerprints, Golomb-coded, to the owners of their
ranges.  An owner sees which fingerprints came from more than one partition and
answers with a bitmap.  Only documents so marked, or repeated within their
partition, are then grouped by their actual bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import golomb
from spendlens.llm.words import WHITE, _IS_WHITE, pieces, utf8
from spendlens.session import cut_lineage

PRINT_BITS = 48


def _by_owner(prints: np.ndarray, owners: int) -> Iterator[tuple[int, np.ndarray]]:
    """Cut sorted fingerprints into the equal ranges of ``owners`` owners."""
    span = -(-(1 << PRINT_BITS) // owners)
    cuts = np.searchsorted(prints, np.arange(owners + 1, dtype=np.int64) * span)
    for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield owner, prints[a:b] - owner * span


def _digests(owners: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [np.zeros(0, np.int64)]

        def rows(n: int, **columns) -> pa.RecordBatch:
            columns["part"] = pa.array(np.full(n, part, np.int32))
            return pa.RecordBatch.from_arrays(
                [columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = utf8(piece.column("text"))
                kept = ~_IS_WHITE[data]
                offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
                body = memoryview(data[kept])
                sums = [hashlib.sha256(body[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
                prints = np.array([int.from_bytes(s[:PRINT_BITS // 8]) for s in sums], np.int64)
                seen.append(prints)
                yield rows(len(sums), key=piece.column("key"), sha=pa.array(sums, pa.binary()), print=pa.array(prints),
                           chars=pc.fill_null(pc.utf8_length(piece.column("text")), 0).cast(pa.int64()))
        coded = [(owner, golomb.encode(p), len(p)) for owner, p in _by_owner(np.unique(np.concatenate(seen)), owners)]
        if coded:
            owner, code, count = zip(*coded)
            yield rows(len(coded), owner=pa.array(owner, pa.int32()), code=pa.array(code, pa.binary()),
                       count=pa.array(count, pa.int32()))

    return run


def _answer(sent: pa.Table) -> pa.Table:
    """For each partition's list, a bitmap of the fingerprints that others sent too."""
    lists = [golomb.decode(c, n) for c, n in zip(sent["code"].to_pylist(), sent["count"].to_pylist())]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    bits = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
    return pa.table({"part": sent["part"], "owner": sent["owner"], "shared": pa.array(bits, pa.binary())})


def _mark(owners: int):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        prints, where, counts = np.unique(rows["print"].to_numpy(), return_inverse=True, return_counts=True)
        bits = dict(zip(answers["owner"].to_pylist(), answers["shared"].to_pylist()))
        marks = [np.unpackbits(np.frombuffer(bits[o], np.uint8), count=len(p)) for o, p in _by_owner(prints, owners)]
        suspect = (np.concatenate([np.zeros(0, np.uint8), *marks]) > 0) | (counts > 1)
        return rows.select(["key", "sha", "chars"]).append_column("suspect", pa.array(suspect[where]))

    return run


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", owners: int | None = None) -> DataFrame:
    """One row per document: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without ASCII white space.  Of
    equal texts the one with the most characters stays, then the smallest key.
    Null, empty and blank texts equal each other.  Rows that repeat a key are
    counted each and share their fate.  ``owners`` is the number of
    fingerprint ranges, by default the session's shuffle partitions.
    """
    spark = docs.sparkSession
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()
    fields = f"part int, key {kind}, sha binary, print long, chars long, owner int, code binary, count int"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    digests = cut_lineage(rows.mapInArrow(_digests(owners, to_arrow_schema(StructType.fromDDL(fields))), fields), "digests")
    answers = (digests.where(F.col("owner").isNotNull()).select("part", "owner", "code", "count")
               .groupBy("owner").applyInArrow(_answer, "part int, owner int, shared binary"))
    marked = cut_lineage(
        digests.where(F.col("owner").isNull()).select("part", "key", "sha", "print", "chars").groupBy("part")
        .cogroup(answers.groupBy("part")).applyInArrow(_mark(owners), f"key {kind}, sha binary, chars long, suspect boolean"),
        "suspects")
    # stored by themselves, so that their measured size decides whether texts must be shuffled to meet them
    suspects = cut_lineage(marked.where("suspect").select("key").distinct(), "suspect-keys")
    body = F.translate(F.coalesce(F.col("text"), F.lit("")), WHITE.decode(), "")
    groups = (
        rows.join(suspects, "key", "left_semi")
        .select(body.alias("body"), F.struct(-F.coalesce(F.length("text"), F.lit(0)), F.col("key").alias("key")).alias("best"))
        .groupBy("body").agg(F.count(F.lit(1)).alias("group_size"), F.min("best").alias("best"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2(F.col("body").cast("binary"), 256)).alias("sha"), "group_size", F.col("best.key").alias("keep_id")))
    return marked.join(groups, "sha", "left").select(
        F.col("key").alias(key), F.coalesce("keep_id", "key").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "key") == F.col("key")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``exact_duplicates`` keeps, with all their columns."""
    gone = exact_duplicates(docs, key, text).where(~F.col("kept")).select(key)
    return docs.join(gone, key, "left_anti")
