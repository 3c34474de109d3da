"""Conversations as a trie of shared openings, with totals for every subtree.

Turns are numbered and each opening gets a digest by running aggregates that
cross task borders, so one endless conversation is as good as many short ones.
Openings with equal digests are one node.

Subtree totals come from parallel tree contraction.  Each round rakes off all
leaves, whose totals are then known, into their parents, and takes about a
quarter of the links out of unary chains.  The number of rounds thus grows with
the logarithm of the longest conversation, not with its length.  Nodes taken out
of chains get their totals afterwards, in reverse order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["conv_id", "depth"]
PARENT = ["parent_conv_id", "parent_depth"]
TOTALS = ["n_leaves", "saved_tokens"]


def _openings(turns: DataFrame) -> DataFrame:
    """For each turn its depth, words and hashes (two longs), and digests of all turns through it.

    The digest of an opening is the exclusive or of its turns' hashes, which
    include their depth.  Texts are hashed where they are read.  Turns are
    range-partitioned, and what earlier parts hold of a conversation is added
    to each part; only conversations that cross a border have such rows, two
    per part at most.
    """
    content = turns.select(
        "conv_id", "turn", F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).cast("long").alias("n_words"),
        F.xxhash64("role", "text").alias("t1"), F.xxhash64(F.lit("second"), "role", "text").alias("t2"))
    order = [F.asc_nulls_first("turn"), F.asc("t1"), F.asc("t2")]
    parts = cut_lineage(content.repartitionByRange(F.asc("conv_id"), *order).withColumn("part", F.spark_partition_id()), "turns")
    own = Window.partitionBy("part", "conv_id")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def before(df: DataFrame, *totals: Column) -> DataFrame:
        """What earlier parts have of each part's conversations."""
        shares = df.groupBy("part", "conv_id").agg(*totals)
        crossing = shares.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv_id")
        return shares.join(F.broadcast(crossing), "conv_id")

    rows_before = before(parts, F.count(F.lit(1)).alias("n")).select("part", "conv_id", F.sum("n").over(earlier).alias("before"))
    placed = (parts.withColumn("depth", F.row_number().over(own.orderBy(*order)).cast("long"))
              .join(F.broadcast(rows_before), ["part", "conv_id"], "left")
              .withColumn("depth", F.col("depth") + F.coalesce("before", F.lit(0)))
              .select("part", "conv_id", "depth", "n_words", *[F.xxhash64("depth", "t1", "t2", F.lit(i)).alias(f"h{i}") for i in (1, 2)]))
    xor_before = before(placed, *[F.bit_xor(f"h{i}").alias(f"x{i}") for i in (1, 2)]).select(
        "part", "conv_id", *[F.bit_xor(f"x{i}").over(earlier).alias(f"x{i}") for i in (1, 2)])
    through = own.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumns({f"d{i}": F.bit_xor(f"h{i}").over(through) for i in (1, 2)})
            .join(F.broadcast(xor_before), ["part", "conv_id"], "left")
            .select("conv_id", "depth", "n_words", "h1", "h2",
                    *[F.col(f"d{i}").bitwiseXOR(F.coalesce(f"x{i}", F.lit(0))).alias(f"d{i}") for i in (1, 2)]))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one node become one row: their ids, joined by commas."""
    for batch in batches:
        if batch.num_rows:
            yield pa.Table.from_batches([batch]).group_by(["d1", "d2"], use_threads=False).aggregate(
                [("conv_id", "min"), ("conv_id", "list")]).select(["d1", "d2", "conv_id_min", "conv_id_list"]).rename_columns(
                ["d1", "d2", "first", "ids"]).combine_chunks().to_batches()[0]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; rows come sorted, and only the digest's state is held."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])], ["d1", "d2", "ends_sha256"])

    for batch in batches:
        for d1, d2, ids in zip(*(batch[c].to_pylist() for c in ("d1", "d2", "ids"))):
            if (d1, d2) != node:
                if node:
                    yield row()
                node, digest = (d1, d2), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if node:
        yield row()


def _ends(last: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids in numeric order.

    A digest must be fed in order, so one task feeds it, but from few long texts
    that many tasks have joined beforehand.
    """
    joined = (last.select("d1", "d2", "conv_id").repartitionByRange("d1", "d2", "conv_id").sortWithinPartitions("d1", "d2", "conv_id")
              .mapInArrow(_joined_ids, "d1 long, d2 long, first long, ids array<long>")
              .select("d1", "d2", "first", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    return (joined.repartition("d1", "d2").sortWithinPartitions("d1", "d2", "first")
            .mapInArrow(_digests, "d1 long, d2 long, ends_sha256 string"))


def _nodes(openings: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node with its parent, members, last turn's words and digest of ending conversations."""
    last = openings.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    full = openings.join(last, NODE).select("conv_id", "d1", "d2")
    turnless = conversations.join(last, "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long").alias("d1"), F.lit(0).cast("long").alias("d2"))
    ends = _ends(full.unionByName(turnless))
    inner = openings.groupBy("d1", "d2").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("n_words").alias("n_words"), F.min("h1").alias("h1"), F.min("h2").alias("h2"))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in ("d1", "d2", "depth", "n_words", "h1", "h2")], "conv_id", "n_convs")
    nodes = cut_lineage(inner.unionByName(root), "nodes")
    parents = nodes.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.withColumns({"p1": F.when(F.col("depth") > 0, F.col("d1").bitwiseXOR(F.col("h1"))),
                              "p2": F.when(F.col("depth") > 0, F.col("d2").bitwiseXOR(F.col("h2")))}).join(
        parents, ["p1", "p2"], "left").join(ends, ["d1", "d2"], "left").select(
        *NODE, "parent_conv_id", F.when(F.col("depth") > 0, F.col("depth") - 1).alias("parent_depth"), "n_convs",
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("own_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _coin(columns: list[str], turn: int) -> Column:
    return F.xxhash64(F.lit(turn), *columns) % 2 == 0


def subtree_totals(tree: DataFrame) -> DataFrame:
    """``NODE`` and the sums of ``TOTALS`` over each node and all nodes below it.

    ``tree`` has ``NODE``, ``PARENT`` (null for roots) and each node's own
    ``TOTALS``.  A row's ``more_`` columns are what nodes taken out above it
    add on the way to its parent.
    """
    zero = F.lit(0).cast("long")
    live = tree.select(*NODE, *PARENT, *TOTALS, *[zero.alias(f"more_{t}") for t in TOTALS], F.lit(False).alias("leaf"))
    done, removed, turn = [], [], 0
    while not live.where("NOT leaf").isEmpty():
        # leaves are complete: their totals go to their parents, which may become leaves
        inner = F.when(~F.col("leaf"), 1)
        below = live.where("parent_depth IS NOT NULL").groupBy(*PARENT).agg(
            F.count(inner).alias("children"), F.min(inner * F.col("conv_id")).alias("child_conv_id"),
            F.min(inner * F.col("depth")).alias("child_depth"), *[F.min(inner * F.col(f"more_{t}")).alias(f"child_{t}") for t in TOTALS],
            *[F.sum(F.when(F.col("leaf"), F.col(t) + F.col(f"more_{t}"))).alias(f"raked_{t}") for t in TOTALS],
        ).withColumnsRenamed(dict(zip(PARENT, NODE)))
        chosen = (F.col("children") == 1) & F.col("parent_depth").isNotNull() & _coin(NODE, turn) & ~_coin(PARENT, turn)
        raked = cut_lineage(live.where("NOT leaf").join(below, NODE, "left").withColumns({
            **{t: F.col(t) + F.coalesce(f"raked_{t}", zero) for t in TOTALS},
            "leaf": F.coalesce("children", zero) == 0, "chosen": F.coalesce(chosen, F.lit(False))}), "raked-nodes")
        done.append(raked.where("leaf").select(*NODE, *TOTALS))

        # a node taken out of a chain hands its parent and its own total to its only child
        links = raked.where("chosen")
        removed.append(links.select(*NODE, "child_conv_id", "child_depth", *[(F.col(t) + F.col(f"child_{t}")).alias(t) for t in TOTALS]))
        handed = links.select(F.col("child_conv_id").alias("conv_id"), F.col("child_depth").alias("depth"),
                              *[F.col(p).alias(f"new_{p}") for p in PARENT],
                              *[(F.col(t) + F.col(f"more_{t}")).alias(f"new_{t}") for t in TOTALS])
        live = cut_lineage(raked.where("NOT chosen").join(handed, NODE, "left").select(
            *NODE, *[F.coalesce(f"new_{p}", p).alias(p) for p in PARENT], *TOTALS,
            *[(F.col(f"more_{t}") + F.coalesce(f"new_{t}", zero)).alias(f"more_{t}") for t in TOTALS], "leaf"), "shorter-chains")
        turn += 1

    known = tree.select(*NODE, *TOTALS).limit(0)
    for leaves, links in zip(reversed(done), reversed(removed)):
        known = known.unionByName(leaves)
        below = known.select(F.col("conv_id").alias("child_conv_id"), F.col("depth").alias("child_depth"),
                             *[F.col(t).alias(f"below_{t}") for t in TOTALS])
        known = cut_lineage(known.unionByName(links.join(below, ["child_conv_id", "child_depth"]).select(
            *NODE, *[(F.col(t) + F.col(f"below_{t}")).alias(t) for t in TOTALS])), "known-totals")
    return known


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations' openings, one row per node.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    turns are taken in order of ``turn``, null first; ties are put in an order
    that depends on their role and text alone.  Null roles and texts count as empty, and repeated rows are turns of their
    own.  ``conversations`` names all ids where some have no turns.  An empty
    table gives an empty result.

    A node is a distinct sequence of first turns and is named by its smallest
    member and its depth; the root stands for no turns at all.  Columns:
    ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (over the node's subtree:
    nodes without children, and words that need not be read again where members
    share a turn), and ``ends_sha256``, a digest of the members that end here.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    conversations = (turns if conversations is None else conversations).select("conv_id").distinct()
    nodes = cut_lineage(_nodes(cut_lineage(_openings(turns), "openings"), conversations), "trie")
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children")).withColumnsRenamed(dict(zip(PARENT, NODE)))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    tree = nodes.select(*NODE, *PARENT, (F.col("n_children") == 0).cast("long").alias("n_leaves"), F.col("own_tokens").alias("saved_tokens"))
    return nodes.join(subtree_totals(tree), NODE).select(
        *NODE, "parent_conv_id", "n_convs", "n_children", *TOTALS, "ends_sha256")
