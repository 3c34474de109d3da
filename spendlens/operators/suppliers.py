"""Suppliers that are held several times under slightly different names.

Names and their keys grow with the ledger, and labels pass through them in
rounds.  They are joined by merging, so that no round gathers them in the driver
to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum
from spendlens.session import cut_lineage

# Words that name a company's legal form or join its parts, after dots are removed.
LEGAL_WORDS = ["ltd", "gmbh", "sa", "sp", "z", "oo", "co", "llc", "de", "cv", "pvt", "inc", "plc", "kk", "ltda", "jsc", "aş"]


def core_name(name: Column) -> Column:
    """A company's name in lower case, without punctuation and legal words, with single spaces; null becomes empty."""
    words = F.split(F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{Nd}\s]", ""), r"\s+")
    return F.array_join(F.filter(words, lambda w: (w != "") & ~w.isin(LEGAL_WORDS)), " ")


def _shared_keys(names: DataFrame) -> DataFrame:
    """Keys (``core``, ``key``) that names one character apart share, so that no two names need be compared.

    Names that differ in their i-th character are equal without it.  A name that
    has one character more than another equals it without that character.
    """
    cut = names.select("core", F.explode(F.expr(
        "transform(sequence(1, length(core)), i -> struct(i as place, concat(substr(core, 1, i - 1), substr(core, i + 1)) as rest))"
    )).alias("cut")).select("core", "cut.*")
    longer = cut.join(names.select(F.col("core").alias("rest")).hint("merge"), "rest", "left_semi")
    keys = (cut.select("core", F.struct("place", "rest").alias("key"))
            .unionByName(longer.select("core", F.struct(F.lit(0).alias("place"), "rest").alias("key")))
            .unionByName(names.select("core", F.struct(F.lit(0).alias("place"), F.col("core").alias("rest")).alias("key")))
            .distinct())
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return cut_lineage(keys.join(shared.select("key").hint("merge"), "key", "left_semi"), "name-keys")


def _linked_names(first: DataFrame) -> DataFrame:
    """``core`` and ``label``, the least label of all names linked with it, also through others.

    Each round passes the least label on through the shared keys, until none changes.
    """
    keys = _shared_keys(first.select("core"))
    labels = first
    while True:
        least = keys.join(labels.hint("merge"), "core").groupBy("key").agg(F.min("label").alias("label"))
        nearby = keys.join(least.hint("merge"), "key").groupBy("core").agg(F.min("label").alias("least"))
        labels = cut_lineage(labels.join(nearby.hint("merge"), "core", "left").select(
            "core", F.coalesce("least", "label").alias("label"), (F.col("least") < F.col("label")).alias("changed")), "name-labels")
        if labels.where("changed").isEmpty():
            return labels.drop("changed")
        labels = labels.drop("changed")


def duplicate_suppliers(L: DataFrame) -> DataFrame:
    """Suppliers whose core names are equal or one character apart, with the spend of each group.

    A group holds all suppliers linked in this way, also through others, and is
    named by its smallest supplier id.  Suppliers without a core name and those
    without a duplicate do not appear.
    """
    spend = cut_lineage(L.groupBy("supplier_id", "supplier_name").agg(exact_sum("line_spend").alias("_spend")), "supplier-spend")
    # only now, so that each supplier's name is cleaned once and not on all its lines
    spend = cut_lineage(spend.withColumn("core", core_name(F.col("supplier_name"))).where("core <> ''"), "supplier-names")
    first = cut_lineage(spend.groupBy("core").agg(F.min("supplier_id").alias("id")).select(
        "core", F.struct("id", "core").alias("label")), "core-names")
    members = cut_lineage(spend.join(_linked_names(first).hint("merge"), "core"), "supplier-groups")
    groups = members.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"), F.sum("_spend").alias("_group_spend"))
    return members.join(groups.where("group_size > 1").hint("merge"), "label").select(
        F.col("label.id").alias("group_id"), "supplier_id", "supplier_name", F.col("_spend").cast("double").alias("spend"),
        "group_size", F.col("_group_spend").cast("double").alias("group_spend"))
