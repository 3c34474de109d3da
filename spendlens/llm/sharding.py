"""Contiguous shards of nearly equal byte size.

Rows are put in a global order, a prefix sum of their sizes runs over it from
the totals of its parts, and the order is cut where the sum passes equal
shares.  Equal texts are neighbours in that order, so copies meet in one shard
unless a cut falls between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.running import with_running_totals

ROW_BYTES = 8


def assign_shards(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``.  A row goes to the
    shard that holds the middle of its byte range, so a shard misses its equal
    share by at most one row at either end.  ``slot`` counts from 0 within a
    shard.  A null text counts as empty; repeated keys keep a row each; an
    empty table gives an empty result.  A shard is empty only where single rows
    are larger than a share.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key), (F.octet_length(content) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), F.xxhash64(content).alias("_order"))
    placed = with_running_totals(
        rows, [F.col("_order"), F.col("text_crc32"), F.col(key)], {"_through": "size"}, "_row", "shards")
    total = placed.agg(F.max("_through")).scalar()
    middle = F.col("_through") * 2 - F.col("size")
    placed = placed.withColumn("_total", total).withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle * shards / (F.col("_total") * 2))).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the documents under ``path``, one ``shard=N`` folder per shard, in slot order."""
    (docs.join(assigned.select(key, "shard", "slot"), key)
     .repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
