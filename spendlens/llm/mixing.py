"""Mix sources to target weights.

Each source gets a target number of words.  Documents are spread over shards;
within a shard the blocks of equal word count that its share of the targets
pays for are given to the sources by highest quotients (Sainte-Lague).  What
whole blocks leave of a source's target, or give beyond it, is settled over its
shards in single words, so that each source meets its target at any size.  It
takes its words from a seeded place in a seeded order of its documents, going
round again where it must repeat.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.running import with_running_totals
from spendlens.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 500_000


def apportion(votes: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Give ``seats`` to parties by the highest quotients votes / (2 given + 1).

    Party i gets at most ``most[i]`` seats; seats are left over when all are
    full.  Ties go to the earlier party.  It starts from the rounded
    proportional shares, which are such an allocation for some number of
    seats, and corrects them one seat at a time.
    """
    total = sum(votes)
    given = [min(m, int(v * seats / total + 0.5)) if total else 0 for v, m in zip(votes, most)]
    over = sum(given) - seats
    if over > 0:
        last = [(v / (2 * g - 1), -i) for i, (v, g) in enumerate(zip(votes, given)) if g]
        heapq.heapify(last)
        for _ in range(over):
            i = -last[0][1]
            given[i] -= 1
            if given[i]:
                heapq.heapreplace(last, (votes[i] / (2 * given[i] - 1), -i))
            else:
                heapq.heappop(last)
    else:
        best = [(-v / (2 * g + 1), i) for i, (v, g, m) in enumerate(zip(votes, given, most)) if g < m and v > 0]
        heapq.heapify(best)
        for _ in range(-over):
            if not best:
                break
            i = best[0][1]
            given[i] += 1
            if given[i] < most[i]:
                heapq.heapreplace(best, (-votes[i] / (2 * given[i] + 1), i))
            else:
                heapq.heappop(best)
    return given


def source_targets(sizes: DataFrame, source: str = "source", weights: Sequence[int] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Each source's ``source_size`` and ``target`` from rows of (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    all words by weight.  A target stops at ``most`` times its source's size
    and the excess is shared again among the rest.
    """
    totals = sizes.groupBy(source).agg(F.sum("size").cast("long").alias("source_size"))
    ranked = with_running_totals(totals, [F.col(source).asc_nulls_last()], row_number="_rank", name="sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    ranked = cut_lineage(ranked.withColumn("_weight", weight), "source-weights")
    cap = F.col("source_size") * float(most)
    level, full = 0.0, -1
    while True:
        held = cap <= F.col("_weight") * level
        row = ranked.agg(
            F.sum("source_size").alias("all"), F.count_if(held).alias("full"),
            F.coalesce(F.sum(F.when(held, cap)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~held, F.col("_weight"))), F.lit(0.0)).alias("free")).first()
        if row["full"] == full or not row["all"] or not row["free"]:
            break
        full, level = row["full"], (row["all"] - row["held"]) / row["free"]
    return ranked.select(source, "source_size", F.least(cap, F.col("_weight") * level).alias("target"))


def _quotas(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("_source_key")
    votes = (group["_share"] / BLOCK_WORDS).tolist()
    most = (group["_words"] * MOST_REPEATS // BLOCK_WORDS).astype(int).tolist()
    group["_quota"] = apportion(votes, round(sum(votes)), most)
    return group[["_shard", "_source_key", "_quota"]]


def _settled(quotas: DataFrame) -> DataFrame:
    """Add ``_take``, the words each source gives in each shard; over its shards they add up to its rounded target.

    The difference between target and blocks is spread by how much each shard
    can still give, or give back, as steps of a running total in whole numbers:
    no word is lost, and no shard gives more than ``MOST_REPEATS`` times its own.
    """
    shards = Window.partitionBy("_source_key")
    through = shards.orderBy("_shard").rowsBetween(Window.unboundedPreceding, 0)
    blocks = F.col("_quota") * BLOCK_WORDS
    rows = quotas.withColumn("_rest", F.round("target").cast("long") - F.sum(blocks).over(shards))
    rows = rows.withColumn("_room", F.when(F.col("_rest") > 0, F.col("_words") * MOST_REPEATS - blocks).otherwise(blocks))
    rows = rows.withColumns({"_high": F.sum("_room").over(through), "_all": F.greatest(F.lit(1), F.sum("_room").over(shards))})
    # the product can exceed a long
    step = F.expr("cast(_rest as decimal(19, 0)) * _high div _all - cast(_rest as decimal(19, 0)) * (_high - _room) div _all")
    return rows.withColumn("_take", blocks + step)


def _overlap(low: Column, high: Column) -> Column:
    """Words of the row's range that lie in [low, high)."""
    return F.greatest(F.lit(0), F.least(F.col("_through"), high) - F.greatest(F.col("_from"), low))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 0) -> DataFrame:
    """One row per document: what the mix takes of it.

    Columns: key, source, ``size`` (words), ``source_size``, ``target`` (its
    source's), ``passes`` (times the whole text is taken), ``cut_from`` and
    ``cut_to`` (a word range taken once more, empty where equal),
    ``wrap_to`` (a second such range from the first word), and ``taken``, the
    words taken in all, at most ``MOST_REPEATS`` times the size.  A null or
    blank text has no words and is not taken; a null source is a source of its
    own.  Equal input and seed give an equal mix whatever the partitioning.
    """
    sized = cut_lineage(docs.select(
        F.col(key), F.col(source), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes")
    targets = cut_lineage(source_targets(sized, source), "mix-targets")
    words = sized.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-words // SHARD_WORDS))
    source_key = F.xxhash64(F.col(source), F.col(source).isNull())
    rows = sized.withColumns({
        "_source_key": source_key,
        "_shard": F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(shards)).cast("int")})
    own = F.col("target") * F.col("_words") / F.greatest(F.col("source_size"), F.lit(1))
    quotas = (rows.groupBy("_shard", "_source_key").agg(F.sum("size").alias("_words"))
              .join(targets.withColumn("_source_key", source_key), "_source_key")
              .select("_shard", "_source_key", "_words", "source_size", "target", own.alias("_share")))
    given = quotas.groupBy("_shard").applyInPandas(_quotas, "_shard int, _source_key long, _quota long")
    plan = cut_lineage(_settled(quotas.join(given, ["_shard", "_source_key"])).select(
        "_shard", "_source_key", "_words", "source_size", "target", "_take"), "mix-quotas")
    order = Window.partitionBy("_shard", "_source_key").orderBy(F.xxhash64(F.lit(seed + 1), F.col(key)), key)
    spread = (rows.withColumn("_through", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_from", F.col("_through") - F.col("size")).join(plan, ["_shard", "_source_key"]))
    total = F.greatest(F.col("_words"), F.lit(1))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_words") / BLOCK_WORDS))
    spread = spread.withColumns({
        "passes": F.floor(F.col("_take") / total),
        "_start": F.pmod(F.xxhash64(F.lit(seed + 2), "_shard", "_source_key"), blocks) * BLOCK_WORDS,
    }).withColumn("_end", F.col("_start") + F.col("_take") % total)
    first, wrapped = _overlap(F.col("_start"), F.col("_end")), _overlap(F.lit(0), F.col("_end") - F.col("_words"))
    cut_from = F.greatest(F.lit(0), F.col("_start") - F.col("_from"))
    return spread.select(
        key, source, "size", "source_size", "target", F.col("passes").cast("int").alias("passes"),
        F.when(first > 0, cut_from).otherwise(0).cast("long").alias("cut_from"),
        F.when(first > 0, cut_from + first).otherwise(0).cast("long").alias("cut_to"),
        wrapped.cast("long").alias("wrap_to"),
        (F.col("passes") * F.col("size") + first + wrapped).cast("long").alias("taken"))


def _word_range(texts: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
    out = []
    for text, a, b in zip(texts, low, high):
        spans = [m.span() for m in re.finditer(WORD, text)]
        out.append(text[spans[a][0]:spans[b - 1][1]])
    return pd.Series(out, dtype=object)


def apply_mix(docs: DataFrame, mix: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mixed collection, with the columns of ``docs``.

    A document appears once for each whole pass and once for each word range
    taken besides; documents of which nothing is taken go.
    """
    part = F.struct(F.lit(0).cast("long").alias("low"), F.col("size").alias("high"))
    cut = F.struct(F.col("cut_from").alias("low"), F.col("cut_to").alias("high"))
    wrap = F.struct(F.lit(0).cast("long").alias("low"), F.col("wrap_to").alias("high"))
    ranges = F.filter(F.concat(F.array_repeat(part, F.col("passes")), F.array(cut, wrap)),
                      lambda r: r["high"] > r["low"])
    own = "_taken"
    while own in docs.columns:
        own += "_"
    taken = mix.dropDuplicates([key]).where(F.col("taken") > 0).select(F.col(key), "size", F.explode(ranges).alias("range"))
    rows = docs.join(taken.select(key, F.struct("size", "range.low", "range.high").alias(own)), key)
    whole = (F.col(f"{own}.low") == 0) & (F.col(f"{own}.high") == F.col(f"{own}.size"))
    cut = F.pandas_udf(_word_range, "string")(text, f"{own}.low", f"{own}.high")
    return rows.where(whole).unionByName(rows.where(~whole).withColumn(text, cut)).select(*docs.columns)
