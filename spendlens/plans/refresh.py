"""Keep a published clean ledger current without cleaning everything again.

The folder holds, as one version: the clean ledger by order year, the first
copies that failed a check (``set_aside``), the number of rows at each price of
each item (``item_prices``), and any rollups.  New rows are merged by line id:

* a copy with a smaller ``record_seq`` than the stored one takes its place;
* price counts add up, so each item's exact median and deviation follow without
  reading old rows, and lines that are outliers only now, or no longer, move;
* only order years in which a line changed are written again, and only the
  groups of a rollup that it touches are computed again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions import sum_money
from spendlens.operators import quality
from spendlens.params import DEFAULT, Params
from spendlens.session import cut_lineage
from spendlens.sources import versions
from spendlens.sources.ledger import LEDGER_COLUMNS, as_ledger

KEPT_COLUMNS = [*LEDGER_COLUMNS, "record_seq"]


@dataclass(frozen=True)
class Rollup:
    """Figures per value of ``key`` that are kept next to the ledger."""

    key: str
    compute: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Refresh:
    """What one merge did: the versions around it and the lines that left and entered the clean ledger."""

    before: versions.Version
    after: versions.Version
    removed: DataFrame
    added: DataFrame


def published_ledger(spark: SparkSession, folder: str, version: versions.Version | None = None) -> DataFrame:
    """The clean ledger in ``folder`` as its newest version, or the given one, has it."""
    version = version or versions.latest(spark, folder)
    if "clean_ledger" not in version.tables:
        raise FileNotFoundError(f"no ledger is published in {folder}")
    return version.tables["clean_ledger"].read(spark)


def merge_rows(raw: DataFrame, folder: str, through: int, params: Params = DEFAULT, price_check: bool = True,
               rollups: dict[str, Rollup] | None = None) -> Refresh:
    """Bring raw rows into the ledger in ``folder``, which may still be empty.

    ``through`` numbers the input (a batch or a trigger of a stream) and is
    stored with the result.  Rows may arrive in any order and repeat those
    merged before, but the price check counts each row that it is given.
    Without ``price_check`` only checks that need the row alone apply.
    """
    spark = raw.sparkSession
    old = versions.latest(spark, folder)
    copies = as_ledger(quality.first_copies(raw.select(*KEPT_COLUMNS))).select(*KEPT_COLUMNS)
    tables = dict(old.tables)

    if old.number:
        ledger, aside = old.tables["clean_ledger"].read(spark), old.tables["set_aside"].read(spark)
        copies = cut_lineage(copies, "new-copies")
        stored = ledger.select("po_line_id", "record_seq").unionByName(aside.select("po_line_id", "record_seq"))
        stored = stored.withColumnRenamed("record_seq", "old_seq").join(copies.select("po_line_id"), "po_line_id")
        copies = cut_lineage(copies.join(stored, "po_line_id", "left").where("old_seq IS NULL OR record_seq < old_seq"), "accepted-copies")
        replaced = copies.where("old_seq IS NOT NULL").select("po_line_id", F.lit(True).alias("replaced"))
        waiting = copies.drop("old_seq").unionByName(aside.join(replaced, "po_line_id", "left_anti"))
    else:
        ledger, replaced, waiting = None, None, copies

    stats = None
    if price_check:
        counts = quality.item_price_counts(as_ledger(raw.select(*KEPT_COLUMNS)))
        if old.number:
            counts = counts.unionByName(old.tables["item_prices"].read(spark)).groupBy("item", "unit_price").agg(F.sum("n").alias("n"))
        tables["item_prices"] = versions.store(counts, folder, "item_prices")
        stats = quality.stats_from_counts(tables["item_prices"].read(spark))

    def outlier(df: DataFrame) -> DataFrame:
        return (quality.flag_outliers(df, stats, params) if price_check else df.withColumn("extreme_unit_price_outlier", F.lit(False)))

    checks = quality.row_checks(params)
    failed = F.col("extreme_unit_price_outlier")
    for name in quality.ROW_ERROR_CHECKS:
        failed = failed | checks[name]
    judged = cut_lineage(outlier(waiting).select(*KEPT_COLUMNS, failed.alias("failed")), "judged-copies")
    added = quality.complete_lines(judged.where("NOT failed").drop("failed"))
    aside = judged.where("failed").select(*KEPT_COLUMNS)

    if ledger is None:
        removed = added.limit(0)
        tables["clean_ledger"] = versions.store(added, folder, "clean_ledger", by="order_year")
    else:
        leaving = outlier(ledger).join(replaced, "po_line_id", "left").where("replaced OR extreme_unit_price_outlier")
        leaving = cut_lineage(leaving.select(*quality.CLEAN_COLUMNS, "replaced"), "leaving-lines")
        removed = leaving.select(*quality.CLEAN_COLUMNS)
        aside = aside.unionByName(leaving.where("replaced IS NULL").select(*KEPT_COLUMNS))
        years = removed.select("order_year").unionByName(added.select("order_year")).distinct()
        touched = [str(r.order_year) if r.order_year is not None else "none" for r in years.collect()]
        staying = old.tables["clean_ledger"].read(spark, touched).join(removed.select("po_line_id"), "po_line_id", "left_anti")
        rewritten = versions.store(added.unionByName(staying), folder, "clean_ledger", by="order_year")
        untouched = {year: path for year, path in old.tables["clean_ledger"].parts.items() if year not in touched}
        tables["clean_ledger"] = versions.Table(rewritten.schema, untouched | rewritten.parts)
    tables["set_aside"] = versions.store(aside, folder, "set_aside")

    current = tables["clean_ledger"].read(spark)
    for name, rollup in (rollups or {}).items():
        if name in old.tables:
            groups = removed.select(rollup.key).unionByName(added.select(rollup.key)).distinct()
            fresh = rollup.compute(current.join(groups, rollup.key, "left_semi"))
            fresh = fresh.unionByName(old.tables[name].read(spark).join(groups, rollup.key, "left_anti"))
        else:
            fresh = rollup.compute(current)
        tables[name] = versions.store(fresh, folder, name)

    new = versions.Version(old.number + 1, through, tables)
    versions.switch(spark, folder, new)
    return Refresh(old, new, removed, added)


def refresh_ledger(raw: DataFrame, folder: str, params: Params = DEFAULT) -> Refresh | None:
    """Merge the batches of ``raw`` that came after the last one in ``folder``; None if there are none."""
    through = versions.latest(raw.sparkSession, folder).through
    rows = raw if through is None else raw.where(F.col("batch_id") > through)
    newest = rows.agg(F.max("batch_id")).first()[0]
    return None if newest is None else merge_rows(rows, folder, newest, params)


def month_changes(spark: SparkSession, before: DataFrame, after: DataFrame, done: Refresh | None) -> DataFrame:
    """How each order month's reported figures moved between two states of the ledger."""
    def figures(ledger: DataFrame, when: str) -> DataFrame:
        return ledger.where("order_month IS NOT NULL").groupBy("order_month").agg(
            sum_money("line_spend").alias(f"spend_{when}"), F.count(F.lit(1)).alias(f"lines_{when}"))

    months = figures(before, "before").join(figures(after, "after"), "order_month", "full")
    if done is None:
        months = months.withColumns({c: F.lit(0).cast("long") for c in ("lines_added", "lines_removed")})
    else:
        moves = done.added.select("po_line_id", "order_month", F.lit(1).alias("move")).unionByName(
            done.removed.select("po_line_id", "order_month", F.lit(-1).alias("move")))
        moves = moves.groupBy("order_month", "po_line_id").agg(F.sum("move").alias("move")).groupBy("order_month").agg(
            F.count_if(F.col("move") > 0).alias("lines_added"), F.count_if(F.col("move") < 0).alias("lines_removed"))
        months = months.join(moves, "order_month", "left")
    zero = {"spend_before": 0.0, "spend_after": 0.0, "lines_before": 0, "lines_after": 0, "lines_added": 0, "lines_removed": 0}
    return months.fillna(zero).select("order_month", *zero)
