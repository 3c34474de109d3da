"""How spend, prices and sources move over time.

Comparisons with an earlier period need no window: each aggregated row also
counts as the base of the period that looks back to it, and one more
aggregation brings both together.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, ratio, sum_money
from spendlens.operators.benchmark import PEER, benchmark_reference, peer_sources, supplier_item_premium
from spendlens.params import DEFAULT, Params
from spendlens.session import cut_lineage

SUPPLIER = ["supplier_id", "supplier_name"]
LATE_DAYS = 30
SAVINGS_CUTOFF = datetime.date(2025, 1, 1)


def _quarter() -> Column:
    """The order date's quarter counted from year 0, so that neighbours differ by one."""
    return (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("quarter")


def _quarter_name(number: str) -> Column:
    n = F.col(number)
    return F.concat(F.floor(n / 4).cast("string"), F.lit("Q"), (n % 4 + 1).cast("string"))


def _with_base(periods: DataFrame, keys: list[str], values: list[str], back: int) -> DataFrame:
    """Each row's ``values`` beside those ``back`` quarters earlier (``base_*``), null where there are none."""
    now = periods.select(*keys, "quarter", *values, *[F.lit(None).cast(periods.schema[v].dataType).alias(f"base_{v}") for v in values])
    base = periods.select(*keys, (F.col("quarter") + back).alias("quarter"),
                          *[F.lit(None).cast(periods.schema[v].dataType).alias(v) for v in values],
                          *[F.col(v).alias(f"base_{v}") for v in values])
    both = [*values, *[f"base_{v}" for v in values]]
    return now.unionByName(base).groupBy(*keys, "quarter").agg(*[F.max(v).alias(v) for v in both])


def supplier_spend_trend(L: DataFrame) -> DataFrame:
    """Spend and lines per supplier and quarter with the change from the quarter before.

    A supplier that falls silent has one more row, with no spend, in the
    quarter after its last lines.  The ledger's first quarter has no changes.
    """
    own = (L.where("order_date is not null").groupBy(*SUPPLIER, _quarter())
           .agg(exact_sum("line_spend").alias("spend"), F.count(F.lit(1)).alias("lines")))
    first, last = own.agg(F.min("quarter")).scalar(), own.agg(F.max("quarter")).scalar()
    rows = _with_base(own, SUPPLIER, ["spend", "lines"], 1).where(F.col("quarter") <= last).fillna(0)
    compared = lambda c: F.when(F.col("quarter") > first, c)
    change = F.col("spend") - F.col("base_spend")
    return rows.select(
        *SUPPLIER, _quarter_name("quarter").alias("order_quarter"), F.col("spend").cast("double").alias("spend"), "lines",
        compared(F.col("base_spend")).cast("double").alias("prev_spend"),
        compared(change).cast("double").alias("spend_change"),
        compared(F.col("lines") - F.col("base_lines")).alias("lines_change"),
        compared(ratio(100 * change, F.col("base_spend"))).alias("spend_change_pct"))


def late_landing_backfill(landed: DataFrame) -> DataFrame:
    """Per order month, the spend that landed more than ``LATE_DAYS`` days after its order.

    ``landed`` holds ``order_date``, ``order_month``, ``line_spend`` and
    ``loaded_at`` of clean ledger lines.
    """
    late = F.datediff(F.to_date("loaded_at"), F.col("order_date")) > LATE_DAYS
    months = landed.where("order_month is not null").groupBy("order_month").agg(
        sum_money("line_spend").alias("spend"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(sum_money(F.when(late, F.col("line_spend"))), F.lit(0.0)).alias("late_spend"),
        F.count_if(late).alias("late_lines"))
    return months.withColumn("late_pct", ratio(100 * F.col("late_spend"), F.col("spend")))


def item_price_trend(Lt: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Median price per peer group and quarter against the group's reference price.

    Both come from one table of how often each price was paid.
    """
    counts = Lt.groupBy(*PEER, "order_quarter", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    reference = counts.groupBy(*PEER).agg(
        F.percentile("unit_price", F.lit(params.reference_percentile), F.col("n")).alias("reference_price"))
    quarters = counts.where("order_quarter is not null").groupBy(*PEER, "order_quarter").agg(
        F.percentile("unit_price", F.lit(0.5), F.col("n")).alias("median_price"), F.sum("n").alias("n_txns"))
    return quarters.join(reference, PEER).select(
        *PEER, "order_quarter", "median_price", "n_txns", "reference_price",
        ratio(100 * F.col("median_price"), F.col("reference_price")).alias("price_index"))


def spend_change_bridge(Lt: DataFrame) -> DataFrame:
    """Each category's spend change from a year earlier, split into price, volume, new and lost items."""
    keys = ["category", *PEER]
    own = (Lt.where("order_date is not null").groupBy(*keys, _quarter())
           .agg(exact_sum("line_spend").alias("spend"), exact_sum("quantity").alias("quantity")))
    quarters = own.select("quarter").distinct()
    comparable = quarters.join(quarters.select((F.col("quarter") + 4).alias("quarter")), "quarter", "left_semi")
    rows = _with_base(own, keys, ["spend", "quantity"], 4).join(comparable, "quarter", "left_semi")
    spend, base = F.col("spend").cast("double"), F.col("base_spend").cast("double")
    price, base_price = ratio("spend", "quantity"), ratio("base_spend", "base_quantity")
    quantity, base_quantity = F.col("quantity").cast("double"), F.col("base_quantity").cast("double")
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0.0)).alias(name)
    return rows.groupBy("quarter", "category").agg(
        F.coalesce(sum_money("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(sum_money("base_spend"), F.lit(0.0)).alias("base_spend"),
        total((price - base_price) * quantity, "price_effect"),
        total((quantity - base_quantity) * base_price, "volume_effect"),
        total(F.when(base.isNull(), spend), "new_spend"),
        total(F.when(spend.isNull(), -base), "lost_spend"),
    ).select(_quarter_name("quarter").alias("order_quarter"), "category", "spend", "base_spend",
             "price_effect", "volume_effect", "new_spend", "lost_spend")


def realized_savings(Lt: DataFrame, cutoff: datetime.date = SAVINGS_CUTOFF, params: Params = DEFAULT) -> DataFrame:
    """How much of their premium before ``cutoff`` overpriced suppliers gave back after it.

    Either period is measured against its own reference prices, so a general
    price rise does not count.
    """
    def premiums(lines: DataFrame) -> DataFrame:
        sources = cut_lineage(peer_sources(lines), "period-sources")
        return supplier_item_premium(sources, cut_lineage(benchmark_reference(lines, params, sources), "period-prices"), params)

    keys = [*SUPPLIER, "category", *PEER]
    early = premiums(Lt.where(F.col("order_date") < F.lit(cutoff))).where("overpriced")
    late = premiums(Lt.where(F.col("order_date") >= F.lit(cutoff)))
    base = F.col("reference_price") * F.col("quantity")
    rows = late.join(early.select(*keys, F.col("price_premium").alias("early_premium")), keys)
    return (rows.groupBy(*SUPPLIER, "category")
            .agg(F.count(F.lit(1)).alias("tracked_groups"), sum_money("spend").alias("late_spend"),
                 F.sum(F.col("early_premium") * base).alias("modeled_gap"),
                 F.sum((F.col("early_premium") - F.col("price_premium")) * base).alias("realized_savings"))
            .withColumn("realized_capture", ratio("realized_savings", "modeled_gap")))


def replacement_sources(Lt: DataFrame, recommendations: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """For each supplier to replace and peer group it serves, the cheapest other source.

    ``sold`` are the ledger's ``peer_sources``, if the caller has them stored.
    A group keeps its cheapest source and the cheapest one of any other
    supplier id, so no supplier is paired with all others.
    """
    replace = recommendations.where("recommendation = 'REPLACE'").select(*SUPPLIER)
    own = cut_lineage((peer_sources(Lt) if sold is None else sold).groupBy(*SUPPLIER, *PEER).agg(
        F.sum("spend").cast("double").alias("spend"), F.sum("quantity").cast("double").alias("quantity"),
        ratio(F.sum("value"), F.sum("quantity")).alias("supplier_price")), "own-prices")
    sources = (own.join(replace, SUPPLIER, "left_anti").groupBy(*PEER, "supplier_id")
               .agg(F.min(F.struct("supplier_price", *SUPPLIER)).alias("best"), F.count(F.lit(1)).alias("own_sources")))
    first = sources.groupBy(*PEER).agg(F.min("best").alias("first"), F.sum("own_sources").alias("sources"))
    second = (sources.join(first, PEER).where("supplier_id <> first.supplier_id")
              .groupBy(*PEER).agg(F.min("best").alias("second")))
    best = F.when(F.col("first.supplier_id") != F.col("supplier_id"), F.col("first")).otherwise(F.col("second"))
    return (own.join(replace, SUPPLIER, "left_semi").join(first, PEER, "left").join(second, PEER, "left")
            .join(sources.select(*PEER, "supplier_id", "own_sources"), [*PEER, "supplier_id"], "left")
            .withColumn("alt", best)
            .select(*SUPPLIER, *PEER, "spend", "quantity", "supplier_price",
                    (F.coalesce("sources", F.lit(0)) - F.coalesce("own_sources", F.lit(0))).alias("alternatives"),
                    F.col("alt.supplier_id").alias("alt_supplier_id"), F.col("alt.supplier_name").alias("alt_supplier_name"),
                    F.col("alt.supplier_price").alias("alt_price"),
                    ((F.col("alt.supplier_price") - F.col("supplier_price")) * F.col("quantity")).alias("cost_change")))
