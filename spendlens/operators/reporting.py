"""Reporting tables: the shapes dashboards and action lists consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, money, sum_money
from spendlens.operators.risk import BANDS


def capture_increments(by_lever: DataFrame) -> DataFrame:
    return by_lever.select(
        "lever",
        F.col("savings_conservative").alias("conservative"),
        (F.col("savings_base") - F.col("savings_conservative")).alias("base_increment"),
        (F.col("savings_aggressive") - F.col("savings_base")).alias("aggressive_increment"))


def top_categories(by_category: DataFrame, n: int = 10) -> DataFrame:
    return by_category.orderBy(F.col("spend").desc(), F.col("category").asc()).limit(n)


def spi_histogram(scorecard: DataFrame, bins: int = 24) -> DataFrame:
    """Ranked suppliers per equal-width SPI bin on [0, 100]; 100 falls in the last bin."""
    ranked = scorecard.where(F.col("performance_tier") != "Unranked")
    b = F.least(F.floor(F.col("spi") * bins / 100) + 1, F.lit(bins)).cast("int")
    width = 100.0 / bins
    return ranked.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("suppliers")).select(
        "bin", ((F.col("bin") - 1) * width).alias("bin_low"), (F.col("bin") * width).alias("bin_high"),
        "suppliers")


def spend_by_tier(scorecard: DataFrame) -> DataFrame:
    return (scorecard.where(F.col("performance_tier").isin("A", "B", "C", "D"))
            .groupBy("performance_tier")
            .agg(F.count(F.lit(1)).alias("suppliers"), sum_money("spend").alias("spend")))


def savings_waterfall(by_lever: DataFrame) -> DataFrame:
    """Lever gaps in descending order with a running total, then a total row."""
    order = Window.orderBy(F.col("gross_gap").desc(), F.col("lever").asc())
    steps = by_lever.select(
        F.row_number().over(order).cast("int").alias("step"), "lever",
        F.col("gross_gap").alias("value"),
        F.sum(money("gross_gap")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        .cast("double").alias("running_total"))
    totals = by_lever.agg(F.struct(F.count(F.lit(1)).alias("n"),
                                   exact_sum("gross_gap").cast("double").alias("t"))).scalar()
    total = by_lever.sparkSession.range(1).select(
        (totals["n"] + 1).cast("int").alias("step"), F.lit("Total").alias("lever"),
        F.coalesce(totals["t"], F.lit(0.0)).alias("value"),
        F.coalesce(totals["t"], F.lit(0.0)).alias("running_total"))
    return steps.unionByName(total)


def top_opportunities(register: DataFrame, n: int = 20) -> DataFrame:
    return (register.orderBy(F.col("savings_base").desc(), "supplier_id", "category", "lever")
            .limit(n)
            .select("supplier_id", "supplier_name", "category", "lever", "current_spend",
                    "gross_gap", "savings_base"))


def opportunity_matrix(register: DataFrame, n: int = 18) -> DataFrame:
    """Gap per (top supplier, category), zero-filled, in long form.

    The top-n suppliers are paired with every category that any of them has.
    """
    totals = register.groupBy("supplier_name").agg(exact_sum("gross_gap").alias("_g"))
    top = totals.orderBy(F.col("_g").desc(), F.col("supplier_name").asc()).limit(n).select("supplier_name")
    gaps = (register.join(top, "supplier_name", "left_semi").groupBy("supplier_name", "category")
            .agg(exact_sum("gross_gap").cast("double").alias("gross_gap")))
    categories = gaps.agg(F.collect_set("category")).scalar()
    pairs = top.withColumn("_all", categories).select("supplier_name", F.explode("_all").alias("category"))
    return pairs.join(gaps, ["supplier_name", "category"], "left").fillna(0.0, subset=["gross_gap"])


def spend_by_risk_band(risk: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(b) for b in BANDS]), F.col("risk_band")).cast("int")
    return risk.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("suppliers"), sum_money("spend").alias("spend")
    ).select("risk_band", order.alias("band_order"), "suppliers", "spend")


def highest_risk_suppliers(risk: DataFrame, n: int = 12) -> DataFrame:
    return (risk.orderBy(F.col("composite_risk").desc(), F.col("supplier_id").asc()).limit(n)
            .select("supplier_id", "supplier_name", "composite_risk", "risk_band",
                    "primary_risk_driver", "spend"))


def thinly_sourced_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("n_suppliers") <= 2).orderBy(F.col("spend").desc())


def action_plan(recs: DataFrame, actions: tuple[str, ...] = ("REPLACE", "NEGOTIATE")) -> DataFrame:
    return (recs.where(F.col("recommendation").isin(list(actions)))
            .orderBy(F.col("spend").desc(), "supplier_id")
            .select("supplier_id", "supplier_name", "recommendation", "spend", "savings_base",
                    "risk_band", "recommendation_reason"))
