"""Negotiation priority: savings, spend, performance gap and negotiability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, ratio, round_even
from spendlens.functions.running import with_running_totals
from spendlens.params import DEFAULT, Params


def _bounds(df: DataFrame, cols: list[str]) -> Column:
    """Min and max of ``cols`` over ``df`` in one scalar subquery."""
    return df.agg(F.struct(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c)
                             for c in cols])).scalar()


def min_max(c: str, bounds: Column) -> Column:
    """``(x - min) / (max - min)``; 0 everywhere for a constant column."""
    lo, hi = bounds[c]["lo"], bounds[c]["hi"]
    return F.when(hi == lo, F.lit(0.0)).otherwise(ratio(F.col(c) - lo, hi - lo))


PRIORITY_COLUMNS = [
    "supplier_id", "supplier_name", "spend", "savings_base", "spi", "on_contract_rate",
    "max_category_share", "primary_cat_n_suppliers", "off_contract_share", "performance_gap",
    "negotiability", "priority_score", "priority_rank", "recommendation",
]


def negotiation_priority_detail(recs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Recommendation rows with the priority inputs, score and rank.

    Scaling bounds are two global aggregates shipped as scalars.
    """
    p = params
    med = recs.agg(F.median("spi")).scalar()
    base = recs.withColumns({
        "off_contract_share": 1 - F.coalesce(F.col("on_contract_rate"), F.lit(0.0)),
        "performance_gap": 100 - F.coalesce(F.col("spi"), med),
        "_cat_n": F.coalesce(F.col("primary_cat_n_suppliers"), F.lit(1)).cast("double"),
    })
    b1 = _bounds(base, ["_cat_n", "savings_base", "spend", "performance_gap"])
    raw_neg = 0.5 * F.col("off_contract_share") + 0.5 * min_max("_cat_n", b1)
    sole = F.coalesce(F.col("max_category_share"), F.lit(0.0)) >= p.sole_source_share
    scored = base.withColumn("negotiability", F.when(sole, raw_neg / 2).otherwise(raw_neg))
    b2 = _bounds(scored, ["negotiability"])
    ws, wsp, wg, wn = p.negotiation_weights
    score = 100 * (ws * min_max("savings_base", b1) + wsp * min_max("spend", b1)
                   + wg * min_max("performance_gap", b1) + wn * min_max("negotiability", b2))
    ranked = scored.withColumn("priority_score", round_even(score, 2)).drop("_cat_n")
    order = [F.col("priority_score").desc(), F.col("supplier_id").asc(), F.col("supplier_name").asc()]
    return (with_running_totals(ranked, order, row_number="priority_rank", name="priority-ranks")
            .withColumn("priority_rank", F.col("priority_rank").cast("int")))


def negotiation_priority(detail: DataFrame) -> DataFrame:
    return detail.select(*PRIORITY_COLUMNS)


def top_negotiation_targets(detail: DataFrame, n: int = 10) -> DataFrame:
    return detail.where(F.col("priority_rank") <= n).select(
        "priority_rank", "supplier_name",
        F.col("primary_category").alias("category"),
        F.col("spend").alias("current_spend"),
        F.col("weighted_price_index").alias("price_index_vs_benchmark"),
        F.col("weighted_price_premium").alias("price_premium"),
        F.col("savings_base").alias("modeled_savings_base"),
        F.col("otd_rate").alias("on_time_delivery_rate"),
        "quality_score",
        F.col("on_contract_rate").alias("contract_compliance_rate"),
        "risk_band",
        F.col("recommendation").alias("recommended_action"),
        "priority_score")


def negotiation_kpis(detail: DataFrame, n: int = 10) -> DataFrame:
    top = top_negotiation_targets(detail, n)
    spend = top.agg(F.coalesce(exact_sum("current_spend"), F.lit(0)).cast("double")).scalar()
    total = detail.agg(exact_sum("spend").cast("double")).scalar()
    return detail.sparkSession.range(1).select(
        F.lit(n).cast("int").alias("top_n"),
        spend.alias("top_targets_spend"),
        top.agg(F.coalesce(exact_sum("modeled_savings_base"), F.lit(0)).cast("double")).scalar()
        .alias("top_targets_modeled_savings"),
        round_even(ratio(100 * spend, total), 2).alias("top_targets_spend_share"))
