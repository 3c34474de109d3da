"""Supplier decision features and rule-based recommended actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum
from spendlens.params import DEFAULT, Params

SUPPLIER = ["supplier_id", "supplier_name"]
ACTIONS = ["REPLACE", "NEGOTIATE", "CONSOLIDATE", "RETAIN", "MONITOR"]

FEATURE_COLUMNS = [
    "supplier_id", "supplier_name", "spend", "spi", "performance_tier", "cost_score",
    "delivery_score", "quality_score", "compliance_score", "leadtime_score", "otd_rate",
    "defect_rate", "on_contract_rate", "weighted_price_premium", "weighted_price_index",
    "persistent_premium", "composite_risk", "risk_band", "max_category_share",
    "primary_risk_driver", "savings_base", "primary_lever", "primary_category",
    "primary_cat_n_suppliers",
]


def supplier_savings(reg: DataFrame) -> DataFrame:
    """Base savings per supplier and the lever of its largest register row."""
    return reg.groupBy("supplier_id").agg(
        exact_sum("savings_base").cast("double").alias("savings_base"),
        F.min_by("lever", F.struct((-F.col("savings_base")).alias("neg"), F.col("lever")))
        .alias("primary_lever"))


def primary_category(L: DataFrame) -> DataFrame:
    """Each supplier's top category by spend and that category's supplier count."""
    pairs = L.groupBy("supplier_id", "category").agg(exact_sum("line_spend").alias("s"))
    top = pairs.groupBy("supplier_id").agg(
        F.min_by("category", F.struct((-F.col("s")).alias("neg"), F.col("category")))
        .alias("primary_category"))
    counts = L.groupBy("category").agg(F.count_distinct("supplier_id").alias("primary_cat_n_suppliers"))
    return top.join(counts, top.primary_category == counts.category, "left").drop("category")


def supplier_features(L: DataFrame, scorecard: DataFrame, spp: DataFrame, risk: DataFrame,
                      reg: DataFrame) -> DataFrame:
    """One decision row per scorecard supplier; ``L`` may be the ledger or its ``supplier_categories`` table."""
    price = spp.select(*SUPPLIER, "weighted_price_index", "persistent_premium")
    rk = risk.select(*SUPPLIER, "composite_risk", "risk_band", "max_category_share",
                     "primary_risk_driver")
    df = (scorecard.join(price, SUPPLIER, "left")
          .join(rk, SUPPLIER, "left")
          .join(supplier_savings(reg), "supplier_id", "left")
          .join(primary_category(L), "supplier_id", "left"))
    return df.withColumns({
        "savings_base": F.coalesce(F.col("savings_base"), F.lit(0.0)),
        "weighted_price_premium": F.coalesce(F.col("weighted_price_premium"), F.lit(0.0)),
    }).select(*FEATURE_COLUMNS)


def _whole(c: Column) -> Column:
    return F.format_string("%.0f", F.rint(c))


def supplier_recommendations(features: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """First matching rule gives the action and its reason.

    *High* and *low* SPI are the interpolated percentiles over all
    suppliers, shipped as one scalar.
    """
    p = params
    cuts = features.agg(F.percentile("spi", [p.high_spi_percentile, p.low_spi_percentile])).scalar()
    f = features.withColumn("_cuts", cuts)
    spi, prem = F.col("spi"), F.col("weighted_price_premium")
    high = F.coalesce(spi >= F.col("_cuts")[0], F.lit(False))
    low = F.coalesce(spi <= F.col("_cuts")[1], F.lit(False))
    expensive = F.coalesce(prem > p.expensive_premium, F.lit(False))
    risky = F.coalesce(F.col("risk_band").isin("HIGH", "CRITICAL"), F.lit(False))
    quality, delivery = F.col("quality_score"), F.col("delivery_score")
    share = F.coalesce(F.col("max_category_share"), F.lit(0.0))
    pct = _whole(100 * prem)
    rules = [
        (F.col("risk_band") == "CRITICAL", "REPLACE",
         F.concat(F.lit("Critical risk (score "), _whole(F.col("composite_risk")),
                  F.lit(", mainly "), F.coalesce(F.col("primary_risk_driver"), F.lit("unknown")),
                  F.lit("): move volume to an alternative supplier"))),
        ((quality < p.replace_quality_below) & (delivery < p.replace_delivery_below) & expensive,
         "REPLACE", F.lit("Poor quality and delivery at a price premium: source elsewhere")),
        (low & expensive & risky, "REPLACE",
         F.lit("Weak performance, premium pricing and high risk: source elsewhere")),
        (expensive & ~low, "NEGOTIATE",
         F.concat(F.lit("Prices "), pct, F.lit("% above peer reference: renegotiate rates"))),
        (expensive & low, "NEGOTIATE",
         F.concat(F.lit("Prices "), pct,
                  F.lit("% above peer reference and weak performance: renegotiate with improvement terms"))),
        ((F.coalesce(F.col("primary_cat_n_suppliers") >= p.consolidate_min_suppliers, F.lit(False)))
         & (share < p.consolidate_max_share) & F.coalesce(quality >= p.consolidate_quality_min, F.lit(False)),
         "CONSOLIDATE",
         F.concat(F.lit("Small share in a category with "), F.col("primary_cat_n_suppliers").cast("string"),
                  F.lit(" suppliers: consolidate volume with fewer suppliers"))),
        (high & F.coalesce(prem < p.competitive_premium, F.lit(False)) & ~risky, "RETAIN",
         F.lit("Strong performance at competitive prices: retain and deepen the relationship")),
    ]
    action = F.lit("MONITOR")
    reason = F.lit("No rule triggered: keep under regular review")
    for cond, act, why in reversed(rules):
        cond = F.coalesce(cond, F.lit(False))
        action = F.when(cond, F.lit(act)).otherwise(action)
        reason = F.when(cond, why).otherwise(reason)
    return f.select(*FEATURE_COLUMNS, action.alias("recommendation"),
                    reason.alias("recommendation_reason"))


def recommendation_summary(recs: DataFrame) -> DataFrame:
    return recs.groupBy("recommendation").agg(
        F.count(F.lit(1)).alias("suppliers"),
        exact_sum("spend").cast("double").alias("spend"),
        exact_sum("savings_base").cast("double").alias("modeled_savings_base"))


def recommendation_kpis(recs: DataFrame) -> DataFrame:
    rec = F.col("recommendation")

    def spend_of(action: str, col: str = "spend") -> Column:
        return F.coalesce(exact_sum(F.when(rec == action, F.col(col))), F.lit(0)).cast("double")

    return recs.agg(
        *[F.count_if(rec == a).alias(f"n_{a.lower()}") for a in ACTIONS],
        spend_of("REPLACE").alias("spend_flagged_replace"),
        spend_of("NEGOTIATE").alias("spend_flagged_negotiate"),
        spend_of("NEGOTIATE", "savings_base").alias("savings_in_negotiate"))
