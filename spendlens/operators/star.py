"""Reporting star schema (one fact, four dimensions) and its measures.

The measures are the slice-and-dice questions a BI model asks of the star:
spend and rates for any grouping and filter, cumulative spend share and
spend with high-risk suppliers.  Dimensions are keyed and small relative
to the fact, so adaptive execution broadcasts them when their measured
size allows and shuffles otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, ratio, sum_money
from spendlens.functions.running import with_sum_of_larger

FACT_COLUMNS = [
    "po_line_id", "po_id", "supplier_id", "category", "business_unit", "item", "order_date",
    "quantity", "unit_price", "line_spend", "payment_terms", "contract_status", "on_time",
    "is_defect", "delay_days", "lead_time_days",
]


def date_key(c: Column) -> Column:
    return F.date_format(c, "yyyyMMdd").cast("int")


def fact_po_lines(L: DataFrame) -> DataFrame:
    return L.select(*FACT_COLUMNS, date_key(F.col("order_date")).alias("date_key"))


def supplier_home_country(L: DataFrame) -> DataFrame:
    """Most frequent non-null country on each supplier's lines, ties to the smallest."""
    counts = (L.where(F.col("supplier_country").isNotNull())
              .groupBy("supplier_id", "supplier_country").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("supplier_id").agg(
        F.min_by("supplier_country", F.struct((-F.col("n")).alias("neg"), F.col("supplier_country")))
        .alias("supplier_country"))


def dim_supplier(L: DataFrame, scorecard: DataFrame, risk: DataFrame, recs: DataFrame,
                 spp: DataFrame) -> DataFrame:
    sc = scorecard.select("supplier_id", "supplier_name", "spend", "spi", "performance_tier",
                          "cost_score", "delivery_score", "quality_score", "compliance_score",
                          "leadtime_score", "otd_rate", "defect_rate", "on_contract_rate")
    rk = risk.select("supplier_id", "composite_risk", "risk_band", "primary_risk_driver")
    rc = recs.select("supplier_id", "recommendation", "recommendation_reason", "primary_category")
    pp = spp.select("supplier_id", "weighted_price_premium", "weighted_price_index")
    return (sc.join(rk, "supplier_id", "left").join(rc, "supplier_id", "left")
            .join(pp, "supplier_id", "left").join(supplier_home_country(L), "supplier_id", "left"))


def dim_category(L: DataFrame, dispersion: DataFrame) -> DataFrame:
    base = L.groupBy("category").agg(
        sum_money("line_spend").alias("total_spend"),
        F.count_distinct("supplier_id").alias("suppliers"),
        F.count(F.lit(1)).alias("lines"))
    return base.join(dispersion, "category", "left").select(
        "category", "total_spend", "suppliers", "lines", "mean_price_cv", "max_price_cv",
        "benchmarkable_groups", "weighted_price_premium")


def dim_business_unit(L: DataFrame) -> DataFrame:
    return L.groupBy("business_unit").agg(
        sum_money("line_spend").alias("total_spend"),
        F.count_distinct("supplier_id").alias("suppliers"))


def dim_date(L: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date."""
    bounds = L.agg(F.struct(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))).scalar()
    days = (L.sparkSession.range(1)
            .select(F.explode(F.sequence(bounds["lo"], bounds["hi"], F.expr("INTERVAL 1 DAY")))
                    .alias("order_date")))
    d = F.col("order_date")
    return days.select(
        "order_date",
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.date_format(d, "yyyy-MM").alias("month"),
        F.date_format(d, "MMM yyyy").alias("month_name"))


@dataclass(frozen=True)
class StarSchema:
    """The fact table and those dimensions that a question needs."""

    fact: DataFrame
    supplier: DataFrame | None = None
    category: DataFrame | None = None
    business_unit: DataFrame | None = None
    date: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        tables = {
            "fact_po_lines": self.fact,
            "dim_supplier": self.supplier,
            "dim_category": self.category,
            "dim_business_unit": self.business_unit,
            "dim_date": self.date,
        }
        return {name: table for name, table in tables.items() if table is not None}

    def slice(self, needed: list[str]) -> DataFrame:
        """The fact joined only to the dimensions that hold ``needed`` columns."""
        df = self.fact
        have = set(df.columns)
        for dim, key in ((self.supplier, "supplier_id"), (self.category, "category"),
                         (self.business_unit, "business_unit"), (self.date, "date_key")):
            extra = [c for c in needed if c not in have and c in dim.columns] if dim is not None else []
            if extra:
                df = df.join(dim.select(key, *extra), key, "left")
                have |= set(extra)
        missing = [c for c in needed if c not in have]
        if missing:
            raise ValueError(f"no star column named {missing}")
        return df


def _filtered(star: StarSchema, needed: list[str], where: Column | None, where_columns: list[str]):
    df = star.slice(needed + where_columns)
    return df.where(where) if where is not None else df


def star_measures(star: StarSchema, by: list[str] | None = None, where: Column | None = None,
                  where_columns: list[str] | None = None) -> DataFrame:
    """Spend, on-contract spend, compliance, on-time and defect rates and
    supplier count per value of ``by`` over fact rows passing ``where``.

    ``where_columns`` names dimension columns the filter uses.
    """
    by = by or ["business_unit"]
    df = _filtered(star, by, where, where_columns or [])
    on = F.col("contract_status") == "On-Contract"
    n = F.count(F.lit(1))
    g = df.groupBy(*by).agg(
        exact_sum("line_spend").alias("_t"),
        F.coalesce(exact_sum(F.when(on, F.col("line_spend"))), F.lit(0)).alias("_on"),
        ratio(F.count_if("on_time"), n).alias("on_time_rate"),
        ratio(F.count_if("is_defect"), n).alias("defect_rate"),
        F.count_distinct("supplier_id").alias("supplier_count"))
    return g.select(*by, F.col("_t").cast("double").alias("total_spend"),
                    F.col("_on").cast("double").alias("on_contract_spend"),
                    ratio(F.col("_on"), F.col("_t")).alias("compliance"),
                    "on_time_rate", "defect_rate", "supplier_count")


def cumulative_spend_share(star: StarSchema, where: Column | None = None,
                           where_columns: list[str] | None = None) -> DataFrame:
    """Per supplier: share of selected spend held by suppliers at least as large."""
    df = _filtered(star, ["supplier_id"], where, where_columns or [])
    s = df.groupBy("supplier_id").agg(exact_sum("line_spend").alias("_s"))
    s = with_sum_of_larger(s, "_s", "_larger", name="supplier-spend")
    total = s.agg(F.sum("_s")).scalar()
    return s.select("supplier_id", F.col("_s").cast("double").alias("spend"),
                    ratio(F.col("_larger"), total).alias("cumulative_spend_share"))


def spend_at_risk(star: StarSchema, by: list[str] | None = None) -> DataFrame:
    """Total spend and spend with HIGH or CRITICAL suppliers per value of ``by``."""
    by = by or ["category"]
    df = star.slice(by + ["risk_band"])
    risky = F.col("risk_band").isin("HIGH", "CRITICAL")
    return df.groupBy(*by).agg(
        sum_money("line_spend").alias("total_spend"),
        F.coalesce(exact_sum(F.when(risky, F.col("line_spend"))), F.lit(0)).cast("double").alias("spend_at_risk"))
