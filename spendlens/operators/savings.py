"""Cost-savings register, payment-terms value and savings KPIs.

Four cost levers each group their qualifying lines by supplier and
category.  A line may earn several levers: a line priced above the
competitive and at most the reference price earns both the consolidation
gap and the demand discount, so lever totals are not disjoint.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, money, ratio, round_even, sum_money
from spendlens.params import DEFAULT, Params
from spendlens.session import cut_lineage

GROUP = ["supplier_id", "supplier_name", "category"]
COST_LEVERS = ["price", "compliance", "consolidation", "demand"]
REGISTER_COLUMNS = GROUP + ["current_spend", "gross_gap", "lines", "lever"]


def _lever_rows(lines: DataFrame, gap: Column) -> DataFrame:
    return lines.groupBy(*GROUP, "lever").agg(
        sum_money("line_spend").alias("current_spend"),
        sum_money(gap).alias("gross_gap"),
        F.count(F.lit(1)).alias("lines"),
    )


def _price_condition(threshold: Column | float) -> Column:
    return F.col("unit_price") > F.col("reference_price") * (1 + threshold)


def _price_gap() -> Column:
    return (F.col("unit_price") - F.col("reference_price")) * F.col("quantity")


def contract_compliance(MLd: DataFrame) -> DataFrame:
    return _lever_rows(MLd.where(F.col("maverick_premium_value") > 0).withColumn("lever", F.lit("compliance")),
                       F.col("maverick_premium_value"))


def benchmark_levers(L: DataFrame, BLd: DataFrame, levers: Iterable[str], threshold: float,
                     params: Params = DEFAULT) -> DataFrame:
    """The price, consolidation and demand levers, as far as they are in ``levers``.

    Each line is read once and marked with the levers it earns, then all are added up together.
    """
    price, reference, competitive = F.col("unit_price"), F.col("reference_price"), F.col("competitive_price")
    earned = []

    def earns(lever: str, condition: Column, gap: Column) -> None:
        if lever in levers:
            earned.append(F.when(condition, F.struct(F.lit(lever).alias("lever"), gap.alias("_gap"))))

    earns("price", (F.col("contract_status") == "On-Contract") & _price_condition(F.lit(threshold)), _price_gap())
    shifted = F.greatest(reference - competitive, F.lit(0.0)) * F.col("quantity") * params.shiftable_share
    earns("consolidation", (F.col("group_suppliers") >= params.consolidation_min_suppliers)
          & (price > competitive) & (shifted > 0), shifted)
    if "demand" in levers:
        BLd = BLd.join(_shared_items(L, params).withColumn("_shared", F.lit(True)), "item", "left")
        earns("demand", F.col("_shared") & (price <= reference), F.col("line_spend") * params.demand_discount)
    lines = BLd.select(*GROUP, "line_spend", F.inline(F.array(*earned))).where("lever is not null")
    return _lever_rows(lines, F.col("_gap"))


def _shared_items(L: DataFrame, params: Params) -> DataFrame:
    """Items bought by several units, stored: their measured size then spares the lines a shuffle by item."""
    return cut_lineage(L.groupBy("item").agg(F.count_distinct("business_unit").alias("units"))
                       .where(F.col("units") >= params.demand_min_units).select("item"), "shared-items")


def demand_aggregation(L: DataFrame, BLd: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Benchmark lines at or below reference of items bought by several units."""
    return benchmark_levers(L, BLd, ["demand"], params.price_threshold, params)


def _floor(reg: DataFrame, params: Params) -> DataFrame:
    return reg.where(F.col("gross_gap") >= params.materiality_floor)


def cost_register(L: DataFrame, BLd: DataFrame, MLd: DataFrame, params: Params = DEFAULT,
                  threshold: float | None = None, levers: Iterable[str] | None = None) -> DataFrame:
    """Opportunity rows per supplier, category and lever above the floor."""
    threshold = params.price_threshold if threshold is None else threshold
    levers = list(COST_LEVERS if levers is None else levers)
    unknown = set(levers) - set(COST_LEVERS)
    if unknown:
        raise ValueError(f"unknown cost levers {sorted(unknown)}")
    parts = []
    if set(levers) - {"compliance"}:
        parts.append(benchmark_levers(L, BLd, levers, threshold, params))
    if "compliance" in levers:
        parts.append(contract_compliance(MLd))
    if not parts:
        schema = "supplier_id string, supplier_name string, category string, current_spend double, " \
                 "gross_gap double, lines bigint, lever string"
        return L.sparkSession.createDataFrame([], schema)
    reg = parts[0]
    for p in parts[1:]:
        reg = reg.unionByName(p)
    return _floor(reg, params).select(*REGISTER_COLUMNS)


def with_capture(reg: DataFrame, params: Params = DEFAULT) -> DataFrame:
    c, b, a = params.capture_rates
    return reg.withColumns({
        "savings_conservative": F.col("gross_gap") * c,
        "savings_base": F.col("gross_gap") * b,
        "savings_aggressive": F.col("gross_gap") * a,
    })


def savings_register(L: DataFrame, BLd: DataFrame, MLd: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """All four levers at the default threshold with savings at three capture rates."""
    return with_capture(cost_register(L, BLd, MLd, params), params)


def savings_by_lever(reg: DataFrame) -> DataFrame:
    return reg.groupBy("lever").agg(
        F.count(F.lit(1)).alias("opportunities"),
        *[sum_money(c).alias(c) for c in
          ("current_spend", "gross_gap", "savings_conservative", "savings_base", "savings_aggressive")])


def analysis_years(L: DataFrame) -> Column:
    """``(latest - earliest order date) / 365.25`` as a scalar; null when 0."""
    days = L.agg(F.datediff(F.max("order_date"), F.min("order_date")).alias("d")).scalar()
    return F.when(days != 0, days / 365.25)


def payment_terms_opportunity(L: DataFrame, payment_terms: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Working capital released by moving short terms to the target days, plus
    the early-payment discount value; annual figures use ``analysis_years``."""
    years = analysis_years(L)
    spend = L.groupBy("payment_terms").agg(exact_sum("line_spend").alias("s"))
    terms = F.broadcast(payment_terms.select(F.col("terms_code").alias("payment_terms"), "net_days"))
    short = spend.join(terms, "payment_terms").where(F.col("net_days") < params.target_dpo_days)
    annual = ratio(F.col("s"), years)
    released = annual * F.col("extra_days") / 365
    dpo = (short.withColumn("extra_days", (params.target_dpo_days - F.col("net_days")).cast("int"))
           .select(F.lit("dpo_extension").alias("lever"), "payment_terms",
                   annual.alias("annual_spend"), "extra_days",
                   released.alias("working_capital_released"),
                   (released * params.wacc).alias("annual_value")))
    early_spend = L.where(F.col("payment_terms") == params.early_pay_term).agg(
        F.coalesce(exact_sum("line_spend"), F.lit(0))).scalar()
    early_annual = ratio(early_spend, years)
    early = L.sparkSession.range(1).select(
        F.lit("early_pay_discount").alias("lever"),
        F.lit(params.early_pay_term).alias("payment_terms"),
        early_annual.alias("annual_spend"),
        F.lit(0).alias("extra_days"),
        F.lit(0.0).alias("working_capital_released"),
        (early_annual * params.early_pay_discount * params.early_pay_capture).alias("annual_value"))
    return dpo.unionByName(early)


def savings_kpis(L: DataFrame, reg: DataFrame, pto: DataFrame) -> DataFrame:
    years = analysis_years(L)
    total = L.agg(sum_money("line_spend")).scalar()
    sums = reg.agg(*[F.coalesce(sum_money(c), F.lit(0.0)).alias(c) for c in
                     ("gross_gap", "savings_conservative", "savings_base", "savings_aggressive")])
    base = sums.select("savings_base").scalar()
    return L.sparkSession.range(1).select(
        round_even(years, 2).alias("analyzed_years"),
        total.alias("total_spend"),
        sums.select("gross_gap").scalar().alias("cost_savings_gross_gap"),
        sums.select("savings_conservative").scalar().alias("cost_savings_conservative"),
        base.alias("cost_savings_base"),
        sums.select("savings_aggressive").scalar().alias("cost_savings_aggressive"),
        round_even(ratio(100 * base, total), 2).alias("cost_savings_base_pct_of_spend"),
        ratio(base, years).alias("cost_savings_base_annualized"),
        pto.agg(F.sum("annual_value")).scalar().alias("payment_terms_annual_value"),
        reg.agg(F.count(F.lit(1))).scalar().alias("n_opportunities"),
        reg.agg(F.count_distinct("supplier_id")).scalar().alias("n_suppliers_with_opportunity"),
    )


def price_register_by_threshold(BLd: DataFrame, thresholds: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Price-lever register rows for every ``premium_threshold`` in ``thresholds``.

    A line that clears threshold t clears every smaller one, so each line is
    tagged once with how many of the sorted thresholds it clears, lines are
    aggregated per (supplier, category, count), and only those aggregates
    are expanded to the thresholds they reach.  Work stays linear in lines
    however many thresholds are asked for.
    """
    ts = thresholds.agg(F.array_sort(F.collect_set("premium_threshold"))).scalar()
    on = (BLd.where(F.col("contract_status") == "On-Contract")
          .withColumn("_ts", ts)
          .withColumn("_k", F.size(F.filter("_ts", lambda t: _price_condition(t))))
          .where(F.col("_k") > 0))
    agg = on.groupBy(*GROUP, "_k").agg(
        exact_sum("line_spend").alias("_s"),
        exact_sum(_price_gap()).alias("_g"),
        F.count(F.lit(1)).alias("_n"),
        F.max("_ts").alias("_ts"))
    expanded = agg.select(*GROUP, "_s", "_g", "_n", "_ts",
                          F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_j"))
    reg = expanded.groupBy(*GROUP, "_j").agg(
        F.sum("_s").cast("double").alias("current_spend"),
        F.sum("_g").cast("double").alias("gross_gap"),
        F.sum("_n").alias("lines"),
        F.max(F.element_at("_ts", F.col("_j") + 1)).alias("premium_threshold"))
    return _floor(reg, params).select(*REGISTER_COLUMNS[:-1], F.lit("price").alias("lever"),
                                      "premium_threshold")


#: The levers that the SQL layer also measures, by its names.
SQL_LEVERS = {"price": "price_negotiation", "compliance": "contract_compliance", "consolidation": "supplier_consolidation"}


def savings_reconciliation(sql_gaps: DataFrame, L: DataFrame, BLd: DataFrame, MLd: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The SQL layer's gap per lever (``lever``, ``sql_gap``) against the register's.

    ``below_floor`` is what the register drops as immaterial.  The rest,
    ``unexplained``, comes from lines without a supplier country.
    """
    every = cost_register(L, BLd, MLd, dataclasses.replace(params, materiality_floor=float("-inf")), levers=list(SQL_LEVERS))
    name = F.element_at(F.create_map(*[F.lit(x) for pair in SQL_LEVERS.items() for x in pair]), F.col("lever"))
    material, gap = F.col("gross_gap") >= params.materiality_floor, money("gross_gap")
    register = every.groupBy(name.alias("lever")).agg(
        F.sum(F.when(material, gap)).cast("double").alias("register_gap"), F.sum(F.when(~material, gap)).cast("double").alias("below_floor"))
    joined = sql_gaps.join(register, "lever", "left").fillna(0.0, ["register_gap", "below_floor"])
    return joined.select("lever", "sql_gap", "register_gap", "below_floor",
                         round_even(F.col("sql_gap") - F.col("register_gap") - F.col("below_floor"), 0).alias("unexplained"))
