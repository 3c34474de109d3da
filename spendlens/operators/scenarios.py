"""Savings scenarios: sets of levers, a premium threshold and a capture rate.

All scenarios are evaluated in one pass.  The threshold-independent levers
are registered once; the price lever is registered once per distinct
threshold (see ``price_register_by_threshold``).  Scenario-lever pairs come
from the small scenario table and meet the register in an equi-join on
``(lever, premium_threshold)``, so no line is paired with every scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, ratio, round_even, sum_money
from spendlens.operators.savings import (
    COST_LEVERS,
    REGISTER_COLUMNS,
    analysis_years,
    cost_register,
    price_register_by_threshold,
)
from spendlens.params import DEFAULT, Params

KEY = ["scenario", "premium_threshold"]


def _tradeoff():
    cap = F.col("capture_rate")
    return (F.when(cap <= 0.25, F.lit("Low delivery risk: price and contract levers only, "
                                      "little change for suppliers or buyers"))
            .when(cap <= 0.50, F.lit("Moderate risk: adds supplier consolidation, which needs "
                                     "qualification of the remaining suppliers"))
            .otherwise(F.lit("Higher risk: widest lever set and capture, including payment-term "
                             "changes that can strain smaller suppliers")))


def evaluate_scenarios(L: DataFrame, BLd: DataFrame, MLd: DataFrame, scenarios: DataFrame,
                       pto: DataFrame, params: Params = DEFAULT, register: DataFrame | None = None) -> DataFrame:
    """One row per ``(scenario, premium_threshold)`` of ``scenarios`` with its
    addressable spend, period and annual savings and payment-terms value.

    ``register`` is the ledger's savings register, if the caller has it stored.
    """
    fixed = (cost_register(L, BLd, MLd, params, levers=["compliance", "consolidation", "demand"]) if register is None
             else register.where(F.col("lever") != "price").select(*REGISTER_COLUMNS))
    fixed = fixed.withColumn("premium_threshold", F.lit(None).cast("double"))
    price = price_register_by_threshold(BLd, scenarios.select("premium_threshold"), params)
    reg = (fixed.unionByName(price)
           .withColumnRenamed("lever", "_lever").withColumnRenamed("premium_threshold", "_rt"))
    pairs = F.broadcast(
        scenarios.select(*KEY, F.explode(F.array_distinct("levers")).alias("lever"))
        .where(F.col("lever").isin(COST_LEVERS))
        .withColumn("_t", F.when(F.col("lever") == "price", F.col("premium_threshold"))))
    joined = pairs.join(reg, (F.col("lever") == F.col("_lever")) & F.col("_t").eqNullSafe(F.col("_rt")))
    per = joined.groupBy(*KEY).agg(
        sum_money("current_spend").alias("addressable_spend"),
        exact_sum("gross_gap").cast("double").alias("_gap"),
        F.count_distinct("supplier_id").alias("suppliers_affected"),
        F.count_distinct("category").alias("categories_affected"))
    years = analysis_years(L)
    total = L.agg(sum_money("line_spend")).scalar()
    payment = pto.agg(F.coalesce(F.sum("annual_value"), F.lit(0.0))).scalar()
    s = scenarios.join(per, KEY, "left")
    period = F.coalesce(F.col("_gap"), F.lit(0.0)) * F.col("capture_rate")
    annual = ratio(period, years)
    pay = F.when(F.array_contains("levers", "payment_terms"), payment).otherwise(F.lit(0.0))
    return s.select(
        "scenario", "levers", "capture_rate", "premium_threshold",
        F.coalesce(F.col("addressable_spend"), F.lit(0.0)).alias("addressable_spend"),
        period.alias("cost_savings_period"),
        annual.alias("cost_savings_annualized"),
        pay.alias("payment_terms_annual"),
        (annual + pay).alias("total_annual_value"),
        round_even(ratio(100 * period, total), 2).alias("savings_pct_of_spend"),
        F.coalesce(F.col("suppliers_affected"), F.lit(0)).alias("suppliers_affected"),
        F.coalesce(F.col("categories_affected"), F.lit(0)).alias("categories_affected"),
    )


def scenario_optimization(L: DataFrame, BLd: DataFrame, MLd: DataFrame, scenarios: DataFrame,
                          pto: DataFrame, params: Params = DEFAULT, register: DataFrame | None = None) -> DataFrame:
    ev = evaluate_scenarios(L, BLd, MLd, scenarios, pto, params, register)
    return ev.select(
        F.upper("scenario").alias("scenario"),
        F.array_join("levers", ", ").alias("levers"),
        "capture_rate", "premium_threshold", "addressable_spend", "cost_savings_period",
        "cost_savings_annualized", "payment_terms_annual", "total_annual_value",
        "savings_pct_of_spend", "suppliers_affected", "categories_affected",
        _tradeoff().alias("risk_tradeoff"))


def scenario_kpis(optimization: DataFrame) -> DataFrame:
    """Savings of the three default scenarios; fails unless they are ordered."""
    def pick(name: str, col: str):
        return F.max(F.when(F.col("scenario") == name, F.col(col)))

    g = optimization.agg(
        pick("CONSERVATIVE", "cost_savings_period").alias("conservative_savings"),
        pick("BASE", "cost_savings_period").alias("base_savings"),
        pick("AGGRESSIVE", "cost_savings_period").alias("aggressive_savings"),
        pick("BASE", "total_annual_value").alias("base_annual_value"),
        pick("AGGRESSIVE", "total_annual_value").alias("aggressive_annual_value"))
    ordered = ((F.col("conservative_savings") <= F.col("base_savings"))
               & (F.col("base_savings") <= F.col("aggressive_savings")))
    check = F.assert_true(F.coalesce(ordered, F.lit(False)),
                          "scenario savings are not ordered conservative <= base <= aggressive")
    return g.where(check.isNull()).select(
        "conservative_savings", "base_savings", "aggressive_savings", "base_annual_value",
        "aggressive_annual_value")


SWEEP_THRESHOLDS = [round(0.05 + 0.01 * i, 2) for i in range(16)]


def scenario_sweep(L: DataFrame, BLd: DataFrame, MLd: DataFrame, scenarios: DataFrame,
                   pto: DataFrame, params: Params = DEFAULT,
                   thresholds: list[float] | None = None) -> DataFrame:
    """Each scenario's levers and capture rate over a grid of thresholds."""
    grid = F.array(*[F.lit(float(t)) for t in (thresholds or SWEEP_THRESHOLDS)])
    stand_ins = scenarios.select("scenario", "levers", "capture_rate",
                                 F.explode(grid).alias("premium_threshold"))
    ev = evaluate_scenarios(L, BLd, MLd, stand_ins, pto, params)
    return ev.select(
        F.lower("scenario").alias("scenario"), "premium_threshold", "capture_rate",
        "addressable_spend", "cost_savings_period", "cost_savings_annualized",
        "payment_terms_annual", "total_annual_value")
