"""Spend breakdowns, Pareto rankings and Herfindahl concentration.

Money is summed exactly as decimals, so totals reconcile across breakdowns
and do not depend on partition order.  Global totals reach line or group
rows as scalar subqueries: Spark computes them once and ships a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, ratio, round_even, sum_money
from spendlens.functions.running import with_running_totals
from spendlens.params import DEFAULT, Params


def spend_kpis(L: DataFrame) -> DataFrame:
    """Headline totals, distinct counts and average PO, line and unit values.

    Suppliers, items and the like are counted from their combinations, and
    orders by themselves, so no line is copied once per distinct count.
    """
    dims = {"supplier_id": "supplier_count", "category": "category_count", "business_unit": "business_unit_count",
            "supplier_country": "country_count", "item": "item_count"}
    groups = L.groupBy(*dims).agg(
        exact_sum("line_spend").alias("spend"), exact_sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"),
        exact_sum(F.when(F.col("po_id").isNotNull(), F.col("line_spend"))).alias("po_spend"),
        exact_sum(F.col("unit_price") * F.col("quantity")).alias("priced"))
    orders = L.where("po_id is not null").select("po_id").distinct().agg(F.count(F.lit(1))).scalar()
    totals = groups.agg(
        *[F.sum(c).alias(c) for c in ("spend", "quantity", "po_spend", "priced")],
        F.coalesce(F.sum("lines"), F.lit(0)).alias("po_line_count"),
        *[F.count_distinct(c).alias(name) for c, name in dims.items()])
    return totals.withColumn("po_count", orders).select(
        F.col("spend").cast("double").alias("total_spend"), F.col("quantity").cast("double").alias("total_quantity"),
        "po_line_count", "po_count", *dims.values(),
        ratio("po_spend", "po_count").alias("avg_po_value"),
        ratio("spend", "po_line_count").alias("avg_line_value"),
        ratio("priced", "quantity").alias("spend_weighted_avg_unit_price"))


def spend_by(L: DataFrame, *keys: str) -> DataFrame:
    """Summed line spend per value of ``keys``; null keys form their own row."""
    return L.groupBy(*keys).agg(sum_money("line_spend").alias("spend"))


def spend_by_supplier(L: DataFrame) -> DataFrame:
    return L.groupBy("supplier_id", "supplier_name").agg(
        sum_money("line_spend").alias("spend"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("category").alias("categories"))


def spend_by_category(L: DataFrame) -> DataFrame:
    return spend_by(L, "category")


def spend_by_business_unit(L: DataFrame) -> DataFrame:
    return spend_by(L, "business_unit")


def spend_by_country(L: DataFrame) -> DataFrame:
    return spend_by(L.where(F.col("supplier_country").isNotNull()), "supplier_country")


def spend_by_item(L: DataFrame) -> DataFrame:
    return spend_by(L, "category", "item")


def spend_monthly(L: DataFrame) -> DataFrame:
    return spend_by(L.where(F.col("order_month").isNotNull()), "order_month")


def spend_quarterly(L: DataFrame) -> DataFrame:
    return spend_by(L.where(F.col("order_quarter").isNotNull()), "order_quarter")


def spend_monthly_by_category(L: DataFrame) -> DataFrame:
    return spend_by(L.where(F.col("order_month").isNotNull()), "order_month", "category")


def pareto(L: DataFrame, keys: list[str], params: Params = DEFAULT) -> DataFrame:
    """Pareto ranking by spend; ``within_80pct`` includes the crossing row."""
    groups = L.groupBy(*keys).agg(exact_sum("line_spend").alias("spend_dec"))
    ranked = with_running_totals(groups, [F.col("spend_dec").desc(), *[F.col(k).asc() for k in keys]],
                                 {"running_dec": "spend_dec"}, row_number="rank", name="pareto")
    total = ranked.agg(F.sum("spend_dec")).scalar()
    return ranked.select(
        *keys,
        F.col("spend_dec").cast("double").alias("spend"),
        ratio(F.col("spend_dec"), total).alias("share"),
        ratio(F.col("running_dec"), total).alias("cum_share"),
        F.col("rank").cast("int").alias("rank"),
        F.coalesce(ratio(F.col("running_dec") - F.col("spend_dec"), total) < params.pareto_threshold,
                   F.lit(True)).alias("within_80pct"),
    )


def pareto_supplier(L: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return pareto(L, ["supplier_id", "supplier_name"], params)


def pareto_category(L: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return pareto(L, ["category"], params)


def pareto_business_unit(L: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return pareto(L, ["business_unit"], params)


def _squared_share_sum(spend: Column, total: Column) -> Column:
    return F.sum(F.pow(ratio(spend, total), 2))


def hhi(L: DataFrame, keys: list[str]) -> Column:
    """Herfindahl index of spend shares over ``keys`` as a scalar column."""
    groups = L.groupBy(*keys).agg(exact_sum("line_spend").alias("s"))
    total = groups.agg(F.sum("s")).scalar()
    return groups.agg(_squared_share_sum(F.col("s"), total)).scalar()


def supplier_categories(L: DataFrame) -> DataFrame:
    """The ledger summed to a row per supplier and category, with its exact spend as ``line_spend``.

    Functions that only add up spend by supplier or category give the same
    results from this small table as from the ledger.
    """
    return L.groupBy("supplier_id", "supplier_name", "category").agg(exact_sum("line_spend").alias("line_spend"))


def supplier_category_spend(L: DataFrame) -> DataFrame:
    """Spend per (category, supplier) with the category total beside it.

    Totals are joined back, so a category's suppliers need not meet in one task.
    """
    pairs = L.groupBy("category", "supplier_id").agg(exact_sum("line_spend").alias("s"))
    totals = pairs.groupBy(F.col("category").alias("_category")).agg(F.sum("s").alias("category_total"))
    return pairs.join(totals, F.col("category").eqNullSafe(F.col("_category"))).drop("_category")


def category_supplier_concentration(L: DataFrame) -> DataFrame:
    """Supplier HHI and supplier count within each category."""
    return supplier_category_spend(L).groupBy("category").agg(
        _squared_share_sum(F.col("s"), F.col("category_total")).alias("supplier_hhi"),
        F.count_distinct("supplier_id").alias("n_suppliers"))


def concentration_kpis(L: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Suppliers and categories making up 80% of spend, HHIs and top-ten share."""
    sup = pareto_supplier(L, params)
    cat = pareto_category(L, params)
    n_sup = sup.agg(F.count_if("within_80pct")).scalar()
    n_ids = L.agg(F.count_distinct("supplier_id")).scalar()
    top10 = sup.where(F.col("rank") <= 10).agg(exact_sum("spend")).scalar()
    total = L.agg(exact_sum("line_spend")).scalar()
    spark = L.sparkSession
    return spark.range(1).select(
        n_sup.alias("suppliers_for_80pct_spend"),
        round_even(ratio(100.0 * n_sup, n_ids), 1).alias("suppliers_for_80pct_pct"),
        cat.agg(F.count_if("within_80pct")).scalar().alias("categories_for_80pct_spend"),
        round_even(hhi(L, ["supplier_id", "supplier_name"]), 4).alias("supplier_spend_hhi"),
        round_even(hhi(L, ["category"]), 4).alias("category_spend_hhi"),
        round_even(ratio(top10, total), 4).alias("top10_supplier_spend_share"),
    )
