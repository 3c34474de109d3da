"""Supplier risk: delivery, quality, price volatility, concentration, trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import clip100, exact_sum, ratio, round_even, sum_money
from spendlens.operators.spend import supplier_category_spend
from spendlens.operators.benchmark import group_category
from spendlens.operators.scorecard import delivery_sums
from spendlens.params import DEFAULT, Params
from spendlens.session import cut_lineage

SUPPLIER = ["supplier_id", "supplier_name"]
DRIVERS = ["delivery", "quality", "price_volatility", "concentration", "trend"]
BANDS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def median_order_day(L: DataFrame) -> Column:
    """The median order date of the whole ledger in days since 1970, as a scalar."""
    days = L.where("order_date is not null").groupBy("order_date").agg(F.count(F.lit(1)).alias("n"))
    return days.agg(F.percentile(F.unix_date("order_date"), F.lit(0.5), F.col("n"))).scalar()


def risk_sums(L: DataFrame) -> list[Column]:
    """Late days, price moments and figures up to the median order date of a group of lines.

    With ``delivery_sums``, those of several groups add up to a supplier's risk.
    A line without order date falls in the later half.
    """
    early = F.coalesce(F.unix_date("order_date") <= median_order_day(L), F.lit(False))
    late_days = F.when(F.col("delay_days") > 0, F.col("delay_days"))
    return [
        F.count(late_days).alias("late_delays"),
        F.sum(late_days).alias("late_delay_sum"),
        F.avg("unit_price").alias("price_mean"),
        (F.var_pop("unit_price") * F.count("unit_price")).alias("price_squares"),
        F.count_if(early).alias("early_lines"),
        F.count_if(early & F.col("is_defect")).alias("early_defect_lines"),
        F.count(F.when(early, F.col("delay_days"))).alias("early_delays"),
        F.sum(F.when(early, F.col("delay_days"))).alias("early_delay_sum"),
    ]


def item_sources(L: DataFrame) -> DataFrame:
    """The ledger summed to a row per supplier and item with all that supplier risk needs, stored."""
    return cut_lineage(L.groupBy(*SUPPLIER, "item").agg(
        exact_sum("line_spend").alias("spend"), F.count(F.lit(1)).alias("lines"), *delivery_sums(), *risk_sums(L)), "risk-sources")


def delivery_profile(sources: DataFrame) -> DataFrame:
    lines = F.sum("lines")
    return sources.groupBy(*SUPPLIER).agg(
        F.sum("spend").cast("double").alias("spend"),
        lines.alias("lines"),
        (1 - ratio(F.sum("on_time_lines"), lines)).alias("late_rate"),
        F.coalesce(ratio(F.sum("late_delay_sum"), F.sum("late_delays")), F.lit(0.0)).alias("avg_late_delay"),
        ratio(F.sum("defect_lines"), lines).alias("defect_rate"),
    )


def price_volatility(sources: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Spend-weighted price CV over items with enough lines; per supplier.

    Squared deviations within each group are completed by those of the groups' means.
    """
    item = Window.partitionBy("supplier_id", "item")
    n, mean = F.col("lines"), F.col("price_mean")
    apart = F.pow(mean - F.col("mean"), 2) * n
    items = (sources.withColumn("mean", F.sum(mean * n).over(item) / F.sum(n).over(item))
             .groupBy("supplier_id", "item").agg(
                 F.sum(n).alias("n"),
                 F.any_value("mean").alias("mean"),
                 F.sqrt(F.sum(F.col("price_squares") + apart) / F.sum(n)).alias("sd"),
                 F.sum("spend").cast("double").alias("s"))
             .where((F.col("n") >= params.volatility_min_lines) & (F.col("mean") > 0)))
    return items.groupBy("supplier_id").agg(
        ratio(F.sum(ratio(F.col("sd"), F.col("mean")) * F.col("s")), F.sum("s")).alias("price_cv"))


def category_dependency(L: DataFrame) -> DataFrame:
    """Largest share a supplier holds of any category's spend."""
    return supplier_category_spend(L).groupBy("supplier_id").agg(
        F.max(ratio(F.col("s"), F.col("category_total"))).alias("max_category_share"))


def performance_trend(sources: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Later-half minus earlier-half defect and delay means per supplier, split at the median order date."""
    def halves(value: str, of: str) -> tuple[Column, Column]:
        all_values, early = F.sum(value), F.coalesce(F.sum(f"early_{value}"), F.lit(0))
        all_of, early_of = F.sum(of), F.sum(f"early_{of}")
        return ratio(early, early_of), ratio(all_values - early, all_of - early_of)

    (def_early, def_late), (del_early, del_late) = halves("defect_lines", "lines"), halves("delay_sum", "delays")
    n_early = F.sum("early_lines")
    enough = (n_early >= params.trend_min_lines) & (F.sum("lines") - n_early >= params.trend_min_lines)
    return sources.groupBy("supplier_id").agg(
        F.when(enough, F.coalesce(def_late - def_early, F.lit(0.0))).otherwise(0.0).alias("d_defect"),
        F.when(enough, F.coalesce(del_late - del_early, F.lit(0.0))).otherwise(0.0).alias("d_delay"),
    )


def _band(score: Column, params: Params) -> Column:
    low, mid, high = params.risk_bands
    return (F.when(score < low, "LOW").when(score < mid, "MEDIUM").when(score < high, "HIGH")
            .otherwise("CRITICAL"))


def supplier_risk(L: DataFrame, params: Params = DEFAULT, categories: DataFrame | None = None,
                  sources: DataFrame | None = None) -> DataFrame:
    """Composite risk score, band and primary driver per supplier.

    ``categories`` is the ledger's ``supplier_categories`` table and ``sources`` its
    ``peer_sources`` with ``delivery_sums`` and ``risk_sums``, if the caller has them.
    """
    sources = item_sources(L) if sources is None else sources
    prof = delivery_profile(sources)
    df = (prof.join(price_volatility(sources, params), "supplier_id", "left")
          .join(category_dependency(L if categories is None else categories), "supplier_id", "left")
          .join(performance_trend(sources, params), "supplier_id", "left")
          .withColumns({
              "price_cv": F.coalesce(F.col("price_cv"), F.lit(0.0)),
              "max_category_share": F.coalesce(F.col("max_category_share"), F.lit(0.0)),
              "d_defect": F.coalesce(F.col("d_defect"), F.lit(0.0)),
              "d_delay": F.coalesce(F.col("d_delay"), F.lit(0.0)),
          }))
    p = params
    df = df.withColumns({
        "delivery_risk": clip100(p.late_rate_points * F.col("late_rate") / p.late_rate_scale
                                 + p.late_delay_points * F.col("avg_late_delay") / p.late_delay_scale),
        "quality_risk": clip100(100 * F.col("defect_rate") / p.defect_risk_scale),
        "price_volatility_risk": clip100(100 * F.col("price_cv") / p.price_cv_scale),
        "concentration_risk": clip100(100 * F.col("max_category_share") / p.category_share_scale),
        "trend_risk": clip100(F.greatest(F.lit(0.0), p.trend_defect_points * F.col("d_defect"))
                              + F.greatest(F.lit(0.0), p.trend_delay_points * F.col("d_delay"))),
    })
    wd, wq, wv, wc, wt = p.risk_weights
    composite = round_even(
        wd * F.col("delivery_risk") + wq * F.col("quality_risk") + wv * F.col("price_volatility_risk")
        + wc * F.col("concentration_risk") + wt * F.col("trend_risk"), 2)
    score_cols = ["delivery_risk", "quality_risk", "price_volatility_risk", "concentration_risk",
                  "trend_risk"]
    top = F.greatest(*[F.col(c) for c in score_cols])
    driver = F.lit(None).cast("string")
    for name, c in reversed(list(zip(DRIVERS, score_cols))):
        driver = F.when(F.col(c) == top, F.lit(name)).otherwise(driver)
    return df.withColumn("composite_risk", composite).select(
        *SUPPLIER, "spend", "lines", "late_rate", "avg_late_delay", "defect_rate", "price_cv",
        "max_category_share", "d_defect", "d_delay", *score_cols, "composite_risk",
        _band(F.col("composite_risk"), p).alias("risk_band"),
        driver.alias("primary_risk_driver"))


def category_concentration_risk(L: DataFrame, params: Params = DEFAULT) -> DataFrame:
    g = supplier_category_spend(L).groupBy("category").agg(
        F.sum(F.pow(ratio(F.col("s"), F.col("category_total")), 2)).alias("supplier_hhi"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
        F.max(ratio(F.col("s"), F.col("category_total"))).alias("top_supplier_share"))
    return g.withColumn("single_source_flag",
                        (F.col("supplier_hhi") >= params.single_source_hhi)
                        | (F.col("top_supplier_share") >= params.single_source_top_share))


def item_source_concentration(L: DataFrame) -> DataFrame:
    """Supplier count, spend and top supplier per item."""
    by_name = L.groupBy("item", "supplier_name").agg(exact_sum("line_spend").alias("s"))
    top = by_name.groupBy("item").agg(
        F.min_by("supplier_name", F.struct((-F.col("s")).alias("neg"), F.col("supplier_name")))
        .alias("top_supplier"))
    g = L.groupBy("item").agg(
        F.count_distinct("supplier_id").alias("n_suppliers"),
        sum_money("line_spend").alias("spend"))
    return g.join(top, "item", "left").join(group_category(L, ["item"]), "item", "left").select(
        "item", "n_suppliers", "spend", "category",
        (F.col("n_suppliers") == 1).alias("single_source"),
        (F.col("n_suppliers") == 2).alias("dual_source"),
        "top_supplier")


def risk_kpis(risk: DataFrame, cat_risk: DataFrame, items: DataFrame, params: Params = DEFAULT) -> DataFrame:
    band = F.col("risk_band")
    high = band.isin("HIGH", "CRITICAL")
    r = risk.agg(
        *[F.count_if(band == b).alias(f"n_{b.lower()}") for b in BANDS],
        F.coalesce(exact_sum(F.when(high, F.col("spend"))), F.lit(0)).cast("double").alias("high_risk_spend"),
        F.count_if(F.col("late_rate") > params.high_late_rate).alias("suppliers_late_rate_gt_25pct"),
        F.count_if(F.col("defect_rate") > params.high_defect_rate).alias("suppliers_defect_rate_gt_5pct"),
    )
    single = F.col("single_source")
    return risk.sparkSession.range(1).select(
        *[r.select(f"n_{b.lower()}").scalar().alias(f"n_{b.lower()}") for b in BANDS],
        r.select("high_risk_spend").scalar().alias("high_risk_spend"),
        cat_risk.agg(F.count_if("single_source_flag")).scalar().alias("single_source_categories"),
        items.agg(F.count_if(single)).scalar().alias("single_source_items"),
        items.agg(F.coalesce(exact_sum(F.when(single, F.col("spend"))), F.lit(0)).cast("double")).scalar()
        .alias("single_source_item_spend"),
        items.agg(F.count_if("dual_source")).scalar().alias("dual_source_items"),
        r.select("suppliers_late_rate_gt_25pct").scalar().alias("suppliers_late_rate_gt_25pct"),
        r.select("suppliers_defect_rate_gt_5pct").scalar().alias("suppliers_defect_rate_gt_5pct"),
    )
