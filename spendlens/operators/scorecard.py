"""Supplier performance index (SPI), rank and A-D tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import clip100, ratio, round_even
from spendlens.functions.running import with_running_totals
from spendlens.params import DEFAULT, Params

SUPPLIER = ["supplier_id", "supplier_name"]


def delivery_sums() -> list[Column]:
    """Counts and sums of days of a group of lines; those of several groups add up to ``supplier_metrics``."""
    delay = F.col("delay_days").cast("double")
    return [
        F.count_if("on_time").alias("on_time_lines"),
        F.count_if("is_defect").alias("defect_lines"),
        F.count_if(F.col("contract_status") == "On-Contract").alias("on_contract_lines"),
        F.count("delay_days").alias("delays"),
        F.sum("delay_days").alias("delay_sum"),
        F.sum(delay * delay).alias("delay_squares"),
        F.count("lead_time_days").alias("lead_times"),
        F.sum("lead_time_days").alias("lead_time_sum"),
    ]


def supplier_metrics(sources: DataFrame) -> DataFrame:
    """Spend, lines, categories, line-count rates and delay statistics.

    ``sources`` are groups of a supplier's lines with ``category``, ``spend``, ``lines`` and ``delivery_sums``.
    """
    lines, n, total = F.sum("lines"), F.sum("delays"), F.sum("delay_sum").cast("double")
    variance = ratio(F.greatest(F.sum("delay_squares") - ratio(total * total, n), F.lit(0.0)), n - 1)
    return sources.groupBy(*SUPPLIER).agg(
        F.sum("spend").cast("double").alias("spend"),
        lines.alias("lines"),
        F.count_distinct("category").alias("categories"),
        ratio(F.sum("on_time_lines"), lines).alias("otd_rate"),
        ratio(F.sum("defect_lines"), lines).alias("defect_rate"),
        ratio(F.sum("on_contract_lines"), lines).alias("on_contract_rate"),
        F.when(n > 1, F.sqrt(variance)).otherwise(0.0).alias("delay_std"),
        ratio(total, n).alias("delay_mean"),
        ratio(F.sum("lead_time_sum"), F.sum("lead_times")).alias("lead_time_mean"),
    )


def supplier_spi(metrics: DataFrame, spp: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The five clipped sub-scores and their weighted SPI."""
    prem = spp.select("supplier_id", "supplier_name", F.col("weighted_price_premium").alias("_p"))
    m = metrics.join(prem, SUPPLIER, "left").withColumn(
        "weighted_price_premium", F.coalesce(F.col("_p"), F.lit(0.0)))
    wc, wd, wq, wm, wl = params.scorecard_weights
    scores = {
        "cost_score": clip100(100 * (params.cost_premium_ceiling - F.col("weighted_price_premium"))
                              / params.cost_premium_span),
        "delivery_score": clip100(100 * F.col("otd_rate")),
        "quality_score": clip100(100 * (1 - F.col("defect_rate") / params.defect_tolerance)),
        "compliance_score": clip100(100 * F.col("on_contract_rate")),
        "leadtime_score": clip100(100 * (1 - F.col("delay_std") / params.delay_std_tolerance)),
    }
    m = m.withColumns(scores)
    spi = (wc * F.col("cost_score") + wd * F.col("delivery_score") + wq * F.col("quality_score")
           + wm * F.col("compliance_score") + wl * F.col("leadtime_score"))
    return m.withColumn("spi", round_even(spi, 2)).drop("_p")


SCORECARD_COLUMNS = [
    "supplier_id", "supplier_name", "spend", "lines", "categories", "otd_rate", "defect_rate",
    "on_contract_rate", "delay_std", "delay_mean", "lead_time_mean", "weighted_price_premium",
    "cost_score", "delivery_score", "quality_score", "compliance_score", "leadtime_score", "spi",
    "spi_rank", "performance_tier",
]


def supplier_scorecard(spi: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rank suppliers above the spend floor and tier them by SPI quartiles.

    Quartiles are one global aggregate shipped as scalar subqueries.
    """
    eligible = F.col("spend") >= params.rank_min_spend
    # suppliers above the floor come first, so their row numbers are their ranks
    spi = with_running_totals(spi, [eligible.desc(), F.col("spi").desc(), F.col("supplier_id").asc(),
                                    F.col("supplier_name").asc()], row_number="_rank", name="spi-ranks")
    ranked_only = spi.where(F.col("spend") >= params.rank_min_spend)
    q = ranked_only.agg(F.percentile("spi", [0.75, 0.5, 0.25]).alias("q")).scalar()
    s = spi.withColumn("_q", q)
    tier = (F.when(~eligible, F.lit("Unranked"))
            .when(F.col("spi") >= F.col("_q")[0], F.lit("A"))
            .when(F.col("spi") >= F.col("_q")[1], F.lit("B"))
            .when(F.col("spi") >= F.col("_q")[2], F.lit("C"))
            .otherwise(F.lit("D")))
    return s.select(
        *SCORECARD_COLUMNS[:-2],
        F.when(eligible, F.col("_rank")).cast("int").alias("spi_rank"),
        tier.alias("performance_tier"),
    )


def scorecard_kpis(L: DataFrame, scorecard: DataFrame) -> DataFrame:
    ranked = scorecard.where(F.col("performance_tier") != "Unranked")
    lines = L.agg(F.count(F.lit(1)).alias("n"), F.count_if("on_time").alias("ot"),
                  F.count_if("is_defect").alias("d"))
    n = lines.select("n").scalar()
    return L.sparkSession.range(1).select(
        round_even(ranked.agg(F.avg("spi")).scalar(), 2).alias("avg_spi"),
        round_even(ranked.agg(F.median("spi")).scalar(), 2).alias("median_spi"),
        ranked.agg(F.count(F.lit(1))).scalar().alias("ranked_suppliers"),
        ranked.agg(F.count_if(F.col("performance_tier") == "A")).scalar().alias("tier_a_suppliers"),
        ranked.agg(F.count_if(F.col("performance_tier") == "D")).scalar().alias("tier_d_suppliers"),
        round_even(ratio(lines.select("ot").scalar(), n), 4).alias("avg_otd_rate"),
        round_even(ratio(lines.select("d").scalar(), n), 4).alias("avg_defect_rate"),
    )
