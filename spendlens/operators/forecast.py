"""How likely newly ordered lines are to arrive late, from the record of their suppliers."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import ratio
from spendlens.session import cut_lineage

LATE = "delivery_date > promised_date"


def fit_late_rates(L: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Each supplier's late rate on lines ordered and delivered before ``cutoff``; a small table to store.

    A supplier with few lines tells little, so rates are drawn towards the mean
    of all lines.  How strongly follows from the data: ``prior_lines`` is the
    number of average lines that explains how far suppliers truly differ beyond
    chance.  The row without a supplier holds the mean, for suppliers without past
    lines; it is 0.5 if there are no past lines at all.
    """
    past = L.where((F.col("order_date") < F.lit(cutoff)) & (F.col("delivery_date") < F.lit(cutoff)) & F.expr(LATE).isNotNull())
    own = cut_lineage(past.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.expr(LATE)).alias("late")), "supplier-deliveries")
    rate = ratio("late", "n")
    sums = own.agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("suppliers"), ratio(F.sum("late"), F.sum("n")).alias("mean"),
        F.sum(F.col("n") * rate * rate).alias("squares"), F.sum(F.col("n") * F.col("n")).alias("n_squares"))
    chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("squares") - F.col("lines") * F.col("mean") * F.col("mean") - (F.col("suppliers") - 1) * chance
    true_variance = ratio(spread, F.col("lines") - ratio("n_squares", "lines"))
    whole = sums.select(F.coalesce("mean", F.lit(0.5)).alias("mean"),
                        F.when(true_variance > 0, F.greatest(chance / true_variance - 1, F.lit(0.0))).alias("prior_lines"))
    mean, prior = whole.select("mean").scalar(), whole.select("prior_lines").scalar()
    drawn = ratio(F.col("late") + prior * mean, F.col("n") + prior)
    rates = own.where("supplier_id is not null").select("supplier_id", F.coalesce(drawn, mean).alias("late_rate"))
    return rates.unionByName(whole.select(F.lit(None).cast("string").alias("supplier_id"), F.col("mean").alias("late_rate")))


def late_delivery_forecast(L: DataFrame, model: DataFrame, cutoff: datetime.date) -> DataFrame:
    """The chance of a late arrival for every line ordered on or after ``cutoff``, from a stored model."""
    mean = model.where("supplier_id is null").select("late_rate").scalar()
    return (L.where(F.col("order_date") >= F.lit(cutoff))
            .join(model.where("supplier_id is not null"), "supplier_id", "left")
            .select("po_line_id", "supplier_id", "promised_date", F.coalesce("late_rate", mean).alias("late_probability")))
