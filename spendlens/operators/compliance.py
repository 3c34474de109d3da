"""Contract compliance and off-contract (maverick) premium."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, ratio, round_even, sum_money
from spendlens.functions.quantiles import exact_quantiles
from spendlens.operators.benchmark import PEER
from spendlens.params import DEFAULT, Params
from spendlens.session import cut_lineage

ON, OFF = "On-Contract", "Off-Contract"


def on_contract_reference(Lt: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Median on-contract unit price per peer group, with no minimum sample.

    ``counts`` are the ``value_counts`` of all lines with the on-contract ones
    as ``on_contract_lines``, if the caller has them.
    """
    if counts is not None:
        counts = counts.where("on_contract_lines > 0").select(*PEER, "unit_price", F.col("on_contract_lines").alias("_n"))
    return exact_quantiles(Lt.where(F.col("contract_status") == ON), PEER, "unit_price",
                           {"on_contract_ref_price": 0.5}, counts=counts)


MAVERICK_LINE_COLUMNS = [
    "po_line_id", "supplier_id", "category", "item", "region_tier", "quantity", "unit_price",
    "line_spend", "on_contract_ref_price", "maverick_premium_value",
]


def maverick_line_detail(Lt: DataFrame, ocr: DataFrame) -> DataFrame:
    """Off-contract lines with an on-contract reference and the premium paid,
    keeping the supplier name for the savings register.

    The references, a row per peer group, are stored first so that their
    measured size decides how they meet the lines."""
    off = Lt.where(F.col("contract_status") == OFF).join(cut_lineage(ocr, "contract-prices"), PEER)
    premium = F.greatest((F.col("unit_price") - F.col("on_contract_ref_price")) * F.col("quantity"),
                         F.lit(0.0))
    return off.select(*MAVERICK_LINE_COLUMNS[:-1], "supplier_name",
                      premium.alias("maverick_premium_value"))


def maverick_sums(MLd: DataFrame) -> DataFrame:
    """Maverick lines summed per supplier and category; adding these up gives the same as adding up the lines."""
    return MLd.groupBy("supplier_id", "category").agg(
        exact_sum("line_spend").alias("line_spend"), exact_sum("maverick_premium_value").alias("maverick_premium_value"))


def maverick_lines(MLd: DataFrame) -> DataFrame:
    return MLd.select(*MAVERICK_LINE_COLUMNS)


def compliance_by(L: DataFrame, keys: list[str]) -> DataFrame:
    """Spend split and spend-based compliance rate per value of ``keys``."""
    on = F.col("contract_status") == ON
    g = L.groupBy(*keys).agg(
        exact_sum("line_spend").alias("_t"),
        F.coalesce(exact_sum(F.when(on, F.col("line_spend"))), F.lit(0)).alias("_on"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~on).alias("off_contract_lines"),
    )
    return g.select(
        *keys,
        F.col("_t").cast("double").alias("total_spend"),
        F.col("_on").cast("double").alias("on_contract_spend"),
        (F.col("_t") - F.col("_on")).cast("double").alias("off_contract_spend"),
        "lines", "off_contract_lines",
        ratio(F.col("_on"), F.col("_t")).alias("compliance_rate"),
    )


def _with_premium(table: DataFrame, ml: DataFrame, key: str) -> DataFrame:
    prem = ml.groupBy(key).agg(sum_money("maverick_premium_value").alias("addressable_premium"))
    return (table.join(prem, key, "left")
            .withColumn("addressable_premium", F.coalesce(F.col("addressable_premium"), F.lit(0.0)))
            .select(*table.columns, "addressable_premium"))


def compliance_by_supplier(L: DataFrame, ml: DataFrame) -> DataFrame:
    return _with_premium(compliance_by(L, ["supplier_id", "supplier_name"]), ml, "supplier_id")


def compliance_by_category(L: DataFrame, ml: DataFrame) -> DataFrame:
    return _with_premium(compliance_by(L, ["category"]), ml, "category")


def compliance_by_business_unit(L: DataFrame) -> DataFrame:
    return compliance_by(L, ["business_unit"])


def compliance_kpis(L: DataFrame, ml: DataFrame, by_supplier: DataFrame,
                    params: Params = DEFAULT) -> DataFrame:
    """Spend split, rates, gap to target and maverick premium."""
    on = F.col("contract_status") == ON
    totals = L.agg(
        exact_sum("line_spend").alias("t"),
        F.coalesce(exact_sum(F.when(on, F.col("line_spend"))), F.lit(0)).alias("on"),
        F.count_if(on).alias("n_on"),
        F.count(F.lit(1)).alias("n"),
    )
    t = totals.select("t").scalar()
    on_spend = totals.select("on").scalar()
    target = params.compliance_target
    return L.sparkSession.range(1).select(
        t.cast("double").alias("total_spend"),
        on_spend.cast("double").alias("on_contract_spend"),
        (t - on_spend).cast("double").alias("off_contract_spend"),
        round_even(ratio(on_spend, t), 4).alias("compliance_rate_spend"),
        round_even(ratio(totals.select("n_on").scalar(), totals.select("n").scalar()), 4)
        .alias("compliance_rate_count"),
        F.lit(target).alias("compliance_target"),
        F.greatest(F.lit(target) * t.cast("double") - on_spend.cast("double"), F.lit(0.0))
        .alias("gap_to_target_spend"),
        ml.agg(F.coalesce(sum_money("line_spend"), F.lit(0.0))).scalar()
        .alias("redirectable_off_contract_spend"),
        ml.agg(F.coalesce(sum_money("maverick_premium_value"), F.lit(0.0))).scalar()
        .alias("addressable_maverick_premium"),
        by_supplier.agg(F.count_if(F.col("compliance_rate") < params.low_compliance_rate)).scalar()
        .alias("n_suppliers_below_50pct_compliance"),
    )
