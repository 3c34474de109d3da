"""A small stored table from which the reporting measures of any slice follow.

It holds partial results per combination of chosen columns.  Sums add up over
any slice.  Distinct suppliers do not, so each combination keeps a bitmap of its
suppliers, and the bitmaps of a slice are joined before they are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, ratio
from spendlens.functions.running import with_running_totals
from spendlens.operators.star import StarSchema

SUMS = ["lines", "on_time_lines", "defect_lines", "spend", "on_contract_spend"]


def measure_cube(star: StarSchema, by: list[str]) -> DataFrame:
    """Partial results per combination of ``by``, columns of the fact or its dimensions.

    Suppliers are numbered, and each block of 32,768 numbers has rows and a
    bitmap of its own, so the number of suppliers is not limited.  Lines are
    summed per supplier first; only these sums meet the numbers.
    """
    on = F.col("contract_status") == "On-Contract"
    own = star.slice(by).groupBy(*by, "supplier_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("on_time").alias("on_time_lines"), F.count_if("is_defect").alias("defect_lines"),
        exact_sum("line_spend").alias("spend"), exact_sum(F.when(on, F.col("line_spend"))).alias("on_contract_spend"))
    numbers = with_running_totals(star.fact.where("supplier_id is not null").select("supplier_id").distinct(),
                                  [F.col("supplier_id").asc()], row_number="number", name="supplier-numbers")
    return own.join(numbers, "supplier_id", "left").groupBy(
        *by, F.bitmap_bucket_number("number").alias("supplier_block")).agg(
        *[F.sum(c).alias(c) for c in SUMS], F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("suppliers"))


def cube_measures(cube: DataFrame, by: list[str], where: Column | None = None) -> DataFrame:
    """The columns of ``star_measures`` for any grouping and filter over the cube's columns, without the fact table."""
    blocks = (cube if where is None else cube.where(where)).groupBy(*by, "supplier_block").agg(
        *[F.sum(c).alias(c) for c in SUMS], F.bitmap_count(F.bitmap_or_agg("suppliers")).alias("supplier_count"))
    totals = blocks.groupBy(*by).agg(*[F.sum(c).alias(c) for c in (*SUMS, "supplier_count")])
    on = F.coalesce("on_contract_spend", F.lit(0))
    return totals.select(
        *by, F.col("spend").cast("double").alias("total_spend"), on.cast("double").alias("on_contract_spend"),
        ratio(on, "spend").alias("compliance"), ratio("on_time_lines", "lines").alias("on_time_rate"),
        ratio("defect_lines", "lines").alias("defect_rate"), "supplier_count")
