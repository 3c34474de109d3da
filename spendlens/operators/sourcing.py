"""Plans for buyers: where else to buy an item, and how to split it among its suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, money, ratio, round_even
from spendlens.functions.running import with_running_totals
from spendlens.operators.benchmark import PEER
from spendlens.params import DEFAULT, Params
from spendlens.session import cut_lineage

SUPPLIER = ["supplier_id", "supplier_name"]


def dual_sourcing_plan(L: DataFrame, item_sources: DataFrame, categories: DataFrame, risk: DataFrame,
                       scorecard: DataFrame) -> DataFrame:
    """Suppliers that could be qualified as a further source of items with one or two suppliers.

    Candidates sell other items of the category at low or medium risk and are
    ranked by performance, unrated ones last.  An item without candidates stays
    as one row.  ``categories`` is the ledger's ``supplier_categories`` table.
    """
    items = item_sources.where("single_source or dual_source").select(
        "item", "category", "n_suppliers", F.col("spend").alias("item_spend"), "top_supplier")
    able = (categories.join(risk.where(F.col("risk_band").isin("LOW", "MEDIUM")).select(*SUPPLIER, "risk_band"), SUPPLIER)
            .join(scorecard.select(*SUPPLIER, "spi"), SUPPLIER, "left")
            .select("category", F.col("supplier_id").alias("candidate_id"), F.col("supplier_name").alias("candidate_name"),
                    F.col("line_spend").cast("double").alias("category_spend"), "spi", "risk_band"))
    present = L.join(items.select("item"), "item", "left_semi").select(
        "item", F.col("supplier_id").alias("candidate_id")).distinct()
    best_first = Window.partitionBy("item").orderBy(F.col("spi").desc_nulls_last(), "candidate_id", "candidate_name")
    ranked = (items.select("item", "category").join(able, "category").drop("category")
              .join(present, ["item", "candidate_id"], "left_anti")
              .withColumn("candidate_rank", F.row_number().over(best_first)))
    return items.join(ranked, "item", "left").select(
        *items.columns, "candidate_rank", "candidate_id", "candidate_name", "category_spend", "spi", "risk_band")


def consolidation_plan(Lt: DataFrame, ref: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The cheapest split of each fragmented peer group's quantity among its present suppliers.

    Suppliers dearer than the group's competitive price may lose part of their
    quantity; those with no more defects than the group may grow.  All that may
    move is put into one pot and handed out again from the cheapest supplier
    on, up to what each may take.  Amounts are exact decimals, and the
    running totals are computed in parallel, so a group may have any number of
    suppliers.
    """
    groups = ref.where(F.col("benchmarkable") & (F.col("n_suppliers") >= params.fragmented_suppliers)).select(
        *PEER, round_even("competitive_price", 6).alias("_competitive"))
    quantity = exact_sum("quantity")
    own = cut_lineage(Lt.join(groups, PEER).groupBy(*PEER, *SUPPLIER).agg(
        quantity.alias("_quantity"),
        round_even(ratio(exact_sum(F.col("unit_price") * F.col("quantity")), quantity), 6).alias("supplier_price"),
        F.count(F.lit(1)).alias("_lines"), F.count_if("is_defect").alias("_defects"),
        F.first("_competitive").alias("_competitive")), "group-suppliers")
    whole = own.groupBy(*PEER).agg(F.sum("_lines").alias("_all_lines"), F.sum("_defects").alias("_all_defects"))
    may_lose = F.col("supplier_price") > F.col("_competitive")
    may_gain = F.col("_defects") * F.col("_all_lines") <= F.col("_all_defects") * F.col("_lines")
    loss = money(F.col("_quantity") * F.lit(params.movable_share).cast("decimal(4,3)"))
    rooms = own.join(whole, PEER).withColumn("_pot", F.when(may_lose, loss).otherwise(0)).withColumn(
        "_room", F.col("_pot") + F.when(may_gain, F.col("_quantity")).otherwise(0))
    rooms = with_running_totals(rooms, [F.col(c).asc() for c in (*PEER, "supplier_price", *SUPPLIER)],
                                {"_through": "_room"}, name="group-rooms")
    starts = rooms.groupBy(*PEER).agg(F.min(F.col("_through") - F.col("_room")).alias("_start"), F.sum("_pot").alias("_shared"))
    left = F.col("_shared") - (F.col("_through") - F.col("_room") - F.col("_start"))
    planned = F.col("_quantity") - F.col("_pot") + F.greatest(F.least(left, F.col("_room")), F.lit(0))
    return (rooms.join(starts, PEER)
            .select(*PEER, *SUPPLIER, F.col("_quantity").cast("double").alias("quantity"), "supplier_price",
                    round_even(planned, 2).alias("planned_quantity"))
            .withColumn("cost_change", (F.col("planned_quantity") - F.col("quantity")) * F.col("supplier_price")))
