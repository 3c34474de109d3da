"""Sourcing plans over small made-up suppliers, with results worked out by hand."""

import pytest

from spendlens.operators import risk, sourcing, spend
from spendlens.operators.quality import clean_ledger
from tests.rows import raw_rows


def _line(supplier, item="Bolt", **other):
    return {"supplier_id": supplier, "supplier_name": f"Name {supplier}", "item": item, **other}


def test_further_sources_are_ranked(spark):
    L = clean_ledger(raw_rows(spark, [
        _line("S1"), _line("S2", "Nut"), _line("S3", "Nut"), _line("S4", "Nut"), _line("S5", "Nut"),
        _line("S1", "Oil", category="Fluids")]))
    bands = {"S1": "LOW", "S2": "LOW", "S3": "MEDIUM", "S4": "HIGH", "S5": "LOW"}
    scores = {"S1": 90.0, "S2": 60.0, "S3": 80.0, "S4": 99.0, "S5": None}
    rated = spark.createDataFrame([(s, f"Name {s}", bands[s], scores[s]) for s in bands],
                                  "supplier_id string, supplier_name string, risk_band string, spi double")
    plan = sourcing.dual_sourcing_plan(L, risk.item_source_concentration(L), spend.supplier_categories(L), rated, rated)
    got = sorted((r["item"], r["candidate_rank"] or 0, r["candidate_id"], r["category_spend"]) for r in plan.collect())
    assert got == [("Bolt", 1, "S3", 50.0), ("Bolt", 2, "S2", 50.0), ("Bolt", 3, "S5", 50.0), ("Oil", 0, None, None)]


def _groups(spark, competitive, suppliers=3):
    return spark.createDataFrame([("Bolt", "HighCost", competitive, suppliers, True), ("Nut", "HighCost", 1.0, 2, True)],
                                 "item string, region_tier string, competitive_price double, n_suppliers long, benchmarkable boolean")


def _planned(spark, rows, competitive):
    Lt = clean_ledger(raw_rows(spark, rows)).selectExpr("*", "'HighCost' region_tier")
    plan = sourcing.consolidation_plan(Lt, _groups(spark, competitive)).collect()
    assert sum(r["cost_change"] for r in plan) <= 0
    assert sum(r["planned_quantity"] for r in plan) == pytest.approx(sum(r["quantity"] for r in plan))
    return {(r["item"], r["supplier_id"]): r["planned_quantity"] for r in plan}


def test_volume_moves_to_cheaper_suppliers(spark):
    # S3 and S4 give up 60 each; S1 doubles its 50, and S2, of equal price to S3, takes the next 70
    got = _planned(spark, [
        _line("S1", quantity=50.0, unit_price=4.0), _line("S2", quantity=80.0, unit_price=5.0),
        _line("S3", quantity=100.0, unit_price=5.0), _line("S4", quantity=100.0, unit_price=9.0), _line("S9", "Nut")], 4.5)
    assert got == {("Bolt", "S1"): 100.0, ("Bolt", "S2"): 150.0, ("Bolt", "S3"): 40.0, ("Bolt", "S4"): 40.0}


def test_defects_keep_a_cheap_supplier_from_growing(spark):
    got = _planned(spark, [
        _line("S1", quantity=50.0, unit_price=4.0, quality_outcome="REJECTED"), _line("S2", quantity=30.0, unit_price=5.0),
        _line("S3", quantity=100.0, unit_price=9.0)], 5.0)
    assert got == {("Bolt", "S1"): 50.0, ("Bolt", "S2"): 60.0, ("Bolt", "S3"): 70.0}
