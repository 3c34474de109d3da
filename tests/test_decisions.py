"""Supplier features, dimensions, the action plan and SQL reports with results worked out by hand, on made-up suppliers."""

import pytest
from pyspark.sql import functions as F

from spendlens.operators import recommend, reporting, star

SCORES = ["spend", "spi", "cost_score", "delivery_score", "quality_score", "compliance_score", "leadtime_score", "otd_rate",
          "defect_rate", "on_contract_rate", "weighted_price_premium"]


@pytest.fixture(scope="module")
def tables(spark):
    """A sells parts and tools, B tools only; only A has prices, a risk score and savings."""
    ledger = spark.createDataFrame(
        [("A", "Parts", 60.0, "India"), ("A", "Tools", 70.0, "China"), ("A", "Parts", 20.0, "China"), ("B", "Tools", 5.0, None)],
        "supplier_id string, category string, line_spend double, supplier_country string")
    scorecard = spark.createDataFrame([("A", "Ay"), ("B", "Be")], "supplier_id string, supplier_name string").withColumns(
        {**{c: F.lit(50.0) for c in SCORES}, "performance_tier": F.lit("Good")}).withColumn(
        "weighted_price_premium", F.when(F.col("supplier_id") == "A", 0.2))
    prices = spark.createDataFrame([("A", "Ay", 1.2, 0.2, True)], "supplier_id string, supplier_name string, weighted_price_index double, "
                                   "weighted_price_premium double, persistent_premium boolean")
    risk = spark.createDataFrame([("A", "Ay", 80.0, "CRITICAL", 0.9, "delivery")], "supplier_id string, supplier_name string, "
                                 "composite_risk double, risk_band string, max_category_share double, primary_risk_driver string")
    register = spark.createDataFrame(
        [("A", "price_negotiation", 20.0), ("A", "contract_compliance", 30.0), ("A", "price_negotiation", 25.0),
         ("C", "supplier_consolidation", 5.0), ("C", "demand_aggregation", 5.0)], "supplier_id string, lever string, savings_base double")
    return ledger, scorecard, prices, risk, register


def test_savings_name_the_lever_of_the_largest_row(tables):
    got = {r.supplier_id: (r.savings_base, r.primary_lever) for r in recommend.supplier_savings(tables[4]).collect()}
    assert got == {"A": (75.0, "contract_compliance"), "C": (10.0, "demand_aggregation")}


def test_features_keep_suppliers_without_prices_risk_or_savings(tables):
    a, b = recommend.supplier_features(*tables).orderBy("supplier_id").collect()
    assert (a.primary_category, a.primary_cat_n_suppliers, a.savings_base, a.primary_lever) == ("Parts", 1, 75.0, "contract_compliance")
    assert (b.primary_category, b.primary_cat_n_suppliers, b.savings_base, b.primary_lever) == ("Tools", 2, 0.0, None)
    assert (a.weighted_price_premium, b.weighted_price_premium, b.risk_band) == (0.2, 0.0, None)


def test_dimensions_and_action_plan(spark, tables):
    ledger, scorecard, prices, risk, _ = tables
    recs = recommend.supplier_recommendations(recommend.supplier_features(*tables))
    assert [(r.supplier_id, r.recommendation) for r in reporting.action_plan(recs).collect()] == [("A", "REPLACE")]
    a, b = star.dim_supplier(ledger, scorecard, risk, recs, prices).orderBy("supplier_id").collect()
    assert (a.supplier_country, a.risk_band, a.recommendation, a.weighted_price_index) == ("China", "CRITICAL", "REPLACE", 1.2)
    assert (b.supplier_country, b.risk_band, b.primary_category, b.weighted_price_index) == (None, None, "Tools", None)
    spread = spark.createDataFrame([("Parts", 0.1, 0.2, 3, 0.05)], "category string, mean_price_cv double, max_price_cv double, "
                                   "benchmarkable_groups long, weighted_price_premium double")
    assert {tuple(r) for r in star.dim_category(ledger, spread).collect()} == {
        ("Parts", 80.0, 1, 2, 0.1, 0.2, 3, 0.05), ("Tools", 75.0, 2, 2, None, None, None, None)}


@pytest.fixture(scope="module")
def lines(spark):
    """A's four lines reach the scorecard's least spend, B's one does not."""
    row = lambda po, s, category, spend, on_time, defect, status, delay: (po, s, s, category, "u", spend, on_time, defect, status, delay)
    return spark.createDataFrame(
        [row("1", "A", "Parts", 100_000.0, True, False, "On-Contract", 0), row("1", "A", "Parts", 100_000.0, True, False, "On-Contract", 0),
         row("2", "A", "Tools", 50_000.0, True, False, "On-Contract", 0), row("3", "A", "Tools", 50_000.0, False, True, "Off-Contract", 4),
         row("4", "B", "Tools", 100_000.0, True, False, "On-Contract", 0)],
        "po_id string, supplier_id string, supplier_name string, category string, business_unit string, line_spend double, "
        "on_time boolean, is_defect boolean, contract_status string, delay_days int").withColumns(
        {"supplier_country": F.lit("India"), "item": F.lit("pump"), "unit_price": F.lit(1.0), "quantity": F.col("line_spend")})
