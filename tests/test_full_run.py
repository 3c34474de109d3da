"""A full run cleans and sums the ledger once for all its tables (made-up rows)."""

import pytest
from pyspark.sql import functions as F

from spendlens.operators import quality, risk
from spendlens.plans import jobs
from spendlens.plans.analysis import DECISION_COLUMNS, LedgerAnalysis
from spendlens.sources.ledger import PAYMENT_TERMS_SCHEMA, REGION_TIER_SCHEMA, SCENARIO_SCHEMA, LedgerInputs
from tests.rows import raw_rows


def test_the_kpi_document_does_not_clean_the_ledger_again(spark, monkeypatch):
    raw = raw_rows(spark, [
        {}, {"contract_status": "off contract"}, {"supplier_id": None},
        {"po_line_id": "twice"}, {"po_line_id": "twice"}, {"po_line_id": "twice", "contract_status": "?"},
        {"po_line_id": None}, {"po_line_id": None}])
    expected = quality.quality_report(raw).first()
    assert expected["clean_rows"] == 4 and expected["rows_repaired"] == 1
    assert {c["name"]: c["flagged"] for c in expected["checks"]}["exact_duplicate_rows"] == 2
    inputs = LedgerInputs(raw, spark.createDataFrame([("Germany", "HighCost")], REGION_TIER_SCHEMA),
                          spark.createDataFrame([("NET30", 30, None, None, "30 days")], PAYMENT_TERMS_SCHEMA),
                          spark.createDataFrame([("base", "base", 0.5, ["price"], 0.1)], SCENARIO_SCHEMA))
    cleaned, clean = [], quality.surviving_first_copies
    monkeypatch.setattr(quality, "surviving_first_copies", lambda *a, **k: cleaned.append(1) or clean(*a, **k))
    document = jobs.consolidated_kpi_document(LedgerAnalysis(inputs)).select("data_quality").first()
    assert document["data_quality"].asDict(True) == expected.asDict(True)
    assert len(cleaned) == 1


def test_risk_from_partial_sums_is_that_of_the_lines(spark):
    rows = [{"unit_price": p, "category": c, "order_date": d, "promised_date": "2024-03-01", "delivery_date": e}
            for p, c, d, e in [(1.0, "A", "2024-01-01", "2024-03-01"), (2.0, "A", "2024-01-02", "2024-03-03"),
                               (3.0, "B", "2024-01-03", "2024-03-05"), (4.0, "B", "2024-01-04", None),
                               (5.0, "B", None, "2024-02-20")]]
    L = quality.clean_ledger(raw_rows(spark, rows))
    sources = LedgerAnalysis.from_ledger(L, LedgerInputs(L, spark.createDataFrame([], REGION_TIER_SCHEMA), L, L)).peer_sources
    assert sources.count() == 2
    found = risk.supplier_risk(L, sources=sources).first()
    # spend is ten times the price; the mean price is 3 and its standard deviation the root of 2
    assert found["price_cv"] == pytest.approx(2 ** 0.5 / 3)
    assert found["avg_late_delay"] == pytest.approx(3.0)
    assert found["late_rate"] == pytest.approx(0.6)
    assert found.asDict() == pytest.approx(risk.supplier_risk(L).first().asDict())


def test_the_lines_of_a_supplier_are_stored_together(spark):
    raw = raw_rows(spark, [{"supplier_id": f"S{i % 3}", "supplier_name": f"N{i % 3}"} for i in range(30)]).repartition(5)
    L = LedgerAnalysis(LedgerInputs(raw, None, None, None), columns=DECISION_COLUMNS).L
    files = L.withColumn("file", F.input_file_name()).groupBy("supplier_id").agg(F.count_distinct("file"), F.count("*"))
    assert sorted(map(tuple, files.collect())) == [("S0", 1, 10), ("S1", 1, 10), ("S2", 1, 10)]
