"""Star schema measures and the published ledger, over small made-up ledgers."""

import pytest

from spendlens.operators import quality, star
from spendlens.plans import jobs
from spendlens.plans.analysis import LedgerAnalysis
from tests.rows import raw_rows


@pytest.fixture(scope="module")
def fact(spark):
    rows = [{"supplier_id": "S1", "quantity": 1.0, "unit_price": 50.0},
            {"supplier_id": "S2", "quantity": 1.0, "unit_price": 50.0, "business_unit": "Plant_B"},
            {"supplier_id": "S3", "quantity": 1.0, "unit_price": 100.0, "contract_status": "Off-Contract"}]
    return star.fact_po_lines(quality.clean_ledger(raw_rows(spark, rows)))


def test_measures_need_only_the_fact(fact):
    got = {r["business_unit"]: r for r in star.star_measures(star.StarSchema(fact)).collect()}
    a = got["Plant_A"]
    assert (a["total_spend"], a["on_contract_spend"], a["supplier_count"]) == (150.0, 50.0, 2)
    assert a["compliance"] == pytest.approx(1 / 3)
    assert got["Plant_B"]["compliance"] == 1.0
    with pytest.raises(ValueError, match="risk_band"):
        star.spend_at_risk(star.StarSchema(fact))


def test_equal_suppliers_share_a_cumulative_share(fact):
    got = {r["supplier_id"]: r["cumulative_spend_share"] for r in star.cumulative_spend_share(star.StarSchema(fact)).collect()}
    assert got == {"S3": 0.5, "S1": 1.0, "S2": 1.0}


def test_spend_at_risk(spark, fact):
    bands = spark.createDataFrame([("S1", "HIGH"), ("S2", "LOW"), ("S3", None)], "supplier_id string, risk_band string")
    assert tuple(star.spend_at_risk(star.StarSchema(fact, bands)).first()) == ("Parts", 200.0, 50.0)


def test_analysis_starts_from_a_published_ledger(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    published = jobs.ledger_ingest_clean(spark, data, out=str(tmp_path / "published"))
    again = LedgerAnalysis.from_published(spark, str(tmp_path / "published" / "clean_ledger"), data, materialize=False)
    fresh = LedgerAnalysis.from_dir(spark, data, materialize=False)
    assert published.count() == again.L.count() > 0
    assert again.L.exceptAll(fresh.L).count() == 0 and fresh.L.exceptAll(again.L).count() == 0
