"""Hand-computed cases for thresholds, rules and formulas (made-up rows)."""

import pytest
from pyspark.sql import functions as F

from spendlens.operators import benchmark, negotiation, quality, recommend, risk, savings, scenarios, spend
from spendlens.params import Params
from spendlens.plans.analysis import PRICE_COLUMNS, SCORE_COLUMNS, LedgerAnalysis
from spendlens.sources.ledger import LedgerInputs
from tests.rows import raw_rows

TIERS = [("Germany", "HighCost"), ("China", "LowCost")]


def _tiers(spark):
    return spark.createDataFrame(TIERS, "country string, region_tier string")


def _clean(spark, rows):
    return quality.clean_ledger(raw_rows(spark, rows))


def test_quantiles_interpolate(spark):
    L = _clean(spark, [{"unit_price": p, "supplier_id": f"S{i}", "supplier_name": f"N{i}"}
                       for i, p in enumerate((1.0, 2.0, 4.0, 10.0))])
    ref = benchmark.benchmark_reference(benchmark.add_region_tier(L, _tiers(spark))).first()
    assert ref["competitive_price"] == pytest.approx(1.75)
    assert ref["reference_price"] == pytest.approx(3.0)


@pytest.mark.parametrize("lines,suppliers,expected", [(19, 2, False), (20, 1, False), (20, 2, True)])
def test_benchmark_eligibility(spark, lines, suppliers, expected):
    rows = [{"supplier_id": f"S{i % suppliers}", "supplier_name": f"N{i % suppliers}"} for i in range(lines)]
    ref = benchmark.benchmark_reference(benchmark.add_region_tier(_clean(spark, rows), _tiers(spark))).first()
    assert ref["benchmarkable"] is expected


def test_unlisted_and_null_country_are_high_cost(spark):
    L = _clean(spark, [{"supplier_country": "Canada"}, {"supplier_country": None}, {"supplier_country": "China"}])
    tiers = [r["region_tier"] for r in benchmark.add_region_tier(L, _tiers(spark)).orderBy("po_line_id").collect()]
    assert tiers == ["HighCost", "HighCost", "LowCost"]


def _pareto_ledger(spark):
    return _clean(spark, [{"supplier_id": f"S{i}", "supplier_name": f"N{i}", "quantity": 1.0, "unit_price": s}
                          for i, s in enumerate((50.0, 25.0, 15.0, 10.0))])


def test_risk_bands_are_half_open(spark):
    df = spark.createDataFrame([(24.99,), (25.0,), (50.0,), (75.0,)], "s double")
    bands = [r[0] for r in df.select(risk._band(F.col("s"), Params())).collect()]
    assert bands == ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def test_one_line_supplier_has_zero_spread(spark):
    r = risk.supplier_risk(_clean(spark, [{}])).first()
    assert (r["price_cv"], r["d_defect"], r["d_delay"]) == (0.0, 0.0, 0.0)


def test_sole_source_category(spark):
    rows = [{"supplier_id": f"S{i}", "supplier_name": f"N{i}", "quantity": 1.0, "unit_price": s}
            for i, s in enumerate((40.0, 30.0, 30.0))]
    cat = risk.category_concentration_risk(_clean(spark, rows)).first()
    assert cat["single_source_flag"] is True and cat["top_supplier_share"] == pytest.approx(0.4)


def test_materiality_floor(spark):
    reg = spark.createDataFrame(
        [("S1", "A", "c", 10.0, 1999.99, 1, "price"), ("S2", "B", "c", 10.0, 2000.0, 1, "price")],
        "supplier_id string, supplier_name string, category string, current_spend double, gross_gap double, "
        "lines bigint, lever string")
    kept = savings._floor(reg, Params()).collect()
    assert [r["supplier_id"] for r in kept] == ["S2"]


def test_payment_terms_value(spark):
    # two lines 1461 days apart make exactly four analysed years
    rows = [{"order_date": "2020-01-01", "promised_date": "2020-01-05", "delivery_date": "2020-01-04",
             "payment_terms": "2_10_NET30", "quantity": 1.0, "unit_price": 730000.0},
            {"order_date": "2024-01-01", "promised_date": "2024-01-05", "delivery_date": "2024-01-04",
             "payment_terms": "2_10_NET30", "quantity": 1.0, "unit_price": 730000.0}]
    L = _clean(spark, rows)
    terms = spark.createDataFrame([("2_10_NET30", 30, 0.02, 10, "made-up term")],
                                  "terms_code string, net_days int, discount_rate double, discount_days int, "
                                  "description string")
    out = {r["lever"]: r for r in savings.payment_terms_opportunity(L, terms).collect()}
    dpo, early = out["dpo_extension"], out["early_pay_discount"]
    assert dpo["annual_spend"] == pytest.approx(365000.0)
    assert dpo["working_capital_released"] == pytest.approx(30000.0)
    assert dpo["annual_value"] == pytest.approx(2700.0)
    assert early["annual_value"] == pytest.approx(3650.0)


FEATURE_SCHEMA = ("supplier_id string, supplier_name string, spend double, spi double, performance_tier string, "
                  "cost_score double, delivery_score double, quality_score double, compliance_score double, "
                  "leadtime_score double, otd_rate double, defect_rate double, on_contract_rate double, "
                  "weighted_price_premium double, weighted_price_index double, persistent_premium boolean, "
                  "composite_risk double, risk_band string, max_category_share double, primary_risk_driver string, "
                  "savings_base double, primary_lever string, primary_category string, "
                  "primary_cat_n_suppliers bigint")


def _feature(sid, spi, quality_score=80.0, delivery=80.0, premium=0.0, band="LOW", share=0.2, cat_n=2):
    return (sid, f"N{sid}", 1000.0, spi, "A", 50.0, delivery, quality_score, 50.0, 50.0, 0.8, 0.01, 0.9,
            premium, 100.0 * (1 + premium), False, 80.0 if band == "CRITICAL" else 30.0, band, share,
            "delivery", 10.0, "price", "Parts", cat_n)


def test_every_rule_is_reached(spark):
    # spi values 10..100 give p60 = 64 and p30 = 37 over the ten rows
    rows = [
        _feature("R1", 50.0, band="CRITICAL"),
        _feature("R2", 50.0, quality_score=40.0, delivery=50.0, premium=0.2),
        _feature("R3", 10.0, premium=0.2, band="HIGH"),
        _feature("R4", 60.0, premium=0.2),
        _feature("R5", 20.0, premium=0.2),
        _feature("R6", 55.0, share=0.05, cat_n=5),
        _feature("R7", 90.0, premium=0.01),
        _feature("R8", 40.0),
        _feature("R9", 100.0, premium=0.05),
        _feature("R10", 30.0),
    ]
    recs = {r["supplier_id"]: r for r in
            recommend.supplier_recommendations(spark.createDataFrame(rows, FEATURE_SCHEMA)).collect()}
    expected = {"R1": "REPLACE", "R2": "REPLACE", "R3": "REPLACE", "R4": "NEGOTIATE", "R5": "NEGOTIATE",
                "R6": "CONSOLIDATE", "R7": "RETAIN", "R8": "MONITOR", "R9": "MONITOR", "R10": "MONITOR"}
    assert {k: v["recommendation"] for k, v in recs.items()} == expected
    assert "80" in recs["R1"]["recommendation_reason"] and "delivery" in recs["R1"]["recommendation_reason"]
    assert "20%" in recs["R4"]["recommendation_reason"]
    assert all(r["recommendation_reason"] for r in recs.values())


def test_negotiation_scaling_and_rank(spark):
    rows = [_feature("A", 50.0), _feature("B", 70.0), _feature("C", 90.0)]
    recs = recommend.supplier_recommendations(spark.createDataFrame(rows, FEATURE_SCHEMA))
    pri = negotiation.negotiation_priority_detail(recs).orderBy("priority_rank").collect()
    assert [r["priority_rank"] for r in pri] == [1, 2, 3]
    assert pri[0]["supplier_id"] == "A"
    assert pri[0]["priority_score"] == pytest.approx(20.0)


def test_negotiability_halves_at_forty_percent_share(spark):
    rows = [_feature("A", 50.0, share=0.39), _feature("B", 70.0, share=0.40)]
    recs = recommend.supplier_recommendations(spark.createDataFrame(rows, FEATURE_SCHEMA))
    got = {r["supplier_id"]: r["negotiability"] for r in negotiation.negotiation_priority_detail(recs).collect()}
    assert got == {"A": pytest.approx(0.05), "B": pytest.approx(0.025)}


def test_top_targets_and_their_totals(spark):
    rows = [_feature("A", 50.0), _feature("B", 70.0), _feature("C", 90.0)]
    detail = negotiation.negotiation_priority_detail(
        recommend.supplier_recommendations(spark.createDataFrame(rows, FEATURE_SCHEMA)))
    assert [r["supplier_name"] for r in negotiation.top_negotiation_targets(detail, 2).orderBy("priority_rank").collect()] \
        == ["NA", "NB"]
    assert tuple(negotiation.negotiation_kpis(detail, 1).first()) == (1, 1000.0, 10.0, 33.33)


def test_recommendation_totals(spark):
    recs = spark.createDataFrame([("REPLACE", 100.0, 10.0), ("NEGOTIATE", 200.0, 20.0), ("NEGOTIATE", 50.0, 5.0)],
                                 "recommendation string, spend double, savings_base double")
    assert {tuple(r) for r in recommend.recommendation_summary(recs).collect()} == {
        ("REPLACE", 1, 100.0, 10.0), ("NEGOTIATE", 2, 250.0, 25.0)}
    assert recommend.recommendation_kpis(recs).first().asDict() == {
        "n_replace": 1, "n_negotiate": 2, "n_consolidate": 0, "n_retain": 0, "n_monitor": 0,
        "spend_flagged_replace": 100.0, "spend_flagged_negotiate": 250.0, "savings_in_negotiate": 25.0}


@pytest.mark.parametrize("base,ordered", [(20.0, True), (40.0, False)])
def test_scenario_savings_must_be_ordered(spark, base, ordered):
    table = spark.createDataFrame([("CONSERVATIVE", 10.0, 1.0), ("BASE", base, 2.0), ("AGGRESSIVE", 30.0, 3.0)],
                                  "scenario string, cost_savings_period double, total_annual_value double")
    if ordered:
        assert tuple(scenarios.scenario_kpis(table).first()) == (10.0, 20.0, 30.0, 2.0, 3.0)
    else:
        with pytest.raises(Exception, match="not ordered"):
            scenarios.scenario_kpis(table).collect()


def test_scores_and_prices_store_only_the_columns_they_read(spark):
    rows = [{"supplier_id": f"S{i % 3}", "supplier_name": f"N{i % 3}", "unit_price": 5.0 + i % 4} for i in range(30)]
    inputs = LedgerInputs(raw_rows(spark, rows), _tiers(spark), None, None)
    whole = LedgerAnalysis(inputs)
    prices, scores = (LedgerAnalysis(inputs, columns=c) for c in (PRICE_COLUMNS, SCORE_COLUMNS))
    assert prices.L.columns == PRICE_COLUMNS
    assert sorted(prices.price_position.collect()) == sorted(whole.price_position.collect())
    assert sorted(scores.scorecard.collect()) == sorted(whole.scorecard.collect())
    sources = {(r.supplier_id, r.lines, float(r.quantity)) for r in prices.peer_sources.collect()}
    assert sources == {(f"S{i}", 10, 100.0) for i in range(3)}


def test_demand_lines_are_not_shuffled_by_item(spark, capsys):
    rows = [{"supplier_id": f"S{i % 3}", "supplier_name": f"N{i % 3}", "business_unit": f"B{i % 5}"} for i in range(30)]
    a = LedgerAnalysis(LedgerInputs(raw_rows(spark, rows), _tiers(spark), None, None))
    demand = savings.demand_aggregation(a.L, a.benchmark_detail)
    assert [r.lines for r in demand.collect()] == [10, 10, 10]
    capsys.readouterr()
    demand.explain()
    assert "hashpartitioning(item" not in capsys.readouterr().out


def test_levers_share_one_pass_over_benchmark_lines(spark, capsys):
    rows = [{"supplier_id": f"S{i % 3}", "supplier_name": f"N{i % 3}", "business_unit": f"B{i % 5}", "unit_price": 5.0 + i % 3 * 2,
             "quantity": 10_000.0} for i in range(30)]
    a = LedgerAnalysis(LedgerInputs(raw_rows(spark, rows), _tiers(spark), None, None))
    found = {(r.supplier_id, r.lever): (r.current_spend, r.gross_gap, r.lines) for r in a.cost_register().collect()}
    assert {k: v for k, v in found.items() if k[1] == "price"} == {("S2", "price"): (900_000.0, 200_000.0, 10)}
    assert {k[0] for k in found if k[1] == "demand"} == {"S0", "S1"}
    capsys.readouterr()
    a.cost_register(levers=["price", "consolidation", "demand"]).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "unit_price#" in line]
    assert len(scans) == 1


def test_scores_are_added_up_from_stored_sums(spark):
    """Deliveries are 2 days early, on time and 5 days late; the last line belongs to another category."""
    days = ["2024-01-18", "2024-01-20", "2024-01-25"]
    rows = [{"delivery_date": d, "category": c} for d, c in zip(days, ["Parts", "Parts", "Tools"])]
    a = LedgerAnalysis(LedgerInputs(raw_rows(spark, rows), _tiers(spark), None, None))
    assert a.price_position.count() == 0
    a.L = a.L.limit(0)  # the lines themselves are not needed again
    got = a.scorecard.first()
    assert (got.spend, got.lines, got.categories, got.otd_rate, got.delay_mean, got.lead_time_mean) == (
        150.0, 3, 2, pytest.approx(2 / 3), 1.0, 11.0)
    assert got.delay_std == pytest.approx(13 ** 0.5)


def test_price_spread_from_price_counts(spark):
    counts = spark.createDataFrame([("x", "T", 1.0, 3), ("x", "T", 5.0, 1), ("y", "T", 0.1, 7)],
                                   "item string, region_tier string, unit_price double, _n long")
    got = {r.item: r.price_cv for r in benchmark.price_spread(counts).collect()}
    assert got == {"x": pytest.approx(3 ** 0.5 / 2), "y": 0.0}
