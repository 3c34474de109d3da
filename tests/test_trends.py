"""Hand-computed cases for trends over time (made-up rows)."""

import datetime

import pytest

from spendlens.operators import benchmark, quality, trends
from tests.rows import raw_rows


def _line(date, price=5.0, quantity=10.0, supplier="A", **more):
    return {"order_date": date, "promised_date": None, "delivery_date": None, "unit_price": price, "quantity": quantity,
            "supplier_id": supplier, "supplier_name": f"Name {supplier}", **more}


def _tiered(spark, rows):
    tiers = spark.createDataFrame([("Germany", "HighCost"), ("China", "LowCost")], "country string, region_tier string")
    return benchmark.add_region_tier(quality.clean_ledger(raw_rows(spark, rows)), tiers)


def test_supplier_trend_shows_silent_suppliers_and_skipped_quarters(spark):
    L = _tiered(spark, [_line("2023-11-01"), _line("2023-12-31"), _line("2024-01-01", quantity=5.0),
                        _line("2023-10-01", supplier="B"), _line("2024-07-01", supplier="B"), _line(None, supplier="B")])
    got = {(r.supplier_id, r.order_quarter): tuple(r)[3:] for r in trends.supplier_spend_trend(L).collect()}
    assert got == {
        ("A", "2023Q4"): (100.0, 2, None, None, None, None),
        ("A", "2024Q1"): (25.0, 1, 100.0, -75.0, -1, -75.0),
        ("A", "2024Q2"): (0.0, 0, 25.0, -25.0, -1, -100.0),
        ("B", "2023Q4"): (50.0, 1, None, None, None, None),
        ("B", "2024Q1"): (0.0, 0, 50.0, -50.0, -1, -100.0),
        ("B", "2024Q3"): (50.0, 1, 0.0, 50.0, 1, None),
    }


def test_late_landing_counts_from_day_31_of_the_first_copy(spark):
    landed = lambda month, day: datetime.datetime(2024, month, day, 23, 59)
    rows = [_line("2024-01-01", loaded_at=landed(1, 31)), _line("2024-01-01", loaded_at=landed(2, 1)),
            _line("2024-02-01", loaded_at=landed(2, 2), po_line_id="X"),
            _line("2024-02-01", loaded_at=landed(9, 2), po_line_id="X")]
    lines = quality.clean_ledger(raw_rows(spark, rows), columns=["order_date", "order_month", "line_spend", "loaded_at"])
    got = sorted(map(tuple, trends.late_landing_backfill(lines).collect()))
    assert got == [("2024-01", 100.0, 2, 50.0, 1, 50.0), ("2024-02", 50.0, 1, 0.0, 0, 0.0)]


def test_price_trend_against_the_whole_period(spark):
    Lt = _tiered(spark, [_line("2024-01-01", 4.0), _line("2024-02-01", 6.0), _line("2024-04-01", 8.0), _line(None, 8.0)])
    got = sorted(map(tuple, trends.item_price_trend(Lt).collect()))
    assert got == [("Widget", "HighCost", "2024Q1", 5.0, 2, 7.0, pytest.approx(500 / 7)),
                   ("Widget", "HighCost", "2024Q2", 8.0, 1, 7.0, pytest.approx(800 / 7))]


def test_bridge_splits_the_change(spark):
    Lt = _tiered(spark, [
        _line("2023-01-01", 5.0, 10.0), _line("2024-03-01", 6.0, 20.0),
        _line("2023-02-01", 3.0, 10.0, item="Old"), _line("2024-02-01", 7.0, 10.0, item="New"),
        _line("2024-05-01"), _line("2023-01-01", category="Gone", item="Cog")])
    got = sorted(map(tuple, trends.spend_change_bridge(Lt).collect()))
    assert got == [("2024Q1", "Gone", 0.0, 50.0, 0.0, 0.0, 0.0, -50.0),
                   ("2024Q1", "Parts", 190.0, 80.0, 20.0, 50.0, 70.0, -30.0)]


@pytest.mark.parametrize("rise", [1.0, 2.0])
def test_realized_savings_ignore_a_general_price_rise(spark, rise):
    rows = [_line(date, price, supplier=s)
            for date, dear, factor in (("2024-06-01", 12.0, 1.0), ("2025-01-01", 11.0, rise))
            for s, price in [("A", dear * factor)] * 5 + [("B", 10.0 * factor)] * 20]
    row, = trends.realized_savings(_tiered(spark, rows)).collect()
    assert (row.supplier_id, row.tracked_groups, row.late_spend) == ("A", 1, 550.0 * rise)
    assert row.modeled_gap == pytest.approx(100.0 * rise)
    assert row.realized_capture == pytest.approx(0.5)


def test_replacements_have_another_supplier_id(spark):
    Lt = _tiered(spark, [
        _line("2024-01-01", 9.0, supplier="A"), _line("2024-01-01", 4.0, supplier="A", supplier_name="Other name"),
        _line("2024-01-01", 6.0, supplier="C"), _line("2024-01-01", 6.0, supplier="B"), _line("2024-01-01", 1.0, supplier="D"),
        _line("2024-01-01", 9.0, supplier="A", item="Cog")])
    marks = spark.createDataFrame([("A", "Name A", "REPLACE"), ("D", "Name D", "REPLACE"), ("B", "Name B", "RETAIN")],
                                  "supplier_id string, supplier_name string, recommendation string")
    got = {(r.supplier_id, r.item): tuple(r)[7:] for r in trends.replacement_sources(Lt, marks).collect()}
    assert got == {("A", "Widget"): (2, "B", "Name B", 6.0, -30.0), ("A", "Cog"): (0, None, None, None, None),
                   ("D", "Widget"): (3, "A", "Other name", 4.0, 30.0)}
