"""Reports on re-sent lines, supplier status, order sizes and the two savings layers, on made-up rows."""

import math
import os
import tempfile

import numpy as np
import pytest

from spendlens.operators import benchmark, changes, quality, recommend
from spendlens.plans import jobs
from spendlens.sources.ledger import load_inputs
from tests.rows import raw_rows


def test_resent_copies_show_what_changed(spark):
    rows = [
        {"po_line_id": "A", "record_seq": 1}, {"po_line_id": "A", "record_seq": 1},
        {"po_line_id": "A", "record_seq": 5, "delivery_date": "2024-01-21", "contract_status": "on-contract"},
        {"po_line_id": "A", "record_seq": 7, "delivery_date": "TBD", "contract_status": "on-contract"},
        {"po_line_id": "A", "record_seq": 8, "delivery_date": "TBD", "contract_status": "on-contract"},
        {"po_line_id": "B", "record_seq": 2, "quantity": 0.0, "unit_price": float("nan")},
        {"po_line_id": "B", "record_seq": 3, "quantity": 4.0, "unit_price": None}, {"po_line_id": "C", "record_seq": 4}]
    got = {(r.po_line_id, r.record_seq): tuple(r)[2:] for r in changes.resent_line_changes(raw_rows(spark, rows)).collect()}
    assert got == {("A", 5): (1, ["delivery_date", "contract_status"], 3, True), ("A", 7): (5, ["delivery_date"], None, True),
                   ("B", 3): (2, ["quantity"], 0, False)}


def test_supplier_status(spark):
    schema = "supplier_id string, supplier_name string, recommendation string, risk_band string, performance_tier string, spend double, savings_base double"
    before = spark.createDataFrame([("1", "a", "RETAIN", "LOW", None, 5.0, 1.0), ("2", "b", "RETAIN", "LOW", "A", 5.0, 1.0),
                                    ("3", "c", "RETAIN", "LOW", "A", 5.0, 1.0)], schema)
    after = spark.createDataFrame([("1", "a", "RETAIN", "LOW", None, 9.0, 2.0), ("2", "b", "RETAIN", "HIGH", "A", 5.0, 1.0),
                                   ("4", "d", "MONITOR", "LOW", "A", 5.0, 1.0)], schema)
    got = {r.supplier_id: (r.status, r.spend_before, r.spend_after) for r in changes.supplier_status_changes(before, after).collect()}
    assert got == {"1": ("unchanged", 5.0, 9.0), "2": ("changed", 5.0, 5.0), "3": ("gone", 5.0, None), "4": ("new", None, 5.0)}


def test_published_suppliers_are_compared(spark, data_root):
    folder, odd = f"{tempfile.mkdtemp(prefix='spendlens-status-')}/suppliers", os.path.join(data_root, "odd")
    first = jobs.supplier_status_changes(spark, odd, folder)
    assert first.count() >= jobs.supplier_recommendations(spark, odd).count()
    assert {r.status for r in jobs.supplier_status_changes(spark, odd, folder).select("status").distinct().collect()} == {"unchanged"}


def test_volume_discounts_match_least_squares(spark):
    rng = np.random.default_rng(2)
    rows = []
    for s in range(3):
        for _ in range(12):
            q = float(rng.integers(1, 500))
            rows.append((f"S{s}", f"n{s}", "Widget", "LowCost", q, (s + 1) * 10 * q ** -0.05 * math.exp(rng.normal() * 0.01)))
    rows += [("S0", "n0", "Bolt", "LowCost", 5.0, 2.0)] * 3
    lines = spark.createDataFrame(rows, "supplier_id string, supplier_name string, item string, region_tier string, quantity double, unit_price double")
    ref = spark.createDataFrame([("Widget", "LowCost", True), ("Bolt", "LowCost", True)], "item string, region_tier string, benchmarkable boolean")
    got = {r["item"]: r for r in benchmark.volume_discounts(lines, ref).collect()}
    a = np.array([[*(float(r[0] == f"S{s}") for s in range(3)), math.log(r[4])] for r in rows[:36]])
    y = np.log([r[5] for r in rows[:36]])
    fit, rest = np.linalg.lstsq(a, y, rcond=None)[:2]
    error = math.sqrt(rest[0] / 32 * np.linalg.inv(a.T @ a)[3, 3])
    assert tuple(got["Widget"])[2:] == pytest.approx((36, 3, fit[3], 1 - 2 ** fit[3], error))
    assert tuple(got["Bolt"])[2:] == (3, 1, None, None, None)


def test_savings_and_main_category_of_a_supplier(spark):
    register = spark.createDataFrame([("S1", "price", 10.0), ("S1", "demand", 30.0), ("S1", "compliance", 30.0), ("S2", "price", 1.0)],
                                     "supplier_id string, lever string, savings_base double")
    assert {tuple(r) for r in recommend.supplier_savings(register).collect()} == {("S1", 70.0, "compliance"), ("S2", 1.0, "price")}
    lines = spark.createDataFrame([("S1", "Parts", 5.0), ("S1", "Parts", 5.0), ("S1", "Tools", 9.0), ("S2", "Tools", 1.0), ("S2", "Oil", 1.0)],
                                  "supplier_id string, category string, line_spend double")
    assert {tuple(r) for r in recommend.primary_category(lines).collect()} == {("S1", "Parts", 1), ("S2", "Oil", 1)}


def test_cleaning_does_not_shuffle_whole_lines(spark, data_root):
    raw = load_inputs(spark, os.path.join(data_root, "odd")).raw
    kept = quality.surviving_first_copies(raw)
    kept.collect()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.split("== Initial Plan ==")[0].count("BroadcastHashJoin") >= 3
