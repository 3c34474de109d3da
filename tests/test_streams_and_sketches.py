"""Streams against batch results, sketches against exact values, sweeps."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendlens.operators import benchmark, quality, scenarios
from spendlens.plans import jobs, refresh
from spendlens.plans.analysis import LedgerAnalysis
from spendlens.sources import versions
from spendlens.sources.ledger import read_raw_ledger
from spendlens.streaming import ledger_stream


def _odd(data_root):
    return os.path.join(data_root, "odd")


def _expected_stream(raw):
    """Batch statement of the stream: first copy per line id passing row checks."""
    parsed = quality.first_copies(quality.as_ledger(raw).select(*quality.LEDGER_COLUMNS, "record_seq"))
    parsed = parsed.withColumns(quality.row_checks())
    bad = F.lit(False)
    for c in quality.ROW_ERROR_CHECKS:
        bad = bad | F.col(c)
    kept = quality.repair_labels(parsed.where(~bad))
    return quality.derive_columns(kept).select(*quality.CLEAN_COLUMNS)


def test_stream_append_survives_restart(spark, data_root):
    raw = read_raw_ledger(spark, os.path.join(_odd(data_root), "po_lines.parquet"))
    work = tempfile.mkdtemp(prefix="spendlens-stream-")
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    # land the feed as four files in landing order
    cuts = raw.approxQuantile("record_seq", [0.25, 0.5, 0.75], 0.0)
    bounds = [None] + cuts + [None]
    parts = []
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("record_seq") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("record_seq") <= bounds[i + 1])
        parts.append(raw.where(cond))
    for i in range(2):
        parts[i].coalesce(1).write.parquet(f"{landing}/part{i}")
    def run():
        ledger_stream.stream_clean_ledger(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1,
                                          rollups=ledger_stream.ROLLUPS).awaitTermination()

    run()
    for i in range(2, 4):
        parts[i].coalesce(1).write.parquet(f"{landing}/part{i}")
    run()
    run()  # nothing new
    version = versions.latest(spark, table)
    got = refresh.published_ledger(spark, table)
    expected = _expected_stream(raw)
    assert version.number == 4
    assert got.count() == expected.count()
    assert got.select("po_line_id").distinct().count() == got.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    for name, rollup in ledger_stream.ROLLUPS.items():
        kept, whole = version.tables[name].read(spark), rollup.compute(expected)
        assert kept.exceptAll(whole).count() == 0 and kept.count() == whole.count()


def test_stream_job_resumes_and_a_smaller_number_corrects(spark, data_root):
    """Part files under a file:// address; the first copy to arrive is not the first that landed."""
    raw = read_raw_ledger(spark, os.path.join(_odd(data_root), "po_lines.parquet"))
    row = raw.where("quantity > 0 and unit_price > 0 and supplier_id is not null and delivery_date >= order_date").limit(1)
    work = tempfile.mkdtemp(prefix="spendlens-stream-")
    for i, (seq, quantity) in enumerate([(9, 5.0), (3, 7.0), (4, 8.0)]):
        copy = row.withColumns({"record_seq": F.lit(seq).cast("long"), "quantity": F.lit(quantity)})
        copy.write.mode("append").parquet(f"{work}/in/po_lines.parquet")
        got = jobs.ledger_stream_append(spark, f"file://{work}/in", f"{work}/out").collect()
        assert [(r.record_seq, r.quantity) for r in got] == [[(9, 5.0)], [(3, 7.0)], [(3, 7.0)]][i]
    months = jobs.monthly_spend_stream(spark, f"file://{work}/in", f"{work}/out").collect()
    assert [(r.lines, r.spend) for r in months] == [(1, pytest.approx(7.0 * got[0].unit_price))]


def test_approx_quantiles_within_rank_error(spark, data_root):
    a = LedgerAnalysis.from_dir(spark, _odd(data_root), materialize=False)
    approx = benchmark.approx_peer_group_quantiles(a.Lt)
    ranks = (a.Lt.join(approx, ["item", "region_tier"])
             .groupBy("item", "region_tier", "n_txns", "approx_p50", "approx_p25")
             .agg(F.count_if(F.col("unit_price") < F.col("approx_p50")).alias("below50"),
                  F.count_if(F.col("unit_price") <= F.col("approx_p50")).alias("upto50"),
                  F.count_if(F.col("unit_price") < F.col("approx_p25")).alias("below25"),
                  F.count_if(F.col("unit_price") <= F.col("approx_p25")).alias("upto25"),
                  F.count_if(F.col("unit_price") == F.col("approx_p50")).alias("hits50")))
    for r in ranks.collect():
        tol = 0.01 * r["n_txns"] + 1
        assert r["hits50"] > 0
        assert r["below50"] - tol <= 0.5 * r["n_txns"] <= r["upto50"] + tol
        assert r["below25"] - tol <= 0.25 * r["n_txns"] <= r["upto25"] + tol


def test_approx_distinct_within_five_percent(spark, data_root):
    from spendlens.plans import jobs

    approx = jobs.approx_distinct_counts(spark, _odd(data_root))
    L = LedgerAnalysis.from_dir(spark, _odd(data_root), materialize=False).L
    exact = L.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        F.count_distinct("po_id").alias("pos"), F.count_distinct("supplier_id").alias("sups"))
    rows = approx.join(exact, "order_month").collect()
    ok = [abs(r["approx_pos"] - r["pos"]) <= 0.05 * r["pos"] and
          abs(r["approx_suppliers"] - r["sups"]) <= 0.05 * r["sups"] for r in rows]
    assert len(rows) == approx.count() and sum(ok) >= 0.95 * len(ok)


def test_sweep_is_monotone_and_matches_scenarios(spark, data_root):
    a = LedgerAnalysis.from_dir(spark, _odd(data_root))
    sweep = scenarios.scenario_sweep(a.L, a.benchmark_detail, a.maverick_detail, a.inputs.scenarios,
                                     a.payment_terms).collect()
    by = {}
    for r in sweep:
        by.setdefault(r["scenario"], []).append((r["premium_threshold"], r["cost_savings_period"]))
    for vals in by.values():
        vals.sort()
        assert len(vals) == 16
        assert all(b[1] <= a_[1] + 1e-6 for a_, b in zip(vals, vals[1:]))
    for r in a.scenario_table.collect():
        t = round(r["premium_threshold"], 2)
        match = [v for th, v in by[r["scenario"].lower()] if round(th, 2) == t]
        if match:
            assert match[0] == pytest.approx(r["cost_savings_period"], rel=1e-9)
        register = a.cost_register(threshold=r["premium_threshold"],
                                   levers=[lv for lv in ("price", "compliance", "consolidation", "demand")
                                           if lv in r["levers"].split(", ")])
        gap = register.agg(F.coalesce(F.sum("gross_gap"), F.lit(0.0))).first()[0]
        assert gap * r["capture_rate"] == pytest.approx(r["cost_savings_period"], rel=1e-9, abs=1e-6)


def test_rejected_lines_match_summary(spark, data_root):
    raw = read_raw_ledger(spark, os.path.join(_odd(data_root), "po_lines.parquet"))
    rejected = quality.rejected_lines(raw)
    assert rejected.count() == quality.quality_summary(raw).first()["rows_removed"]
    assert rejected.where(F.size("failed_checks") == 0).count() == 0
    kept = quality.clean_ledger(raw).select("record_seq")
    assert rejected.join(kept, "record_seq", "left_semi").where(
        ~F.array_contains("failed_checks", "duplicate_po_line_id")).count() == 0


def test_plans_stay_in_the_jvm(spark, data_root):
    a = LedgerAnalysis.from_dir(spark, _odd(data_root), materialize=False)
    plan = a.recommendations._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
