"""Cleaning and quality checks on small made-up ledgers."""

from pyspark.sql import functions as F

from spendlens.operators import quality
from tests.rows import raw_rows


def _checks(df):
    return {r["name"]: r["flagged"] for r in quality.quality_checks(df).collect()}


def test_zero_mad_only_cap_applies(spark):
    raw = raw_rows(spark, [{"unit_price": p} for p in (10.0, 10.0, 10.0, 40.0, 41.0)])
    flagged = quality.price_outlier_lines(raw).collect()
    assert [r["unit_price"] for r in flagged] == [41.0]
    assert flagged[0]["robust_z"] is None and flagged[0]["item_mad"] == 0.0


def test_bad_first_copy_removes_later_copy(spark):
    raw = raw_rows(spark, [
        {"po_line_id": "L1", "record_seq": 1, "unit_price": None},
        {"po_line_id": "L1", "record_seq": 2},
        {"po_line_id": "L2", "record_seq": 3},
    ])
    clean = quality.clean_ledger(raw).collect()
    assert [r["po_line_id"] for r in clean] == ["L2"]
    rejected = {r["record_seq"]: r["failed_checks"] for r in quality.rejected_lines(raw).collect()}
    assert rejected == {1: ["missing_unit_price"], 2: ["duplicate_po_line_id"]}
    summary = quality.quality_summary(raw).first()
    assert (summary["raw_rows"], summary["clean_rows"], summary["rows_removed"]) == (3, 1, 2)


def test_replayed_first_copy_keeps_one(spark):
    raw = raw_rows(spark, [
        {"po_line_id": "L1", "record_seq": 7},
        {"po_line_id": "L1", "record_seq": 7},
        {"po_line_id": "L1", "record_seq": 9, "delivery_date": "2024-02-01"},
    ])
    clean = quality.clean_ledger(raw).collect()
    assert len(clean) == 1 and clean[0]["record_seq"] == 7
    counts = _checks(raw)
    assert counts["duplicate_po_line_id"] == 2
    assert counts["exact_duplicate_rows"] == 1
    rejected = sorted(r["record_seq"] for r in quality.rejected_lines(raw).collect())
    assert rejected == [7, 9]


def test_null_labels_and_dates_are_kept_and_repaired(spark):
    raw = raw_rows(spark, [
        {"contract_status": None, "delivery_date": None},
        {"contract_status": " Off-Contract", "quality_outcome": "Ok"},
        {"order_date": "2024-02-30", "promised_date": "TBD"},
    ])
    clean = {r["po_line_id"]: r for r in quality.clean_ledger(raw).collect()}
    assert len(clean) == 3
    first = clean["L00000000000"]
    assert first["contract_status"] == "Off-Contract" and first["on_time"] is False
    assert first["delay_days"] is None
    assert clean["L00000000001"]["quality_outcome"] == "Ok"
    third = clean["L00000000002"]
    assert third["order_date"] is None and third["order_month"] is None and third["order_year"] is None
    counts = _checks(raw)
    assert counts["invalid_contract_status"] == 2
    assert counts["invalid_quality_label"] == 1
    assert counts["missing_or_unparseable_date"] == 2
    assert quality.quality_summary(raw).first()["rows_repaired"] == 2


def test_error_checks_fire(spark):
    raw = raw_rows(spark, [
        {"supplier_id": None, "supplier_name": None},
        {"quantity": 0.0},
        {"quantity": None},
        {"unit_price": -5.0},
        {"unit_price": float("nan")},
        {"delivery_date": "2024-01-01"},
        {"delivery_date": "2024-06-30"},
        {},
    ])
    counts = _checks(raw)
    assert counts["missing_supplier"] == 1
    assert counts["nonpositive_quantity"] == 2
    assert counts["nonpositive_unit_price"] == 1
    assert counts["missing_unit_price"] == 1
    assert counts["delivery_before_order"] == 1
    assert counts["delivery_slip_gt_120d"] == 1
    clean = quality.clean_ledger(raw)
    assert clean.count() == 2
    assert clean.agg(F.sum("line_spend")).first()[0] == 100.0


def test_line_spend_rounds_half_even(spark):
    raw = raw_rows(spark, [{"quantity": 1.0, "unit_price": 0.125}, {"quantity": 1.0, "unit_price": 0.375}])
    spends = sorted(r["line_spend"] for r in quality.clean_ledger(raw).collect())
    assert spends == [0.12, 0.38]


def test_report_orders_checks(spark):
    raw = raw_rows(spark, [{}, {}])
    report = quality.quality_report(raw).first()
    assert [c["name"] for c in report["checks"]] == [n for n, _, _ in quality.CHECKS]
    assert report["dq_score"] == 100.0


def test_clean_ledger_ignores_partitioning(spark, data_root):
    from spendlens.sources.ledger import read_raw_ledger

    raw = read_raw_ledger(spark, f"{data_root}/odd/po_lines.parquet")
    a = quality.clean_ledger(raw).select("po_line_id", "record_seq", "line_spend")
    b = quality.clean_ledger(raw.repartition(13, "supplier_id")).select("po_line_id", "record_seq", "line_spend")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
