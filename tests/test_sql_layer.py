"""SQL analyses and fixes with results worked out by hand, on made-up lines."""

import pytest

from spendlens.operators.quality import clean_ledger
from spendlens.operators.reporting import opportunity_matrix
from spendlens.sources.ledger import read_raw_ledger

COLUMNS = ("po_id string, supplier_id string, supplier_name string, supplier_country string, item string, category string, "
           "business_unit string, quantity double, unit_price double, line_spend double, contract_status string")


@pytest.fixture(scope="module")
def ledger(spark):
    """Supplier A sells 15 units lines at 10, B 10 lines at 20 off contract; C has no country."""
    line = lambda s, country, category, price, status: ("p", s, s, country, "pump", category, "u", 1.0, price, price, status)
    rows = [line("A", "China", "Parts", 10.0, "On-Contract")] * 15 + [line("B", "India", "Parts", 20.0, "Off-Contract")] * 10
    return spark.createDataFrame([*rows, line("C", None, "Other", 5.0, "Off-Contract")], COLUMNS)


def _rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_matrix_takes_any_category_name(spark):
    register = spark.createDataFrame([("A", "I.T. Hardware", 5.0), ("A", "I.T. Hardware", 1.0), ("B", "Parts", 2.0)],
                                     "supplier_name string, category string, gross_gap double")
    got = {(r.supplier_name, r.category): r.gross_gap for r in opportunity_matrix(register).collect()}
    assert got == {("A", "I.T. Hardware"): 6.0, ("A", "Parts"): 0.0, ("B", "I.T. Hardware"): 0.0, ("B", "Parts"): 2.0}


def test_csv_with_a_malformed_number(spark, tmp_path):
    names = [c for c in read_raw_ledger.__globals__["RAW_SCHEMA"].names if c not in ("record_seq", "batch_id", "loaded_at")]
    values = {"po_line_id": ["L1", "L2"], "quantity": ["3", "n/a"]}
    lines = [",".join(values.get(n, ["", ""])[i] for n in names) for i in range(2)]
    (tmp_path / "lines.csv").write_text("\n".join([",".join(names), *lines]))
    got = {r.po_line_id: r.quantity for r in read_raw_ledger(spark, str(tmp_path / "lines.csv")).collect()}
    assert got == {"L1": 3.0, "L2": None}


def test_cleaning_does_not_shuffle_the_ledger_by_item(spark, data_root):
    raw = read_raw_ledger(spark, f"{data_root}/sf0.01/po_lines.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        plan = clean_ledger(raw)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(po_line_id" in plan and "hashpartitioning(item" not in plan
