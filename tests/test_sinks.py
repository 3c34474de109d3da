"""Stored tables come back as they were written."""

import datetime
import tempfile

import pytest

from spendlens.plans.analysis import LedgerAnalysis
from spendlens.sources import sinks
from spendlens.sources.ledger import load_inputs


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_types(spark, fmt):
    rows = [("007", datetime.date(2024, 2, 29), 1.5, 3, True), (None, None, None, None, None), (" a,\"b\"\n", datetime.date(1, 1, 1), -0.25, 2**40, False)]
    first = spark.createDataFrame(rows, "code string, day date, price double, n long, ok boolean")
    tables = {"first": first, "second": first.select("day").limit(0)}
    folder = tempfile.mkdtemp(prefix="spendlens-tables-") + "/out"
    sinks.write_tables(tables, folder, fmt)
    back = sinks.read_tables(spark, folder)
    assert set(back) == set(tables)
    for name, df in tables.items():
        assert back[name].dtypes == df.dtypes
        assert sorted(map(str, back[name].collect())) == sorted(map(str, df.collect()))
    assert {r["name"]: r.row_count for r in spark.read.json(f"{folder}/_tables").collect()} == {"first": 3, "second": 0}


def test_a_later_job_starts_from_csv(spark, data_root):
    folder, odd = tempfile.mkdtemp(prefix="spendlens-tables-") + "/out", f"{data_root}/odd"
    ledger = LedgerAnalysis.from_dir(spark, odd).L
    sinks.write_tables({"clean_ledger": ledger}, folder, "csv")
    stored = sinks.read_tables(spark, folder, ["clean_ledger"])["clean_ledger"]
    again = LedgerAnalysis.from_ledger(stored, load_inputs(spark, odd))
    # the variation of prices differs in its last digits with the order of rows
    expected = LedgerAnalysis.from_ledger(ledger, load_inputs(spark, odd)).reference.drop("price_cv")
    assert again.reference.drop("price_cv").exceptAll(expected).count() == 0
