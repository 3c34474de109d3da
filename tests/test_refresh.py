"""A published ledger that is brought up to date equals one cleaned from all rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spendlens.operators import quality
from spendlens.plans import jobs, refresh
from spendlens.plans.analysis import LedgerAnalysis
from spendlens.sources import versions
from spendlens.sources.ledger import read_raw_ledger
from tests.rows import raw_rows


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_three_refreshes_equal_a_full_run(spark, odd):
    raw = read_raw_ledger(spark, os.path.join(odd, "po_lines.parquet"))
    folder = f"{tempfile.mkdtemp(prefix='spendlens-refresh-')}/ledger"
    for until in (20240101, 20250601, 99999999):
        done = refresh.refresh_ledger(raw.where(F.col("batch_id") < until), folder)
    assert done.after.number == 3
    _same(refresh.published_ledger(spark, folder), quality.clean_ledger(raw))
    stats = quality.stats_from_counts(done.after.tables["item_prices"].read(spark))
    _same(stats, quality.item_price_stats(quality.as_ledger(raw)))
    assert refresh.refresh_ledger(raw, folder) is None


def test_report_and_later_jobs(spark, odd):
    raw = read_raw_ledger(spark, os.path.join(odd, "po_lines.parquet"))
    folder = f"{tempfile.mkdtemp(prefix='spendlens-refresh-')}/ledger"
    rows = jobs.ledger_refresh(spark, odd, folder).collect()
    before, after = quality.clean_ledger(raw.where("batch_id < 20260601")), quality.clean_ledger(raw)
    months = {c: {r.order_month: r.n for r in df.groupBy("order_month").agg(F.count(F.lit(1)).alias("n")).collect()}
              for c, df in (("before", before), ("after", after))}
    assert {r.order_month for r in rows} == (set(months["before"]) | set(months["after"])) - {None}
    for r in rows:
        assert (r.lines_before, r.lines_after) == tuple(months[c].get(r.order_month, 0) for c in ("before", "after"))
        assert r.lines_after == r.lines_before + r.lines_added - r.lines_removed
    assert sum(r.lines_added for r in rows) > 0
    again = jobs.ledger_refresh(spark, odd, folder).collect()
    assert all(r.spend_before == r.spend_after and r.lines_added == r.lines_removed == 0 for r in again)
    _same(LedgerAnalysis.from_refreshed(spark, folder, odd).L, after)


def test_a_stop_before_the_switch_changes_nothing(spark, monkeypatch):
    folder = f"{tempfile.mkdtemp(prefix='spendlens-refresh-')}/ledger"
    rows = [{"po_line_id": "L1", "record_seq": 9, "quantity": 5.0}, {"po_line_id": "L2", "record_seq": 8, "order_date": None}]
    refresh.merge_rows(raw_rows(spark, rows), folder, 1)
    newer = raw_rows(spark, [{"po_line_id": "L1", "record_seq": 3, "quantity": 7.0}, {"po_line_id": "L2", "record_seq": 2, "quantity": 0.0},
                             {"po_line_id": "L3", "record_seq": 10, "order_date": "2025-03-01", "delivery_date": None}])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(versions, "switch", stop)
        with pytest.raises(RuntimeError):
            refresh.merge_rows(newer, folder, 2)
    quantities = lambda: {r.po_line_id: r.quantity for r in refresh.published_ledger(spark, folder).collect()}
    assert quantities() == {"L1": 5.0, "L2": 10.0}
    refresh.merge_rows(newer, folder, 2)
    assert quantities() == {"L1": 7.0, "L3": 10.0}
    with pytest.raises(Exception, match="exist"):
        versions.switch(spark, folder, versions.latest(spark, folder))


def test_price_outliers_come_and_go(spark):
    """A price of 300 is extreme among fives, and no longer once most prices are near it."""
    folder = f"{tempfile.mkdtemp(prefix='spendlens-refresh-')}/ledger"
    first = [{"unit_price": 5.0}] * 5 + [{"unit_price": 300.0}]
    refresh.merge_rows(raw_rows(spark, [{"po_line_id": f"A{i}", **r} for i, r in enumerate(first)]), folder, 1)
    assert refresh.published_ledger(spark, folder).count() == 5
    done = refresh.merge_rows(raw_rows(spark, [{"po_line_id": f"B{i}", "unit_price": 290.0 + i} for i in range(20)]), folder, 2)
    assert done.added.where("po_line_id = 'A5'").count() == 1
    assert refresh.published_ledger(spark, folder).where("po_line_id = 'A5'").count() == 1
