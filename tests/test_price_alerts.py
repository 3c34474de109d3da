"""Alerts use only prices that had landed, whether computed at once or night by night."""

import os

from spendlens.operators import quality
from spendlens.operators.price_alerts import nightly_price_alerts, stats_by_batch
from spendlens.params import Params
from spendlens.sources.ledger import as_ledger, read_raw_ledger
from tests.rows import raw_rows


def _night(batch, *prices, item="Bolt"):
    return [{"item": item, "batch_id": batch, "unit_price": p} for p in prices]


def test_later_prices_confirm_or_clear_an_alert(spark):
    rows = (_night(20240130, 5.0, 5.0, 6.0, 7.0) + _night(20240131, 90.0, 30.0, float("nan"), None)
            + _night(20240501, *[25.0 + i for i in range(12)]))
    got = nightly_price_alerts(raw_rows(spark, rows), Params(alert_min_prices=6)).collect()
    # known on 31 January: 5 5 6 7 30 90, median 6.5, deviations 0.5 0.5 1.5 1.5 23.5 83.5
    assert {(r.unit_price, r.batch_id, r.n_prices, r.item_median, r.item_mad, r.confirmed) for r in got} == {
        (90.0, 20240131, 6, 6.5, 1.5, True), (30.0, 20240131, 6, 6.5, 1.5, False)}


def test_repeats_few_prices_and_no_rows(spark):
    rows = _night(20240101, *[5.0] * 20, 50.0, 50.0) + _night(20240101, *[5.0] * 18, 50.0, item="Nut")
    rows[21]["record_seq"] = rows[20]["record_seq"] = 7
    got = nightly_price_alerts(raw_rows(spark, rows)).collect()
    assert [(r.item, r.record_seq) for r in got] == [("Bolt", 7)] * 2
    assert nightly_price_alerts(raw_rows(spark, rows).limit(0)).count() == 0


def test_one_night_from_kept_counts(spark, data_root):
    raw = read_raw_ledger(spark, os.path.join(data_root, "odd", "po_lines.parquet"))
    parsed = as_ledger(raw.select("item", "batch_id", "unit_price"))
    since = 20250615
    whole = stats_by_batch(parsed).where(f"batch_id >= {since}")
    later = stats_by_batch(parsed.where(f"batch_id >= {since}"), quality.item_price_counts(parsed.where(f"batch_id < {since}")))
    assert whole.count() == later.count() > 100
    assert whole.exceptAll(later).count() == 0
