"""Builders for small made-up ledger rows used by the tests."""

from __future__ import annotations

import datetime

from spendlens.sources.ledger import RAW_SCHEMA

_DEFAULT = {
    "po_id": "PO0000000001",
    "supplier_id": "S00000001",
    "supplier_name": "Test Supplier One",
    "supplier_country": "Germany",
    "item": "Widget",
    "category": "Parts",
    "business_unit": "Plant_A",
    "order_date": "2024-01-10",
    "promised_date": "2024-01-20",
    "delivery_date": "2024-01-18",
    "quantity": 10.0,
    "unit_price": 5.0,
    "line_spend": 50.0,
    "payment_terms": "NET30",
    "contract_status": "On-Contract",
    "quality_outcome": "OK",
    "batch_id": 20240111,
    "loaded_at": datetime.datetime(2024, 1, 11, 1, 0, 0),
}


def raw_rows(spark, rows: list[dict]):
    """A raw ledger frame; each dict overrides the defaults, and line ids and
    sequence numbers are numbered unless given."""
    out = []
    for i, r in enumerate(rows):
        d = dict(_DEFAULT)
        d["po_line_id"] = f"L{i:011d}"
        d["record_seq"] = 1_000_000 + i
        d.update(r)
        out.append(tuple(d[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_SCHEMA)
