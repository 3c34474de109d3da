"""Readers for the raw ledger and the parameter tables, and table sinks."""

from spendlens.sources.ledger import (
    LEDGER_COLUMNS,
    RAW_SCHEMA,
    LedgerInputs,
    as_ledger,
    load_inputs,
    read_payment_terms,
    read_raw_ledger,
    read_region_tiers,
    read_scenarios,
)

__all__ = [
    "LEDGER_COLUMNS",
    "RAW_SCHEMA",
    "LedgerInputs",
    "as_ledger",
    "load_inputs",
    "read_payment_terms",
    "read_raw_ledger",
    "read_region_tiers",
    "read_scenarios",
]
