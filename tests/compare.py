"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["po_lines", "region_tiers", "payment_terms", "scenarios"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int, float)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, rel=1e-9, abs_=1e-6):
    res = con.sql(sql)
    d_cols = res.columns
    s_cols = spark_df.columns
    assert sorted(d_cols) == sorted(s_cols), f"columns differ: spark {s_cols} duckdb {d_cols}"
    s_rows = [tuple(_norm(r[c]) for c in d_cols) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    s_rows.sort(key=_key)
    d_rows.sort(key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        for c, x, y in zip(d_cols, a, b):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: spark {x!r} duckdb {y!r}\n{a}\n{b}"
