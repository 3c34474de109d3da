"""Every query with a DuckDB statement returns the same rows as it."""

import pytest

from spendlens.operators.duckdb_sql import ORACLE_SQL
from spendlens.plans import jobs
from tests.compare import assert_same, duck

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, folder, name):
    con = duck(folder)
    assert_same(getattr(jobs, name)(spark, folder), con, ORACLE_SQL[name])
