"""Measures from the stored cube equal those from the fact table, for every grouping and filter."""

import pytest
from pyspark.sql import functions as F

from spendlens.operators import cube, quality, star
from tests.rows import raw_rows


@pytest.fixture(scope="module")
def schema(spark):
    L = quality.clean_ledger(raw_rows(spark, [
        {"supplier_id": f"S{i % 7}", "business_unit": f"Plant_{i % 3}", "category": "Parts" if i % 4 else "Oil",
         "quantity": 1.0 + i, "unit_price": 0.07 * (i + 1), "contract_status": "On-Contract" if i % 5 else "Off-Contract",
         "quality_outcome": "OK" if i % 6 else "REJECTED", "delivery_date": f"2024-01-{10 + i % 15}"} for i in range(60)]))
    fact = star.fact_po_lines(L)
    odd = fact.where("po_line_id = 'L00000000001'").withColumns({"supplier_id": F.lit(None).cast("string"), "category": F.lit(None).cast("string")})
    bands = spark.createDataFrame([(f"S{i}", "HIGH" if i < 3 else "LOW") for i in range(7)], "supplier_id string, risk_band string")
    return star.StarSchema(fact.unionByName(odd), bands)


@pytest.mark.parametrize("by", [["business_unit"], ["category"], ["risk_band", "category"]])
@pytest.mark.parametrize("where", [None, "risk_band = 'HIGH'", "category = 'none'"])
def test_any_slice(schema, by, where):
    stored = cube.measure_cube(schema, ["business_unit", "category", "risk_band"])
    condition = None if where is None else F.expr(where)
    got = cube.cube_measures(stored, by, condition)
    expected = star.star_measures(schema, by, condition, ["risk_band", "category"])
    assert got.columns == expected.columns
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}


def test_suppliers_beyond_one_bitmap(spark):
    lines = spark.range(80_000).select(
        F.concat(F.lit("S"), F.col("id") % 40_000).alias("supplier_id"), (F.col("id") % 2).alias("half"), F.lit(1.0).alias("line_spend"),
        F.lit("On-Contract").alias("contract_status"), F.lit(True).alias("on_time"), F.lit(False).alias("is_defect"))
    stored = cube.measure_cube(star.StarSchema(lines), ["half"])
    assert cube.cube_measures(stored, []).first()["supplier_count"] == 40_000
    assert {r["supplier_count"] for r in cube.cube_measures(stored, ["half"]).collect()} == {20_000}
