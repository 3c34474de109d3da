"""Late-delivery forecasts on made-up deliveries: held-out error, unseen suppliers and no look ahead."""

import datetime

import pytest
from pyspark.sql import functions as F

from spendlens.operators.forecast import fit_late_rates, late_delivery_forecast

CUTOFF = datetime.date(2025, 1, 1)


@pytest.fixture(scope="module")
def lines(spark):
    """Eight suppliers that are late with chances of 5% to 75%, and one with no line before the cutoff."""
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 500).cast("int"))
    supplier = F.when((day >= F.lit(CUTOFF)) & (F.col("id") % 11 == 0), 8).otherwise(F.col("id") % 8)
    late = F.pmod(F.xxhash64("id"), F.lit(100)) < 5 + 10 * F.col("s")
    return spark.range(12_000).select("id", supplier.alias("s"), day.alias("order_date")).select(
        F.col("id").cast("string").alias("po_line_id"), F.concat(F.lit("S"), "s").alias("supplier_id"), "order_date",
        F.date_add("order_date", 10).alias("promised_date"), F.date_add("order_date", F.when(late, 15).otherwise(8)).alias("delivery_date"))


def test_held_out_error(lines):
    model = fit_late_rates(lines, CUTOFF)
    mean = model.where("supplier_id is null").first()["late_rate"]
    got = late_delivery_forecast(lines, model, CUTOFF).join(lines.select("po_line_id", "delivery_date"), "po_line_id")
    late = (F.col("delivery_date") > F.col("promised_date")).cast("int")
    error, plain = got.agg(F.avg(F.pow(F.col("late_probability") - late, 2)), F.avg(F.pow(F.lit(mean) - late, 2))).first()
    assert error < 0.9 * plain
    assert {r[0] for r in got.where("supplier_id = 'S8'").select("late_probability").distinct().collect()} == {mean}


def test_nothing_is_learned_from_later_dates(lines):
    later = F.when(F.col("delivery_date") >= F.lit(CUTOFF), F.date_add("delivery_date", 90)).otherwise(F.col("delivery_date"))
    changed = lines.withColumn("delivery_date", later)
    assert sorted(map(str, fit_late_rates(changed, CUTOFF).collect())) == sorted(map(str, fit_late_rates(lines, CUTOFF).collect()))


def test_without_past_lines(lines):
    first = datetime.date(2024, 1, 1)
    got = late_delivery_forecast(lines, fit_late_rates(lines, first), first)
    assert got.count() == 12_000 and got.where("late_probability = 0.5").count() == 12_000
