"""Exact sums of money, whatever the size and the places of the amounts."""

from pyspark.sql import functions as F

from spendlens.functions import exact_sum, money

AMOUNTS = {
    "cents": [0.1, 0.2, -0.3, 19.99, 1234567.89, None],
    "ties": [0.0000005, 0.0000015, -0.0000025, 1.0000004, 1.0000006, 12.3456785],
    "large": [1e8, 99999999.999999, 123456789012345.67, -1e15, 0.01],
    "not finite": [float("nan"), 2.5],
    "negative": [-0.000001, -1.5, -99999999.99],
    "none": [None, None],
}


def test_sums_equal_those_of_decimals(spark):
    rows = [(group, amount) for group, amounts in AMOUNTS.items() for amount in amounts * 3]
    df = spark.createDataFrame(rows, "k string, x double")
    sums = df.groupBy("k").agg(exact_sum("x").alias("new"), F.sum(money("x")).alias("old"))
    assert dict(sums.dtypes)["new"] == dict(sums.dtypes)["old"]
    assert {r["k"]: r["new"] for r in sums.collect()} == {r["k"]: r["old"] for r in sums.collect()}


def test_decimals_can_be_added_up_again(spark):
    parts = spark.createDataFrame([("0.10",), ("123456789012345678.000001",), ("-7.25",)], "t string").select(
        F.col("t").cast("decimal(38,6)").alias("x"))
    assert str(parts.agg(exact_sum("x")).first()[0]) == "123456789012345670.850001"


def test_many_cents_add_up_exactly(spark):
    many = spark.range(200_000).select((F.col("id") / 100).alias("x"))
    total = many.agg(exact_sum("x").alias("s"), F.count("x").alias("n")).first()
    assert str(total["s"]) == "199999000.000000"
