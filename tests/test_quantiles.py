"""Quantiles counted over several parts equal Spark's own, for small and very large groups."""

import pytest
from pyspark.sql import functions as F

from spendlens.functions.quantiles import exact_quantiles, value_parts

WANTED = {"low": 0.0, "quarter": 0.25, "middle": 0.5, "tenth": 0.9, "high": 1.0}


def _spark_own(df):
    return df.where("price is not null").groupBy("item", "tier").agg(
        *[F.percentile("price", F.lit(q)).alias(name) for name, q in WANTED.items()])


def _rows(df):
    return {(r["item"], r["tier"]): [r[name] for name in WANTED] for r in df.collect()}


@pytest.mark.parametrize("spread_above", [0, 2, 100])
def test_small_groups_ties_and_nulls(spark, spread_above):
    rows = [("a", "x", 4.0), ("a", "x", 1.0), ("a", "x", 1.0), ("a", "x", None), ("a", None, 3.0), ("a", None, 8.0),
            (None, None, -2.0), ("b", "x", None), ("c", "x", 5.5), ("c", "x", 5.5), ("c", "x", 7.0), ("c", "x", 0.1)]
    df = spark.createDataFrame(rows, "item string, tier string, price double")
    got = exact_quantiles(df, ["item", "tier"], "price", WANTED, spread_above)
    assert _rows(got) == _rows(_spark_own(df))
    assert exact_quantiles(df.limit(0), ["item", "tier"], "price", WANTED, spread_above).count() == 0


def test_a_group_with_many_prices_is_spread(spark):
    prices = spark.range(700_000).select(
        F.when(F.col("id") % 50 == 0, F.concat(F.lit("i"), F.col("id") % 7)).otherwise("hot").alias("item"),
        F.lit("x").alias("tier"), ((F.col("id") * 7919 % 600_011) / 100).alias("price"))
    counts = prices.groupBy("item", "tier", "price").agg(F.count(F.lit(1)).alias("_n"))
    parts = value_parts(counts, ["item", "tier"], "price").where("item = 'hot'")
    assert parts.agg(F.count_distinct("_part")).first()[0] > 1
    got, own = _rows(exact_quantiles(prices, ["item", "tier"], "price", WANTED)), _rows(_spark_own(prices))
    assert got.keys() == own.keys()
    assert all(got[k] == pytest.approx(own[k], rel=1e-12) for k in own)
