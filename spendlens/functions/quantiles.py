"""Exact quantiles per group, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import cut_lineage

# Different values of a group up to which one task finds its quantiles (a few megabytes).
SPREAD_ABOVE = 100_000


def value_counts(df: DataFrame, keys: list[str], value: str, *more: Column) -> DataFrame:
    """How many rows (``_n``) have each value of a group, stored; null values do not count.

    ``more`` are further aggregates to take in the same pass.
    """
    return cut_lineage(df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"), *more),
                       "value-counts")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                    spread_above: int = SPREAD_ABOVE, counts: DataFrame | None = None) -> DataFrame:
    """Interpolated quantiles of ``value`` per ``keys``, each row counting once.

    Rows are first reduced to counts per value.  Groups with more than
    ``spread_above`` different values are then ranked over several tasks, with
    the same results.  Null values do not count; a group without others has no row.
    ``counts`` are the ``value_counts``, if the caller has them.
    """
    counts = value_counts(df, keys, value) if counts is None else counts
    large = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_values")).where(F.col("_values") > spread_above)
    if large.isEmpty():
        return _in_one_task(counts, keys, value, quantiles)
    other, same = _renamed(large.drop("_values"), keys)
    return _in_one_task(counts.join(other, same, "left_anti"), keys, value, quantiles).unionByName(
        _over_parts(value_parts(counts.join(other, same, "left_semi"), keys, value), keys, value, quantiles))


def _renamed(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with its keys renamed, and the conditions that join it to a table with the same keys, nulls included."""
    return (df.withColumnsRenamed({k: f"_of_{k}" for k in keys}), [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])


def _in_one_task(counts: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *[F.percentile(value, F.lit(q), F.col("_n")).alias(name) for name, q in quantiles.items()])


def value_parts(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Value counts stored in parts (``_part``) that are ordered by group and value; large groups span several."""
    return cut_lineage(
        counts.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()), "value-parts")


def _over_parts(parts: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Quantiles by rank: the totals of a group's parts, one row each, tell which
    parts hold the wanted ranks, and only these are counted through, each by itself."""
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = {name: F.col("_last") * F.lit(float(q)) for name, q in quantiles.items()}
    ranks = F.array(*[end(place) for place in places.values() for end in (F.floor, F.ceil)])
    spans = parts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_rows")).withColumns({
        "_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)), "_last": F.sum("_rows").over(group) - 1})
    wanted = spans.withColumn("_ranks", F.filter(
        ranks, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_rows")))).where(F.size("_ranks") > 0)

    other, same = _renamed(wanted.drop("_rows"), [*keys, "_part"])
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    through = parts.join(other, same).withColumn("_through", F.col("_before") + F.sum("_n").over(within))
    found = through.withColumn("_ranks", F.filter(
        "_ranks", lambda r: (r < F.col("_through")) & (r >= F.col("_through") - F.col("_n")))).where(F.size("_ranks") > 0)

    def at(rank: Column) -> Column:
        return F.max(F.when(F.array_contains("_ranks", rank), F.col(value)))

    ends = found.groupBy(*keys, "_last").agg(
        *[at(end(place)).alias(f"_{side}_{name}") for name, place in places.items()
          for side, end in (("low", F.floor), ("high", F.ceil))])
    return ends.select(*keys, *[
        F.when(F.col(f"_low_{name}") == F.col(f"_high_{name}"), F.col(f"_low_{name}")).otherwise(
            (F.ceil(place) - place) * F.col(f"_low_{name}") + (place - F.floor(place)) * F.col(f"_high_{name}"))
        .cast("double").alias(name) for name, place in places.items()])
