"""Row numbers and running sums over a whole table, computed in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import cut_lineage


def with_running_totals(df: DataFrame, order: list[Column], sums: dict[str, str] | None = None,
                        row_number: str = "row_number", name: str = "running") -> DataFrame:
    """Add each row's number from 1 and the running sums of some columns, in ``order``.

    ``sums`` maps a new column to the column it adds up, the row itself
    included.  A plain window over the whole table would put every row into one
    task.  Here the rows are range-partitioned and stored; each part numbers
    and sums its own rows, and the totals of the parts before it, one row per
    part, are added.  ``order`` should leave no ties where results must not
    depend on chance.  An empty table stays empty.
    """
    sums = sums or {}
    part = "_part"
    parts = cut_lineage(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), name)
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(part).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_sum_{new}") for new, c in sums.items()],
    ).select(part, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c)
                     for c in ["_rows", *[f"_sum_{new}" for new in sums]]])
    within = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.withColumn(row_number, F.row_number().over(Window.partitionBy(part).orderBy(*order)))
        .withColumns({new: F.coalesce(F.sum(c).over(within), F.lit(0)) for new, c in sums.items()})
        .join(F.broadcast(offsets), part)
        .withColumns({row_number: F.col(row_number) + F.col("_rows"),
                      **{new: F.col(new) + F.col(f"_sum_{new}") for new in sums}})
        .select(*df.columns, row_number, *sums)
    )


def with_sum_of_larger(df: DataFrame, value: str, new: str, name: str = "larger") -> DataFrame:
    """Add the sum of ``value`` over all rows whose value is at least the row's, equal ones included."""
    df = cut_lineage(df, name)
    values = df.groupBy(value).agg(F.sum(value).alias("_sum"))
    through = with_running_totals(values, [F.col(value).desc()], {new: "_sum"}, name=name)
    return df.join(through.select(value, new), value, "left").select(*df.columns, new)
