"""Extreme unit prices as they could be seen on the night they landed.

The price check of the clean ledger compares a price with all others of its
item, later ones included.  An alert can only use what has landed so far, so
every item needs its median and deviation as of each nightly batch.

These follow from price counts that are carried from batch to batch.  So that
one busy item does not become one long task, its history is cut into months: a
task starts from the counts of all months before and adds one batch at a time.
It holds an item's different prices and one month's counts, not its lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.quality import is_outlier
from spendlens.params import DEFAULT, Params
from spendlens.session import cut_lineage
from spendlens.sources.ledger import as_ledger

_STATS = "item string, batch_id long, n_prices long, item_median double, item_mad double"


def _middle(values: np.ndarray, through: np.ndarray) -> float:
    """The median of sorted values, where ``through`` counts the prices up to each."""
    low, high = np.searchsorted(through, [(through[-1] - 1) // 2, through[-1] // 2], "right")
    return 0.5 * values[low] + 0.5 * values[high]


def _month_of_stats(counts: pd.DataFrame) -> pd.DataFrame:
    """An item's statistics after each batch of a month; rows without a batch are what was known before."""
    prices, place = np.unique(counts["unit_price"].to_numpy(), return_inverse=True)
    n, batch = counts["n"].to_numpy(), counts["batch_id"].fillna(-1).to_numpy(np.int64)
    order = np.argsort(batch, kind="stable")
    names, starts = np.unique(batch[order], return_index=True)
    known, out = np.zeros(len(prices), np.int64), []
    for name, rows in zip(names, np.split(order, starts[1:])):
        np.add.at(known, place[rows], n[rows])
        if name < 0:
            continue
        median = _middle(prices, np.cumsum(known))
        away = np.abs(prices - median)
        nearest = np.argsort(away, kind="stable")
        out.append((name, known.sum(), median, _middle(away[nearest], np.cumsum(known[nearest]))))
    stats = pd.DataFrame(out, columns=["batch_id", "n_prices", "item_median", "item_mad"])
    stats.insert(0, "item", counts["item"].iloc[0])
    return stats


def _month(batch: str) -> Column:
    """Months since year 0 of a batch number yyyyMMdd."""
    return F.expr(f"CAST({batch} DIV 10000 * 12 + {batch} DIV 100 % 100 AS INT)")


def stats_by_batch(parsed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Number, median and median absolute deviation of an item's prices as of each batch that has it.

    ``known`` are the ``item_price_counts`` of all earlier batches; without
    them, nothing was known before ``parsed``.  Batches are numbered yyyyMMdd.
    Rows without a price do not count.
    """
    landed = cut_lineage(parsed.where("unit_price IS NOT NULL").groupBy("item", "batch_id", "unit_price").agg(
        F.count(F.lit(1)).alias("n")).withColumn("month", _month("batch_id")), "landed-prices")
    first, last = (landed.agg(end("month")).scalar() for end in (F.min, F.max))
    earlier = landed.groupBy("item", "unit_price", "month").agg(F.sum("n").alias("n"))
    if known is not None:
        earlier = earlier.unionByName(known.select("item", "unit_price", "n", (first - 1).alias("month")))
    # One row per later month; months are few, whatever the number of lines.
    before = (earlier.where(F.col("month") < last)
              .withColumn("month", F.explode(F.sequence(F.col("month") + 1, last)))
              .groupBy("item", "unit_price", "month").agg(F.sum("n").alias("n"))
              .withColumn("batch_id", F.lit(None).cast("long")))
    return landed.unionByName(before).groupBy("item", "month").applyInPandas(_month_of_stats, _STATS)


def nightly_price_alerts(raw: DataFrame, params: Params = DEFAULT, known: DataFrame | None = None) -> DataFrame:
    """Raw rows whose price was an outlier among those known when their batch landed.

    An item raises alerts from ``params.alert_min_prices`` known prices on.
    ``confirmed`` tells whether the check over all prices up to the last batch
    of ``raw`` flags the row too.  Alerts of a batch never change later, apart
    from ``confirmed``.  Repeated rows give an alert each.

    For one night's alerts, pass only that night's rows and, as ``known``, the
    ``item_prices`` kept with a published ledger as of the night before.
    """
    parsed = as_ledger(raw.select("batch_id", "record_seq", "po_line_id", "item", "unit_price"))
    stats = cut_lineage(stats_by_batch(parsed, known), "nightly-prices")
    final = stats.groupBy("item").agg(
        F.max_by(F.struct("item_median", "item_mad"), "batch_id").alias("final"))
    by_night = stats.where(F.col("n_prices") >= params.alert_min_prices).join(final, "item")
    alert = is_outlier(F.col("item_median"), F.col("item_mad"), params)
    confirmed = is_outlier(F.col("final.item_median"), F.col("final.item_mad"), params)
    return parsed.join(by_night, ["item", "batch_id"]).where(alert).select(
        "batch_id", "record_seq", "po_line_id", "item", "unit_price", "n_prices", "item_median", "item_mad",
        confirmed.alias("confirmed"))
