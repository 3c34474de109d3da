"""Continuous intake of the landing feed into a clean ledger, with rollups that stay current.

Each trigger merges its rows into the stored ledger (``spendlens.plans.refresh``).
Of each line id only the copy with the smallest ``record_seq`` counts, and it
stays if it passes the row-level error checks.  A smaller number that arrives
later therefore corrects the ledger, however the feed was cut into batches, and
the stream itself holds no state.  The item price-outlier check needs the whole
ledger and is not applied.

Ledger and rollups switch to their next version together, with the trigger's
number, so a trigger that runs again after a stop is not merged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions import ratio, sum_money
from spendlens.plans.refresh import Rollup, merge_rows
from spendlens.sources import versions
from spendlens.sources.ledger import RAW_SCHEMA


def read_landing(spark: SparkSession, landing_dir: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files as a stream with the declared raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def monthly_spend_rollup(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        sum_money("line_spend").alias("spend"), F.count(F.lit(1)).alias("lines"))


def supplier_delivery_rollup(clean: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return clean.groupBy("supplier_id").agg(
        n.alias("lines"),
        ratio(F.count_if("on_time"), n).alias("on_time_rate"),
        ratio(F.count_if("is_defect"), n).alias("defect_rate"),
        sum_money("line_spend").alias("spend"))


#: Rollups that a stream can keep, by name.
ROLLUPS = {
    "monthly_spend": Rollup("order_month", monthly_spend_rollup),
    "supplier_delivery": Rollup("supplier_id", supplier_delivery_rollup),
}


def stream_clean_ledger(spark: SparkSession, landing_dir: str, folder: str, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, rollups: dict[str, Rollup] | None = None):
    """Start the stream from ``landing_dir`` into the ledger in ``folder``."""
    def merge(batch: DataFrame, trigger: int) -> None:
        through = versions.latest(batch.sparkSession, folder).through
        if through is None or trigger > through:
            merge_rows(batch, folder, trigger, price_check=False, rollups=rollups)

    q = (read_landing(spark, landing_dir, glob, max_files_per_trigger)
         .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()
