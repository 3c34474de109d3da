"""What later records changed: re-sent copies of ledger lines, and the decisions on suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators import quality
from spendlens.sources.ledger import LEDGER_COLUMNS, parse_date

SUPPLIER = ["supplier_id", "supplier_name"]
STATUS = ["recommendation", "risk_band", "performance_tier"]
AMOUNTS = ["spend", "savings_base"]


def resent_line_changes(raw: DataFrame) -> DataFrame:
    """One row per re-sent copy of a line that differs from the copy before it.

    The clean ledger keeps first copies, so these corrections are not in it.
    Columns are compared as landed: text with its case and spaces, numbers by
    value, NaN as null.  Replays of one record count once.  Only rows of line
    ids that repeat are compared.
    """
    numbers = {c: F.when(~F.isnan(c), F.col(c)) for c in ("quantity", "unit_price", "line_spend")}
    repeated = quality.repeated_lines(raw)
    copies = (raw.select(*LEDGER_COLUMNS, "record_seq").join(repeated.select("po_line_id"), "po_line_id", "left_semi")
              .withColumns(numbers).dropDuplicates(["po_line_id", "record_seq"]))
    before = Window.partitionBy("po_line_id").orderBy("record_seq")
    pairs = copies.withColumn("old", F.lag(F.struct(*LEDGER_COLUMNS, "record_seq")).over(before)).where("old IS NOT NULL")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in LEDGER_COLUMNS]))
    kept = quality.clean_ledger(raw, columns=["po_line_id"]).join(repeated.select("po_line_id"), "po_line_id", "left_semi")
    return (pairs.withColumn("changed_columns", changed).where(F.size("changed_columns") > 0)
            .join(kept.withColumn("kept", F.lit(True)), "po_line_id", "left")
            .select("po_line_id", "record_seq", F.col("old.record_seq").alias("previous_seq"), "changed_columns",
                    F.datediff(parse_date("delivery_date"), parse_date("old.delivery_date")).alias("delivery_shift_days"),
                    F.coalesce("kept", F.lit(False)).alias("in_clean_ledger")))


def supplier_status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each supplier's recommendation, risk band and tier in two sets of ``supplier_recommendations``.

    ``status`` is new, gone, changed or unchanged; changes of amounts alone do not count.
    """
    def side(df: DataFrame, when: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{c}_{when}") for c in SUPPLIER],
                         *[F.col(c).alias(f"{c}_{when}") for c in STATUS + AMOUNTS], F.lit(True).alias(f"in_{when}"))

    same = F.lit(True)
    for c in SUPPLIER:
        same = same & F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    differs = F.lit(False)
    for c in STATUS:
        differs = differs | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    status = (F.when(F.col("in_before").isNull(), "new").when(F.col("in_after").isNull(), "gone")
              .when(differs, "changed").otherwise("unchanged"))
    return side(before, "before").join(side(after, "after"), same, "full").select(
        *[F.coalesce(f"{c}_after", f"{c}_before").alias(c) for c in SUPPLIER], status.alias("status"),
        *[f"{c}_{when}" for c in STATUS + AMOUNTS for when in ("before", "after")])
