"""Data-quality checks and the clean ledger.

Twelve checks look at the raw landed rows independently, so one row can
count in several.  Error checks remove a row; warnings keep it.  The clean
ledger keeps, for every ``po_line_id``, its first landed copy (smallest
``record_seq``) when that copy fails no error check; a bad first copy thus
also removes its later copies.

Scale notes: nearly every line id has one row.  Ids that repeat are counted
first, by a hash aggregate over the ids alone, and only their rows are compared;
all others go straight from the scan into the ledger, neither shuffled nor
sorted.  Whole-row copies are looked for among the same rows.  Item price
statistics are exact medians computed from ``(item, price)`` counts, which shrink
any item, however hot, to its distinct prices before the per-item quantile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import ratio, round_even
from spendlens.params import DEFAULT, Params
from spendlens.session import cut_lineage
from spendlens.sources.ledger import LANDING_COLUMNS, LEDGER_COLUMNS, as_ledger

VALID_CONTRACT_STATUS = ["On-Contract", "Off-Contract"]
VALID_QUALITY_OUTCOME = ["OK", "MINOR_DEFECT", "MAJOR_DEFECT", "REJECTED"]
DEFECT_OUTCOMES = ["MAJOR_DEFECT", "REJECTED"]

# Report order of the checks: (name, severity, action).
CHECKS = [
    ("duplicate_po_line_id", "error", "remove later copies of a line id"),
    ("exact_duplicate_rows", "warning", "flag repeated rows"),
    ("missing_supplier", "error", "remove row"),
    ("missing_unit_price", "error", "remove row"),
    ("nonpositive_quantity", "error", "remove row"),
    ("nonpositive_unit_price", "error", "remove row"),
    ("delivery_before_order", "error", "remove row"),
    ("missing_or_unparseable_date", "warning", "keep row, flag it"),
    ("delivery_slip_gt_120d", "warning", "keep row, flag it"),
    ("extreme_unit_price_outlier", "error", "remove row"),
    ("invalid_contract_status", "warning", "repair label to Off-Contract"),
    ("invalid_quality_label", "warning", "keep label, flag it"),
]
ROW_ERROR_CHECKS = [
    "missing_supplier", "missing_unit_price", "nonpositive_quantity",
    "nonpositive_unit_price", "delivery_before_order",
]
ROW_WARNING_CHECKS = [
    "missing_or_unparseable_date", "delivery_slip_gt_120d",
    "invalid_contract_status", "invalid_quality_label",
]
# Error checks in the order a rejected row lists them.
REJECT_ORDER = ["duplicate_po_line_id"] + ROW_ERROR_CHECKS + ["extreme_unit_price_outlier"]

CLEAN_COLUMNS = LEDGER_COLUMNS + [
    "record_seq", "on_time", "lead_time_days", "promised_lead_days", "delay_days",
    "is_defect", "order_month", "order_quarter", "order_year",
]


def _is_valid(c: Column, labels: list[str]) -> Column:
    return F.coalesce(c.isin(labels), F.lit(False))


def row_checks(params: Params = DEFAULT) -> dict[str, Column]:
    """Boolean columns of the checks that need only the row itself."""
    order, promised, delivery = F.col("order_date"), F.col("promised_date"), F.col("delivery_date")
    return {
        "missing_supplier": F.col("supplier_id").isNull() | F.col("supplier_name").isNull(),
        "missing_unit_price": F.col("unit_price").isNull(),
        "nonpositive_quantity": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
        "nonpositive_unit_price": F.coalesce(F.col("unit_price") <= 0, F.lit(False)),
        "delivery_before_order": F.coalesce(delivery < order, F.lit(False)),
        "missing_or_unparseable_date": order.isNull() | promised.isNull() | delivery.isNull(),
        "delivery_slip_gt_120d": F.coalesce(
            F.datediff(delivery, promised) > params.slip_warning_days, F.lit(False)),
        "invalid_contract_status": ~_is_valid(F.col("contract_status"), VALID_CONTRACT_STATUS),
        "invalid_quality_label": ~_is_valid(F.col("quality_outcome"), VALID_QUALITY_OUTCOME),
    }


def flag_rows(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Parse the raw rows and add one boolean column per row-level check."""
    return as_ledger(raw).withColumns(row_checks(params))


def item_price_counts(parsed: DataFrame) -> DataFrame:
    """How many raw rows have each price of an item; counts of separate row sets add up."""
    return (parsed.where(F.col("unit_price").isNotNull())
            .groupBy("item", "unit_price").agg(F.count(F.lit(1)).alias("n")))


def item_price_stats(parsed: DataFrame) -> DataFrame:
    """Exact median and median absolute deviation of unit price per item.

    Over every raw row with a price, copies and negative prices included.
    """
    return stats_from_counts(item_price_counts(parsed))


def stats_from_counts(counts: DataFrame) -> DataFrame:
    """Median and median absolute deviation per item from ``item_price_counts``.

    The result, a row per item, is stored: its measured size then lets the
    join broadcast it, where a plan would shuffle the ledger by item.
    """
    medians = counts.groupBy("item").agg(
        F.percentile("unit_price", F.lit(0.5), F.col("n")).alias("item_median"))
    deviations = (counts.join(medians, "item")
                  .select("item", F.abs(F.col("unit_price") - F.col("item_median")).alias("dev"), "n"))
    mads = deviations.groupBy("item").agg(F.percentile("dev", F.lit(0.5), F.col("n")).alias("item_mad"))
    return cut_lineage(medians.join(mads, "item"), "item-prices")


def _robust_z(median: Column, mad: Column, params: Params) -> Column:
    return F.when(mad != 0, F.lit(params.mad_consistency) * F.abs(F.col("unit_price") - median) / mad)


def is_outlier(median: Column, mad: Column, params: Params = DEFAULT) -> Column:
    """Whether a row's unit price is extreme for an item with this median and deviation."""
    price = F.col("unit_price")
    return F.coalesce(
        (price > 0) & ((price > params.outlier_median_cap * median)
                       | F.coalesce(_robust_z(median, mad, params) > params.outlier_mad_z, F.lit(False))),
        F.lit(False))


def flag_outliers(flagged: DataFrame, stats: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Attach item statistics and the ``extreme_unit_price_outlier`` flag."""
    med, mad = F.col("item_median"), F.col("item_mad")
    return (flagged.join(stats, "item", "left")
            .withColumn("robust_z", _robust_z(med, mad, params))
            .withColumn("extreme_unit_price_outlier", is_outlier(med, mad, params)))


def flagged_raw(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every raw row with all row-level and outlier flags."""
    parsed = flag_rows(raw, params)
    return flag_outliers(parsed, item_price_stats(parsed), params)


def repeated_lines(parsed: DataFrame) -> DataFrame:
    """Each ``po_line_id`` with several rows and their number, stored so that its size is known."""
    counts = parsed.groupBy("po_line_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return cut_lineage(counts.where("n_rows > 1"), "repeated-lines")


def first_copies(df: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The copy with the smallest ``record_seq`` per ``po_line_id``.

    ``repeated`` are the ``repeated_lines``, if the caller has them.
    """
    repeated = repeated_lines(df) if repeated is None else repeated
    cols = [c for c in df.columns if c != "po_line_id"]
    picked = _of_lines(df, repeated, "left_semi").groupBy("po_line_id").agg(
        F.min_by(F.struct(*cols), F.col("record_seq")).alias("r"))
    return _of_lines(df, repeated, "left_anti").unionByName(picked.select("po_line_id", "r.*"))


def _of_lines(df: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """The rows of ``df`` whose line id is in ``lines`` (``left_semi``) or is not (``left_anti``); null is an id too."""
    ids = lines.select(F.col("po_line_id").alias("_id"))
    return df.join(ids, F.col("po_line_id").eqNullSafe(F.col("_id")), how)


@dataclass(frozen=True)
class RawFacts:
    """What cleaning and its report both need to know of all raw rows; small, stored tables."""

    prices: DataFrame
    repeated: DataFrame


def raw_facts(raw: DataFrame) -> RawFacts:
    parsed = as_ledger(raw.select("po_line_id", "item", "unit_price"))
    return RawFacts(item_price_stats(parsed), repeated_lines(parsed))


def _any_error(names: list[str]) -> Column:
    out = F.lit(False)
    for n in names:
        out = out | F.col(n)
    return out


def derive_columns(df: DataFrame) -> DataFrame:
    """Recompute line spend and add delivery, defect and period columns."""
    return df.withColumns(_derivations())


def _derivations() -> dict[str, Column]:
    order, promised, delivery = F.col("order_date"), F.col("promised_date"), F.col("delivery_date")
    return {
        "line_spend": round_even(F.col("quantity") * F.col("unit_price"), 2),
        "on_time": F.coalesce(delivery <= promised, F.lit(False)),
        "lead_time_days": F.datediff(delivery, order),
        "promised_lead_days": F.datediff(promised, order),
        "delay_days": F.datediff(delivery, promised),
        "is_defect": _is_valid(F.col("quality_outcome"), DEFECT_OUTCOMES),
        "order_month": F.date_format(order, "yyyy-MM"),
        "order_quarter": F.when(order.isNotNull(), F.concat(
            F.year(order).cast("string"), F.lit("Q"), F.quarter(order).cast("string"))),
        "order_year": F.year(order),
    }


def repair_labels(df: DataFrame) -> DataFrame:
    """Rewrite contract labels outside the valid set to ``Off-Contract``."""
    status = F.col("contract_status")
    return df.withColumn(
        "contract_status",
        F.when(_is_valid(status, VALID_CONTRACT_STATUS), status).otherwise(F.lit("Off-Contract")))


# Raw columns the error checks read.
CHECK_INPUTS = ["po_line_id", "record_seq", "supplier_id", "supplier_name", "item", "quantity",
                "unit_price", "order_date", "delivery_date"]
# Raw columns each derived clean column reads.
DERIVED_INPUTS = {
    "line_spend": ["quantity", "unit_price"],
    "on_time": ["delivery_date", "promised_date"],
    "lead_time_days": ["delivery_date", "order_date"],
    "promised_lead_days": ["promised_date", "order_date"],
    "delay_days": ["delivery_date", "promised_date"],
    "is_defect": ["quality_outcome"],
    "order_month": ["order_date"],
    "order_quarter": ["order_date"],
    "order_year": ["order_date"],
}


def _carried(columns: list[str] | None) -> list[str]:
    """Raw columns to carry through the first-copy aggregate for ``columns``."""
    if columns is None:
        return LEDGER_COLUMNS + ["record_seq"]
    unknown = [c for c in columns if c not in CLEAN_COLUMNS + LANDING_COLUMNS]
    if unknown:
        raise ValueError(f"not clean ledger columns: {unknown}")
    need = set(CHECK_INPUTS)
    for c in columns:
        need |= set(DERIVED_INPUTS.get(c, [c]))
    return [c for c in LEDGER_COLUMNS + LANDING_COLUMNS if c in need]


def surviving_first_copies(raw: DataFrame, params: Params = DEFAULT, columns: list[str] | None = None,
                           facts: RawFacts | None = None) -> DataFrame:
    """First copies that pass every error check, labels not yet repaired.

    Row-level checks depend on the row alone, so fields are parsed and checked
    after the copies are collapsed.  Only the columns the checks and the requested
    clean ``columns`` need travel through the shuffle, so the scan reads no
    more than that.
    """
    carried = _carried(columns)
    facts = facts or raw_facts(raw)
    checks = row_checks(params)
    firsts = as_ledger(first_copies(raw.select(*carried), facts.repeated)).withColumns(
        {k: v for k, v in checks.items() if k in ROW_ERROR_CHECKS or columns is None
         or k == "invalid_contract_status" and "contract_status" in carried})
    firsts = flag_outliers(firsts, facts.prices, params)
    return firsts.where(~_any_error(ROW_ERROR_CHECKS + ["extreme_unit_price_outlier"]))


def clean_ledger(raw: DataFrame, params: Params = DEFAULT, columns: list[str] | None = None) -> DataFrame:
    """The clean ledger L: one row per kept line id, in ``CLEAN_COLUMNS``,
    or only ``columns`` of it (reading only what those need), which may include
    landing columns of the kept copy."""
    return complete_lines(surviving_first_copies(raw, params, columns), columns)


def complete_lines(kept: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The clean ledger's lines from ``surviving_first_copies``: labels repaired, columns derived."""
    if "contract_status" in kept.columns:
        kept = repair_labels(kept)
    wanted = CLEAN_COLUMNS if columns is None else columns
    derive = {k: v for k, v in _derivations().items() if k in wanted}
    return kept.withColumns(derive).select(*wanted)


def repeated_rows(parsed: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row: ``exact_duplicate_rows``, the rows that equal an earlier one in all ledger columns.

    Equal rows have the same line id, so only rows of the ``repeated_lines`` are compared.
    """
    copies = (_of_lines(parsed.select(*LEDGER_COLUMNS), repeated, "left_semi")
              .groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("exact_duplicate_rows"))


def _check_counts(raw: DataFrame, params: Params, facts: RawFacts | None = None) -> DataFrame:
    """One row: ``raw_rows`` and the number of rows each check flags."""
    facts = facts or raw_facts(raw)
    parsed = flag_rows(raw, params)
    row_level = flag_outliers(parsed, facts.prices, params).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col(c)).alias(c) for c in
          ROW_ERROR_CHECKS + ROW_WARNING_CHECKS + ["extreme_unit_price_outlier"]])
    dup_ids = facts.repeated.agg(F.coalesce(F.sum(F.col("n_rows") - 1), F.lit(0)).cast("bigint")
                                 .alias("duplicate_po_line_id"))
    return row_level.crossJoin(dup_ids).crossJoin(repeated_rows(parsed, facts.repeated))


def _check_structs(counts: DataFrame) -> DataFrame:
    """Turn the one-row counts into ``raw_rows`` and an ordered ``checks`` array."""
    structs = [
        F.struct(
            F.lit(name).alias("name"),
            F.col(name).cast("bigint").alias("flagged"),
            F.coalesce(round_even(ratio(100.0 * F.col(name), F.col("raw_rows")), 3),
                       F.lit(0.0)).alias("pct_of_raw"),
            F.lit(action).alias("action"),
            F.lit(severity).alias("severity"),
        )
        for name, severity, action in CHECKS
    ]
    return counts.select("raw_rows", F.array(*structs).alias("checks"))


def quality_checks(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per check: ``name, flagged, pct_of_raw, action, severity``."""
    return _check_structs(_check_counts(raw, params)).select(F.inline("checks"))


def kept_counts() -> list[Column]:
    """What the summary tells of the ``surviving_first_copies``."""
    return [F.count(F.lit(1)).alias("clean_rows"), F.count_if(F.col("invalid_contract_status")).alias("rows_repaired")]


def quality_summary(raw: DataFrame, params: Params = DEFAULT, kept: DataFrame | None = None,
                    counts: dict[str, int] | None = None) -> DataFrame:
    """Raw, clean, removed and repaired row counts and the quality score.

    ``kept`` are the stored ``surviving_first_copies``, or ``counts`` their
    ``kept_counts``, if the caller has them.
    """
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    if counts is None:
        kept = (surviving_first_copies(raw, params) if kept is None else kept).agg(*kept_counts())
    else:
        kept = raw.sparkSession.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()])
    return raw_rows.crossJoin(kept).select(
        "raw_rows", "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("rows_removed"),
        "rows_repaired",
        round_even(ratio(100.0 * F.col("clean_rows"), F.col("raw_rows")), 2).alias("dq_score"))


def quality_report(raw: DataFrame, params: Params = DEFAULT, kept: DataFrame | None = None,
                   facts: RawFacts | None = None, counts: dict[str, int] | None = None) -> DataFrame:
    """The summary columns plus ``checks``, the ordered array of check rows."""
    facts = facts or raw_facts(raw)
    if kept is None and counts is None:
        kept = surviving_first_copies(raw, params, facts=facts)
    checks = _check_structs(_check_counts(raw, params, facts)).select("checks")
    return quality_summary(raw, params, kept, counts).crossJoin(checks)


def rejected_lines(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every raw row that cleaning removes, with the error checks it fails.

    Rows after the first copy of a line id fail ``duplicate_po_line_id``;
    of identical replayed first copies one counts as first.  Replays are
    collapsed by ``record_seq`` before being expanded again, so a heavily
    replayed row is counted map-side.
    """
    flagged = flagged_raw(raw, params)
    keep = ["record_seq", "po_line_id", "supplier_id", "item"] + REJECT_ORDER[1:]
    firsts = flagged.groupBy("po_line_id").agg(F.min("record_seq").alias("first_seq"))
    tagged = flagged.join(firsts, "po_line_id")
    later = (tagged.where(F.col("record_seq") > F.col("first_seq"))
             .select(*keep, F.lit(True).alias("duplicate_po_line_id")))
    at_first = (tagged.where(F.col("record_seq") == F.col("first_seq"))
                .groupBy("record_seq")
                .agg(F.count(F.lit(1)).alias("n"),
                     *[F.any_value(c).alias(c) for c in keep if c != "record_seq"])
                .select(*keep, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy_no"))
                .select(*keep, (F.col("copy_no") > 1).alias("duplicate_po_line_id")))
    rows = later.unionByName(at_first)
    failed = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in REJECT_ORDER]),
                      lambda x: x.isNotNull())
    return (rows.select("record_seq", "po_line_id", "supplier_id", "item",
                        failed.alias("failed_checks"))
            .where(F.size("failed_checks") > 0))


def price_outlier_lines(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Raw rows flagged as extreme price outliers, with their item statistics."""
    return (flagged_raw(raw, params).where(F.col("extreme_unit_price_outlier"))
            .select("record_seq", "po_line_id", "item", "unit_price", "item_median",
                    "item_mad", "robust_z"))


def quality_checks_by_batch(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Row-level check counts per landed extract batch, and late-landing rows."""
    flagged = flag_rows(raw, params)
    late = F.coalesce(F.datediff(F.to_date("loaded_at"), F.col("order_date")) > 7, F.lit(False))
    return flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col(c)).alias(c) for c in ROW_ERROR_CHECKS + ROW_WARNING_CHECKS],
        F.count_if(late).alias("late_rows"))
