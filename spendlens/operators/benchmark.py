"""Price benchmarking against peer groups of item and region tier.

Peer-group quantiles are exact and interpolated.  Lines are first counted
per ``(item, region_tier, unit_price)`` in a map-side combined aggregate, and
the quantile is found in those counts by rank.  A hot item therefore shrinks to
its distinct prices first, and even these are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, ratio, round_even, sum_money
from spendlens.functions.quantiles import exact_quantiles, value_counts
from spendlens.params import DEFAULT, Params
from spendlens.session import cut_lineage

PEER = ["item", "region_tier"]
SUPPLIER = ["supplier_id", "supplier_name"]


def add_region_tier(L: DataFrame, region_tiers: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Tier of ``supplier_country``; unlisted and null countries get the default.

    The tier table is a fixed parameter table (one row per country), so it
    is broadcast.
    """
    tiers = F.broadcast(region_tiers.select(
        F.col("country").alias("supplier_country"), F.col("region_tier").alias("_tier")))
    return (L.join(tiers, "supplier_country", "left")
            .withColumn("region_tier", F.coalesce(F.col("_tier"), F.lit(params.default_region_tier)))
            .drop("_tier")
            .select(*L.columns, "region_tier"))


def group_category(L: DataFrame, keys: list[str]) -> DataFrame:
    """The category of each group of items; the lines of each category are merged first, so that none is sorted for a text minimum."""
    merged = L.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("_lines"))
    return merged.where("_lines > 0").groupBy(*keys).agg(F.min("category").alias("category"))


def peer_sources(Lt: DataFrame, *more: Column) -> DataFrame:
    """The ledger summed to a row per supplier, category and peer group; sums and extremes of prices are exact.

    ``more`` are further aggregates to take in the same pass.
    """
    return Lt.groupBy(*SUPPLIER, "category", *PEER).agg(
        exact_sum(F.col("unit_price") * F.col("quantity")).alias("value"),
        exact_sum("quantity").alias("quantity"),
        exact_sum("line_spend").alias("spend"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count(F.lit(1)).alias("lines"), *more)


def price_spread(counts: DataFrame) -> DataFrame:
    """Coefficient of variation of the prices per peer group, from the ``value_counts`` of ``unit_price``."""
    price, n = F.col("unit_price"), F.col("_n")
    means = counts.groupBy(*PEER).agg((F.sum(price * n) / F.sum(n)).alias("_mean"),
                                      (F.min(price) == F.max(price)).alias("_one_price"))
    spread = F.when(F.any_value("_one_price"), F.lit(0.0)).otherwise(
        F.sqrt(F.sum(F.pow(price - F.col("_mean"), 2) * n) / F.sum(n)))
    return counts.join(means, PEER).groupBy(*PEER).agg(ratio(spread, F.any_value("_mean")).alias("price_cv"))


def benchmark_reference(Lt: DataFrame, params: Params = DEFAULT, sources: DataFrame | None = None,
                        counts: DataFrame | None = None) -> DataFrame:
    """Reference (p50) and competitive (p25) prices and statistics per peer group.

    ``sources`` are the ledger's ``peer_sources`` and ``counts`` the ``value_counts``
    of its prices, if the caller has them stored.
    """
    counts = value_counts(Lt, PEER, "unit_price") if counts is None else counts
    quant = exact_quantiles(Lt, PEER, "unit_price", {
        "reference_price": params.reference_percentile,
        "competitive_price": params.competitive_percentile,
    }, counts=counts)
    sources = cut_lineage(peer_sources(Lt), "peer-sources") if sources is None else sources
    stats = sources.groupBy(*PEER).agg(
        ratio(F.sum("value"), F.sum("quantity")).alias("weighted_avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("lines").alias("n_txns"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
        F.sum("spend").cast("double").alias("group_spend"),
    )
    out = stats.dropna(subset=PEER).join(price_spread(counts), PEER, "left").join(quant, PEER, "left").join(group_category(sources, PEER), PEER, "left")
    return out.select(
        *PEER, "reference_price", "competitive_price", "weighted_avg_price", "min_price",
        "max_price", "price_cv", "n_txns", "n_suppliers", "group_spend",
        ((F.col("n_txns") >= params.min_txns) & (F.col("n_suppliers") >= params.min_suppliers))
        .alias("benchmarkable"),
        "category")


def benchmark_line_detail(Lt: DataFrame, ref: DataFrame) -> DataFrame:
    """Tiered ledger lines of benchmarkable groups with the group's prices.

    The reference table has one row per peer group; adaptive execution
    broadcasts it when its measured size is under the broadcast threshold
    and falls back to a shuffle join otherwise.
    """
    prices = ref.where("benchmarkable").select(*PEER, "reference_price", "competitive_price",
                                              F.col("n_suppliers").alias("group_suppliers"))
    return Lt.join(prices, PEER)


BENCHMARK_LINE_COLUMNS = [
    "po_line_id", "supplier_id", "business_unit", "item", "region_tier", "contract_status",
    "quantity", "unit_price", "line_spend", "reference_price", "competitive_price",
]


def benchmark_lines(BLd: DataFrame) -> DataFrame:
    return BLd.select(*BENCHMARK_LINE_COLUMNS)


def supplier_item_premium(sources: DataFrame, ref: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Quantity-weighted supplier price per item and tier against the peer prices.

    ``sources`` are the ledger's ``peer_sources``; those of benchmarkable groups are kept.
    """
    keys = ["supplier_id", "supplier_name", "category", "item", "region_tier"]
    g = benchmark_line_detail(sources, ref).select(
        *keys, ratio("value", "quantity").alias("supplier_price"), "reference_price", "competitive_price",
        F.col("quantity").cast("double").alias("quantity"), F.col("spend").cast("double").alias("spend"), "lines")
    sp, ref, comp = F.col("supplier_price"), F.col("reference_price"), F.col("competitive_price")
    premium = ratio(sp, ref) - 1
    return g.select(
        *keys, "supplier_price", "reference_price", "competitive_price", "quantity", "spend", "lines",
        premium.alias("price_premium"),
        round_even(ratio(100 * sp, ref), 1).alias("price_index"),
        (ratio(sp, comp) - 1).alias("premium_vs_competitive"),
        (premium > params.overpriced_premium).alias("overpriced"),
        F.greatest((sp - ref) * F.col("quantity"), F.lit(0.0)).alias("excess_spend_vs_reference"),
    )


def supplier_price_position(sip: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Each supplier's spend-weighted premium, overpriced share and persistence."""
    over = F.col("overpriced")
    g = sip.groupBy("supplier_id", "supplier_name").agg(
        sum_money("spend").alias("benchmarked_spend"),
        F.sum(F.col("price_premium") * F.col("spend")).alias("_wp"),
        F.coalesce(exact_sum(F.when(over, F.col("spend"))), F.lit(0)).cast("double").alias("overpriced_spend"),
        F.count_distinct("item").alias("n_items"),
        F.count_distinct(F.when(over, F.col("item"))).alias("n_overpriced_items"),
        sum_money("excess_spend_vs_reference").alias("excess_spend_vs_reference"),
    )
    wpp = F.coalesce(ratio(F.col("_wp"), F.col("benchmarked_spend")), F.lit(0.0))
    share = F.coalesce(ratio(F.col("overpriced_spend"), F.col("benchmarked_spend")), F.lit(0.0))
    return g.select(
        "supplier_id", "supplier_name", "benchmarked_spend",
        wpp.alias("weighted_price_premium"),
        round_even(100 * (1 + wpp), 1).alias("weighted_price_index"),
        "overpriced_spend",
        share.alias("overpriced_share"),
        "n_items", "n_overpriced_items", "excess_spend_vs_reference",
        ((share > params.persistent_share) & (F.col("n_overpriced_items") >= params.persistent_min_items))
        .alias("persistent_premium"),
    )


def category_price_dispersion(ref: DataFrame, sip: DataFrame) -> DataFrame:
    """Dispersion of benchmarkable groups per category and the spend-weighted premium."""
    cv = ref.where("benchmarkable").groupBy("category").agg(
        F.avg("price_cv").alias("mean_price_cv"),
        F.max("price_cv").alias("max_price_cv"),
        F.count(F.lit(1)).alias("benchmarkable_groups"))
    prem = sip.groupBy("category").agg(
        ratio(F.sum(F.col("price_premium") * F.col("spend")), exact_sum("spend"))
        .alias("weighted_price_premium"))
    return cv.join(prem, "category", "left")


def bu_price_position(BLd: DataFrame) -> DataFrame:
    """Business-unit price position; excess is floored per line."""
    price, ref = F.col("unit_price"), F.col("reference_price")
    return BLd.groupBy("business_unit").agg(
        sum_money("line_spend").alias("benchmarked_spend"),
        ratio(F.sum((ratio(price, ref) - 1) * F.col("line_spend")), exact_sum("line_spend"))
        .alias("weighted_price_premium"),
        sum_money(F.greatest((price - ref) * F.col("quantity"), F.lit(0.0)))
        .alias("excess_spend_vs_reference"),
    )


def benchmark_kpis(L: DataFrame, ref: DataFrame, sip: DataFrame, spp: DataFrame) -> DataFrame:
    """Coverage, overpriced combinations, excess spend and overpriced suppliers."""
    bench = ref.where("benchmarkable")
    total = L.agg(exact_sum("line_spend")).scalar()
    over = sip.where("overpriced")
    return L.sparkSession.range(1).select(
        bench.agg(F.count(F.lit(1))).scalar().alias("benchmarkable_groups"),
        round_even(ratio(bench.agg(exact_sum("group_spend")).scalar(), total), 4)
        .alias("benchmarkable_spend_share"),
        over.agg(F.count(F.lit(1))).scalar().alias("overpriced_supplier_item_combos"),
        over.agg(F.avg("price_premium")).scalar().alias("avg_overpriced_premium"),
        sip.agg(F.coalesce(sum_money("excess_spend_vs_reference"), F.lit(0.0))).scalar()
        .alias("total_excess_vs_reference"),
        spp.agg(F.count_if(F.col("overpriced_spend") > 0)).scalar().alias("n_overpriced_suppliers"),
        spp.agg(F.count_if("persistent_premium")).scalar().alias("n_persistent_premium_suppliers"),
    )


def approx_peer_group_quantiles(Lt: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p25 per peer group from a mergeable sketch.

    ``percentile_approx`` returns observed prices whose rank error is at
    most ``n/accuracy``, with bounded memory per group however large it is.
    """
    return Lt.groupBy(*PEER).agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.percentile_approx("unit_price", [0.5, 0.25], accuracy).alias("_q"),
    ).select(*PEER, "n_txns", F.col("_q")[0].alias("approx_p50"), F.col("_q")[1].alias("approx_p25"))


def volume_discounts(Lt: DataFrame, ref: DataFrame) -> DataFrame:
    """Whether larger orders get lower unit prices, per benchmarkable peer group.

    ``elasticity`` is the slope of log price over log quantity, each less its
    mean over the supplier's own lines in the group, so that cheap and dear
    suppliers are not compared with each other.  Suppliers are reduced to
    variances first; the figures are null where none has orders of different
    size.
    """
    x, y, n = F.ln("quantity"), F.ln("unit_price"), F.count(F.lit(1))
    groups = ref.where("benchmarkable").select(*PEER)
    own = Lt.groupBy(*PEER, *SUPPLIER).agg(
        n.alias("n"), (F.var_pop(x) * n).alias("xx"), (F.var_pop(y) * n).alias("yy"), (F.covar_pop(x, y) * n).alias("xy"))
    sums = own.join(groups, PEER).groupBy(*PEER).agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("suppliers"), *[F.sum(c).alias(c) for c in ("xx", "yy", "xy")])
    slope, free = ratio("xy", "xx"), F.col("lines") - F.col("suppliers") - 1
    left = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return sums.select(
        *PEER, "lines", "suppliers", slope.alias("elasticity"), (1 - F.pow(F.lit(2.0), slope)).alias("discount_on_doubling"),
        F.when(free > 0, F.sqrt(ratio(left, free * F.col("xx")))).alias("std_error"))
