"""Runnable jobs: each takes a session and the folder holding the ledger
tables (``po_lines``, ``region_tiers``, ``payment_terms``, ``scenarios``)
and returns the job's result as a DataFrame.

Jobs that publish (the clean ledger, the quality report, the star schema,
the full run and the streams) write under a fresh folder inside the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import dataclasses
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import (
    benchmark,
    changes,
    compliance,
    cube,
    forecast,
    negotiation,
    price_alerts,
    quality,
    recommend,
    reporting,
    risk,
    savings,
    scenarios,
    scorecard,
    sourcing,
    spend,
    sql_layer,
    star,
    trends,
)
from spendlens.params import DEFAULT, Params
from spendlens.plans import refresh
from spendlens.plans.analysis import DECISION_COLUMNS, PRICE_COLUMNS, SCORE_COLUMNS, LedgerAnalysis
from spendlens.session import cut_lineage, shared_output_dir
from spendlens.sources import sinks, versions
from spendlens.sources.ledger import load_inputs
from spendlens.streaming import ledger_stream


def _analysis(spark: SparkSession, data_dir: str, materialize: bool = True,
              params: Params = DEFAULT, columns: list[str] | None = None) -> LedgerAnalysis:
    return LedgerAnalysis.from_dir(spark, data_dir, params, materialize, columns)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_inputs(spark, data_dir).raw


# ---------------------------------------------------------------- quality
def ledger_ingest_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the raw ledger, publish it partitioned by year with its quality
    report, and return the published clean ledger.

    ``out`` names a folder for ``clean_ledger`` and ``quality_report``, from
    which ``LedgerAnalysis.from_published`` can start.
    """
    raw = _raw(spark, data_dir)
    out = out or shared_output_dir(spark, "ledger-ingest")
    facts = quality.raw_facts(raw)
    kept = cut_lineage(quality.surviving_first_copies(raw, facts=facts), "kept-lines")
    sinks.write_clean_ledger(quality.complete_lines(kept), f"{out}/clean_ledger")
    sinks.write_json_document(quality.quality_report(raw, kept=kept, facts=facts), f"{out}/quality_report")
    return spark.read.parquet(f"{out}/clean_ledger").select(*quality.CLEAN_COLUMNS)


def ledger_refresh(spark: SparkSession, data_dir: str, out: str | None = None, since: int = 20260601) -> DataFrame:
    """Bring a published ledger up to date, and show how each order month's figures moved.

    ``out`` is the ledger's folder.  Where it holds none, the batches before
    ``since`` are published first.  Later jobs read the result with
    ``LedgerAnalysis.from_refreshed``.
    """
    raw = _raw(spark, data_dir)
    out = out or shared_output_dir(spark, "published-ledger")
    if not versions.latest(spark, out).number:
        refresh.merge_rows(raw.where(F.col("batch_id") < since), out, since - 1)
    before = refresh.published_ledger(spark, out)
    done = refresh.refresh_ledger(raw, out)
    return refresh.month_changes(spark, before, refresh.published_ledger(spark, out), done)


def resent_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.resent_line_changes(_raw(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_checks(_raw(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(_raw(spark, data_dir))


def quality_report_publish(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    report = quality.quality_report(_raw(spark, data_dir))
    out = out or shared_output_dir(spark, "quality-report")
    sinks.write_json_document(report, out)
    return spark.read.schema(report.schema).json(out)


def rejected_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    rejected = quality.rejected_lines(_raw(spark, data_dir))
    out = out or shared_output_dir(spark, "quarantine")
    sinks.write_table(rejected, out)
    return spark.read.parquet(out)


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_outlier_lines(_raw(spark, data_dir))


def nightly_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_alerts.nightly_price_alerts(_raw(spark, data_dir))


def quality_checks_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_checks_by_batch(_raw(spark, data_dir))


# ---------------------------------------------------------------- spend
def _ledger(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Only ``columns`` of the clean ledger, so the scan reads only what they need."""
    return quality.clean_ledger(_raw(spark, data_dir), columns=list(columns))


def spend_kpis(spark, data_dir):
    L = _ledger(spark, data_dir, "po_id", "supplier_id", "supplier_country", "item", "category", "business_unit",
                "quantity", "unit_price", "line_spend")
    return spend.spend_kpis(cut_lineage(L, "spend-lines"))


def spend_by_supplier(spark, data_dir):
    return spend.spend_by_supplier(_ledger(spark, data_dir, "supplier_id", "supplier_name", "category", "line_spend"))


def spend_by_category(spark, data_dir):
    return spend.spend_by_category(_ledger(spark, data_dir, "category", "line_spend"))


def spend_by_business_unit(spark, data_dir):
    return spend.spend_by_business_unit(_ledger(spark, data_dir, "business_unit", "line_spend"))


def spend_by_country(spark, data_dir):
    return spend.spend_by_country(_ledger(spark, data_dir, "supplier_country", "line_spend"))


def spend_by_item(spark, data_dir):
    return spend.spend_by_item(_ledger(spark, data_dir, "category", "item", "line_spend"))


def spend_monthly(spark, data_dir):
    return spend.spend_monthly(_ledger(spark, data_dir, "order_month", "line_spend"))


def spend_quarterly(spark, data_dir):
    return spend.spend_quarterly(_ledger(spark, data_dir, "order_quarter", "line_spend"))


def spend_monthly_by_category(spark, data_dir):
    return spend.spend_monthly_by_category(_ledger(spark, data_dir, "order_month", "category", "line_spend"))


def pareto_supplier(spark, data_dir):
    return spend.pareto_supplier(_analysis(spark, data_dir).L)


def pareto_category(spark, data_dir):
    return spend.pareto_category(_analysis(spark, data_dir).L)


def pareto_business_unit(spark, data_dir):
    return spend.pareto_business_unit(_analysis(spark, data_dir).L)


def category_supplier_concentration(spark, data_dir):
    return spend.category_supplier_concentration(_ledger(spark, data_dir, "category", "supplier_id", "line_spend"))


def concentration_kpis(spark, data_dir):
    return spend.concentration_kpis(_analysis(spark, data_dir).supplier_categories)


def top_categories(spark, data_dir):
    return reporting.top_categories(spend.spend_by_category(_ledger(spark, data_dir, "category", "line_spend")))


# ---------------------------------------------------------------- benchmarking
def benchmark_reference(spark, data_dir):
    return benchmark.benchmark_reference(cut_lineage(_tiered(
        spark, data_dir, "item", "category", "supplier_id", "supplier_name", "quantity", "unit_price", "line_spend"), "priced-lines"))


def benchmark_lines(spark, data_dir):
    return benchmark.benchmark_lines(_analysis(spark, data_dir).benchmark_detail)


def supplier_item_premium(spark, data_dir):
    return _analysis(spark, data_dir, columns=PRICE_COLUMNS).item_premium


def supplier_price_position(spark, data_dir):
    return _analysis(spark, data_dir, columns=PRICE_COLUMNS).price_position


def category_price_dispersion(spark, data_dir):
    a = _analysis(spark, data_dir, columns=PRICE_COLUMNS)
    return benchmark.category_price_dispersion(a.reference, a.item_premium)


def bu_price_position(spark, data_dir):
    return benchmark.bu_price_position(_analysis(spark, data_dir).benchmark_detail)


def benchmark_kpis(spark, data_dir):
    a = _analysis(spark, data_dir)
    return benchmark.benchmark_kpis(a.L, a.reference, a.item_premium, a.price_position)


def volume_discounts(spark, data_dir):
    a = _analysis(spark, data_dir)
    return benchmark.volume_discounts(a.Lt, a.reference)


def approx_peer_group_quantiles(spark, data_dir):
    return benchmark.approx_peer_group_quantiles(_analysis(spark, data_dir, False).Lt)


# ---------------------------------------------------------------- compliance
def on_contract_reference(spark, data_dir):
    return _analysis(spark, data_dir, False).on_contract_ref


def maverick_lines(spark, data_dir):
    return compliance.maverick_lines(_analysis(spark, data_dir).maverick_detail)


def compliance_by_supplier(spark, data_dir):
    return _analysis(spark, data_dir).compliance_supplier


def compliance_by_category(spark, data_dir):
    a = _analysis(spark, data_dir)
    return compliance.compliance_by_category(a.L, a.maverick_detail)


def compliance_by_business_unit(spark, data_dir):
    return compliance.compliance_by_business_unit(
        _ledger(spark, data_dir, "business_unit", "contract_status", "line_spend"))


def compliance_kpis(spark, data_dir):
    a = _analysis(spark, data_dir)
    return compliance.compliance_kpis(a.L, a.maverick_detail, a.compliance_supplier)


# ---------------------------------------------------------------- scorecard and risk
def supplier_scorecard(spark, data_dir):
    return _analysis(spark, data_dir, columns=SCORE_COLUMNS).scorecard


def scorecard_kpis(spark, data_dir):
    a = _analysis(spark, data_dir)
    return scorecard.scorecard_kpis(a.L, a.scorecard)


def spi_histogram(spark, data_dir):
    return reporting.spi_histogram(_analysis(spark, data_dir, columns=SCORE_COLUMNS).scorecard)


def spend_by_tier(spark, data_dir):
    return reporting.spend_by_tier(_analysis(spark, data_dir, columns=SCORE_COLUMNS).scorecard)


def supplier_risk(spark, data_dir):
    return risk.supplier_risk(_analysis(spark, data_dir).L)


def category_concentration_risk(spark, data_dir):
    return _analysis(spark, data_dir, False).category_risk


def item_source_concentration(spark, data_dir):
    return _analysis(spark, data_dir, False).item_sources


def risk_kpis(spark, data_dir):
    a = _analysis(spark, data_dir)
    return risk.risk_kpis(a.risk, a.category_risk, a.item_sources)


def spend_by_risk_band(spark, data_dir):
    return reporting.spend_by_risk_band(_analysis(spark, data_dir).risk)


def highest_risk_suppliers(spark, data_dir):
    return reporting.highest_risk_suppliers(_analysis(spark, data_dir).risk)


def thinly_sourced_items(spark, data_dir):
    return reporting.thinly_sourced_items(_analysis(spark, data_dir, False).item_sources)


# ---------------------------------------------------------------- savings
def cost_register(spark, data_dir):
    return _analysis(spark, data_dir).cost_register()


def savings_register(spark, data_dir):
    return _analysis(spark, data_dir).register


def savings_by_lever(spark, data_dir):
    return _analysis(spark, data_dir).by_lever


def payment_terms_opportunity(spark, data_dir):
    return _analysis(spark, data_dir, False).payment_terms


def savings_kpis(spark, data_dir):
    a = _analysis(spark, data_dir)
    return savings.savings_kpis(a.L, a.register, a.payment_terms)


def capture_increments(spark, data_dir):
    return reporting.capture_increments(_analysis(spark, data_dir).by_lever)


def savings_waterfall(spark, data_dir):
    return reporting.savings_waterfall(_analysis(spark, data_dir).by_lever)


def top_opportunities(spark, data_dir):
    return reporting.top_opportunities(_analysis(spark, data_dir).register)


def opportunity_matrix(spark, data_dir):
    return reporting.opportunity_matrix(_analysis(spark, data_dir).register)


# ---------------------------------------------------------------- decisions
def supplier_features(spark, data_dir):
    return _analysis(spark, data_dir, columns=DECISION_COLUMNS).features


def supplier_recommendations(spark, data_dir):
    return _analysis(spark, data_dir, columns=DECISION_COLUMNS).recommendations


def supplier_status_changes(spark: SparkSession, data_dir: str, out: str | None = None, since: int = 20260601) -> DataFrame:
    """Compare all suppliers with the last analysis published in ``out``, and publish the new one there.

    Where ``out`` holds none, the batches before ``since`` are analysed and published first.
    """
    inputs, name = load_inputs(spark, data_dir), "supplier_recommendations"
    out = out or shared_output_dir(spark, "published-suppliers")

    def publish(raw: DataFrame) -> versions.Version:
        a = LedgerAnalysis(dataclasses.replace(inputs, raw=raw))
        new = versions.Version(versions.latest(spark, out).number + 1, None, {name: versions.store(a.recommendations, out, name)})
        versions.switch(spark, out, new)
        return new

    before = versions.latest(spark, out)
    if not before.number:
        before = publish(inputs.raw.where(F.col("batch_id") < since))
    after = publish(inputs.raw)
    return changes.supplier_status_changes(before.tables[name].read(spark), after.tables[name].read(spark))


def recommendation_summary(spark, data_dir):
    return recommend.recommendation_summary(_analysis(spark, data_dir, columns=DECISION_COLUMNS).recommendations)


def recommendation_kpis(spark, data_dir):
    return recommend.recommendation_kpis(_analysis(spark, data_dir, columns=DECISION_COLUMNS).recommendations)


def action_plan(spark, data_dir):
    return reporting.action_plan(_analysis(spark, data_dir, columns=DECISION_COLUMNS).recommendations)


def negotiation_priority(spark, data_dir):
    return negotiation.negotiation_priority(_analysis(spark, data_dir, columns=DECISION_COLUMNS).priority)


def top_negotiation_targets(spark, data_dir):
    return negotiation.top_negotiation_targets(_analysis(spark, data_dir, columns=DECISION_COLUMNS).priority)


def negotiation_kpis(spark, data_dir):
    return negotiation.negotiation_kpis(_analysis(spark, data_dir, columns=DECISION_COLUMNS).priority)


# ---------------------------------------------------------------- scenarios
def scenario_optimization(spark, data_dir):
    return _analysis(spark, data_dir).scenario_table


def scenario_kpis(spark, data_dir):
    return scenarios.scenario_kpis(_analysis(spark, data_dir).scenario_table)


def scenario_sweep(spark, data_dir):
    a = _analysis(spark, data_dir)
    return scenarios.scenario_sweep(a.L, a.benchmark_detail, a.maverick_detail, a.inputs.scenarios,
                                    a.payment_terms)


# ---------------------------------------------------------------- SQL layer
def savings_reconciliation(spark, data_dir):
    a = _analysis(spark, data_dir)
    gaps = sql_layer.run_sql_analysis(a.L, "lever_gaps")
    return savings.savings_reconciliation(gaps, a.L, a.benchmark_detail, a.maverick_detail)


def sql_views_register(spark, data_dir):
    a = _analysis(spark, data_dir)
    return sql_layer.register_views(a.L, a.inputs.region_tiers)


def _sql(name):
    def job(spark, data_dir):
        return sql_layer.run_sql_analysis(_analysis(spark, data_dir).L, name)
    job.__name__ = name
    job.__doc__ = f"The SQL analysis ``{name}`` over the clean ledger."
    return job


sql_headline = _sql("sql_headline")
sql_category_share = _sql("sql_category_share")
sql_supplier_pareto = _sql("sql_supplier_pareto")
sql_category_hhi = _sql("sql_category_hhi")
sql_benchmark_view = _sql("sql_benchmark_view")
sql_top_overpayment = _sql("sql_top_overpayment")
sql_compliance_rollup = _sql("sql_compliance_rollup")
sql_maverick_by_category = _sql("sql_maverick_by_category")
sql_scorecard = _sql("sql_scorecard")
sql_savings_summary = _sql("sql_savings_summary")


# ---------------------------------------------------------------- star schema
def _supplier_dimension(a: LedgerAnalysis) -> DataFrame:
    recommendations = a.recommendations  # stores the scores it needs at the same time
    return star.dim_supplier(a.L, a.scorecard, a.risk, recommendations, a.price_position)


def build_star(a: LedgerAnalysis) -> star.StarSchema:
    return star.StarSchema(
        fact=star.fact_po_lines(a.L),
        supplier=_supplier_dimension(a),
        category=star.dim_category(a.L, benchmark.category_price_dispersion(a.reference, a.item_premium)),
        business_unit=star.dim_business_unit(a.L),
        date=star.dim_date(a.L),
    )


def _publish(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a table of the star schema and return what was written."""
    out = f"{shared_output_dir(spark, 'star-schema')}/{name}"
    sinks.write_table(table, out)
    return spark.read.parquet(out)


def fact_po_lines(spark, data_dir):
    return _publish(spark, star.fact_po_lines(_analysis(spark, data_dir, False).L), "fact_po_lines")


def dim_supplier(spark, data_dir):
    return _publish(spark, _supplier_dimension(_analysis(spark, data_dir, columns=DECISION_COLUMNS)), "dim_supplier")


def dim_category(spark, data_dir):
    a = _analysis(spark, data_dir)
    dispersion = benchmark.category_price_dispersion(a.reference, a.item_premium)
    return _publish(spark, star.dim_category(a.L, dispersion), "dim_category")


def dim_business_unit(spark, data_dir):
    ledger = _ledger(spark, data_dir, "business_unit", "supplier_id", "line_spend")
    return _publish(spark, star.dim_business_unit(ledger), "dim_business_unit")


def dim_date(spark, data_dir):
    return _publish(spark, star.dim_date(_ledger(spark, data_dir, "order_date")), "dim_date")


def star_measures(spark, data_dir):
    return star.star_measures(star.StarSchema(star.fact_po_lines(_analysis(spark, data_dir, False).L)))


def quarterly_measures_from_cube(spark, data_dir, out=None):
    """Store a cube of partial results by quarter, category and unit, and read the measures per quarter and category from it.

    ``out`` names the cube's folder; ``cube.cube_measures`` answers other slices from it.
    """
    fact = cut_lineage(star.fact_po_lines(_analysis(spark, data_dir, False).L), "fact")
    out = out or shared_output_dir(spark, "measure-cube")
    sinks.write_table(cube.measure_cube(star.StarSchema(fact, date=star.dim_date(fact)), ["quarter", "category", "business_unit"]), out)
    return cube.cube_measures(spark.read.parquet(out), ["quarter", "category"])


def cumulative_spend_share(spark, data_dir):
    return star.cumulative_spend_share(star.StarSchema(star.fact_po_lines(_analysis(spark, data_dir, False).L)))


def spend_at_risk(spark, data_dir):
    a = _analysis(spark, data_dir)
    return star.spend_at_risk(star.StarSchema(star.fact_po_lines(a.L), a.risk.select("supplier_id", "risk_band")))


def star_schema_publish(spark, data_dir, out=None):
    """Write the five star tables, check fact keys, return written row counts."""
    s = build_star(_analysis(spark, data_dir, columns=list(dict.fromkeys([*DECISION_COLUMNS, *star.FACT_COLUMNS]))))
    out = out or shared_output_dir(spark, "star-schema")
    paths = sinks.write_tables(s.tables(), out)
    written = {n: spark.read.parquet(p) for n, p in paths.items()}
    fact = written["fact_po_lines"]
    orphans = None
    for dim, key in (("dim_supplier", "supplier_id"), ("dim_category", "category"),
                     ("dim_business_unit", "business_unit"), ("dim_date", "date_key")):
        o = (fact.where(F.col(key).isNotNull()).select(key)
             .join(written[dim].select(key), key, "left_anti").select(F.lit(key).alias("key")))
        orphans = o if orphans is None else orphans.unionByName(o)
    no_orphans = F.assert_true(orphans.agg(F.count(F.lit(1)) == 0).scalar(),
                               "a fact key has no dimension row")
    counts = None
    for name, df in written.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts.where(no_orphans.isNull())


# ---------------------------------------------------------------- whole runs
def consolidated_kpis(spark, data_dir):
    return consolidated_kpi_document(_analysis(spark, data_dir))


def consolidated_kpi_document(a: LedgerAnalysis) -> DataFrame:
    """Every phase's headline KPIs as one row of nested structs."""
    raw = a.inputs.raw

    def section(df: DataFrame):
        return df.select(F.struct("*")).scalar()

    def kpi_map(tbl: DataFrame, key: str):
        return tbl.agg(F.map_from_entries(F.collect_list(F.struct(key, F.struct(*[c for c in tbl.columns if c != key]))))).scalar()

    s = a.spark.range(1).select(
        F.struct(
            F.current_timestamp().alias("generated_at"),
            raw.agg(F.count(F.lit(1))).scalar().alias("raw_rows"),
            a.L.agg(F.min("order_date")).scalar().alias("first_order_date"),
            a.L.agg(F.max("order_date")).scalar().alias("last_order_date"),
        ).alias("meta"),
        section(a.quality_report).alias("data_quality"),
        section(spend.spend_kpis(a.L)).alias("spend"),
        section(spend.concentration_kpis(a.supplier_categories, a.params)).alias("concentration"),
        section(benchmark.benchmark_kpis(a.L, a.reference, a.item_premium, a.price_position)).alias("benchmark"),
        section(compliance.compliance_kpis(a.L, a.maverick_sums, a.compliance_supplier, a.params))
        .alias("compliance"),
        section(scorecard.scorecard_kpis(a.L, a.scorecard)).alias("scorecard"),
        section(risk.risk_kpis(a.risk, a.category_risk, a.item_sources, a.params)).alias("risk"),
        section(savings.savings_kpis(a.L, a.register, a.payment_terms)).alias("savings"),
        section(recommend.recommendation_kpis(a.recommendations)).alias("recommendations"),
        section(negotiation.negotiation_kpis(a.priority)).alias("negotiation"),
        kpi_map(a.scenario_table.select("scenario", "cost_savings_period", "total_annual_value",
                                        "savings_pct_of_spend"), "scenario").alias("scenarios"),
    )
    return s


def analysis_tables(a: LedgerAnalysis) -> dict[str, DataFrame]:
    """Every result table of a full run, by name."""
    s = build_star(a)
    L, by_category = a.L, a.supplier_categories
    return {
        "clean_ledger": L,
        "quality_checks": a.quality_report.select(F.inline("checks")),
        "spend_by_supplier": spend.spend_by_supplier(L),
        "spend_by_category": spend.spend_by_category(by_category),
        "spend_by_business_unit": spend.spend_by_business_unit(L),
        "spend_by_country": spend.spend_by_country(L),
        "spend_by_item": spend.spend_by_item(L),
        "spend_monthly": spend.spend_monthly(L),
        "spend_quarterly": spend.spend_quarterly(L),
        "spend_monthly_by_category": spend.spend_monthly_by_category(L),
        "pareto_supplier": spend.pareto_supplier(by_category, a.params),
        "pareto_category": spend.pareto_category(by_category, a.params),
        "pareto_business_unit": spend.pareto_business_unit(L, a.params),
        "category_supplier_concentration": spend.category_supplier_concentration(by_category),
        "benchmark_reference": a.reference,
        "supplier_item_premium": a.item_premium,
        "supplier_price_position": a.price_position,
        "category_price_dispersion": benchmark.category_price_dispersion(a.reference, a.item_premium),
        "bu_price_position": benchmark.bu_price_position(a.benchmark_detail),
        "compliance_by_supplier": a.compliance_supplier,
        "compliance_by_category": compliance.compliance_by_category(L, a.maverick_sums),
        "compliance_by_business_unit": compliance.compliance_by_business_unit(L),
        "supplier_scorecard": a.scorecard,
        "supplier_risk": a.risk,
        "category_concentration_risk": a.category_risk,
        "item_source_concentration": a.item_sources,
        "savings_register": a.register,
        "savings_by_lever": a.by_lever,
        "payment_terms_opportunity": a.payment_terms,
        "supplier_recommendations": a.recommendations,
        "recommendation_summary": recommend.recommendation_summary(a.recommendations),
        "negotiation_priority": negotiation.negotiation_priority(a.priority),
        "top_negotiation_targets": negotiation.top_negotiation_targets(a.priority),
        "scenario_optimization": a.scenario_table,
        **s.tables(),
    }


def full_analysis_run(spark, data_dir, out=None):
    """Run every phase, write all result tables and the KPI document, and
    return one row per written table with its row count."""
    out = out or shared_output_dir(spark, "analysis-run")
    a = LedgerAnalysis(load_inputs(spark, data_dir), ledger_path=f"{out}/clean_ledger")
    paths = sinks.write_tables(analysis_tables(a), out, written=("clean_ledger",))
    sinks.write_json_document(consolidated_kpi_document(a), f"{out}/consolidated_kpis")
    counts = None
    for name, p in paths.items():
        c = spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(p).alias("path"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ---------------------------------------------------------------- streams
def _landing(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """The folder that lines land in, and a name filter where the ledger is one file in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/po_lines.parquet")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (str(path), None) if store.getFileStatus(path).isDirectory() else (data_dir, "po_lines.parquet")


def _stream_landed(spark: SparkSession, data_dir: str, name: str, out: str | None, rollups=None) -> str:
    landing, glob = _landing(spark, data_dir)
    out = out or shared_output_dir(spark, name)
    ledger_stream.stream_clean_ledger(spark, landing, f"{out}/{name}", f"{out}/_checkpoints/{name}", glob=glob,
                                      rollups=rollups).awaitTermination()
    return f"{out}/{name}"


def ledger_stream_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge what has landed since the last run on ``out`` into its clean ledger, and return that.

    ``out`` holds the ledger and the stream's checkpoint; without it the run starts afresh.
    """
    return refresh.published_ledger(spark, _stream_landed(spark, data_dir, "ledger_stream", out))


def _stream_rollup(spark, data_dir, name, out):
    folder = _stream_landed(spark, data_dir, name, out, {name: ledger_stream.ROLLUPS[name]})
    return versions.latest(spark, folder).tables[name].read(spark)


def monthly_spend_stream(spark, data_dir, out=None):
    return _stream_rollup(spark, data_dir, "monthly_spend", out)


def supplier_delivery_stream(spark, data_dir, out=None):
    return _stream_rollup(spark, data_dir, "supplier_delivery", out)


def approx_distinct_counts(spark, data_dir):
    L = _analysis(spark, data_dir, False).L
    return L.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("po_id", 0.01).alias("approx_pos"),
        F.approx_count_distinct("supplier_id", 0.01).alias("approx_suppliers"))


# ---------------------------------------------------------------- trends
def _tiered(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Only ``columns`` of the clean ledger, with the region tier."""
    inputs = load_inputs(spark, data_dir)
    L = quality.clean_ledger(inputs.raw, columns=["supplier_country", *columns])
    return benchmark.add_region_tier(L, inputs.region_tiers)


def supplier_spend_trend(spark, data_dir):
    return trends.supplier_spend_trend(_ledger(spark, data_dir, "supplier_id", "supplier_name", "order_date", "line_spend"))


def late_landing_backfill(spark, data_dir):
    return trends.late_landing_backfill(_ledger(spark, data_dir, "order_date", "order_month", "line_spend", "loaded_at"))


def item_price_trend(spark, data_dir):
    return trends.item_price_trend(_tiered(spark, data_dir, "item", "order_quarter", "unit_price"))


def spend_change_bridge(spark, data_dir):
    return trends.spend_change_bridge(_tiered(spark, data_dir, "category", "item", "order_date", "quantity", "line_spend"))


def realized_savings(spark, data_dir):
    return trends.realized_savings(_analysis(spark, data_dir).Lt)


def replacement_sources(spark, data_dir):
    a = _analysis(spark, data_dir, columns=DECISION_COLUMNS)
    return trends.replacement_sources(a.Lt, a.recommendations, a.peer_sources)


# ---------------------------------------------------------------- sourcing
def dual_sourcing_plan(spark, data_dir):
    a = _analysis(spark, data_dir)
    return sourcing.dual_sourcing_plan(a.L, a.item_sources, a.supplier_categories, a.risk, a.scorecard)


def consolidation_plan(spark, data_dir):
    a = _analysis(spark, data_dir)
    return sourcing.consolidation_plan(a.Lt, a.reference, a.params)


def late_delivery_forecast(spark, data_dir, out=None, cutoff=datetime.date(2026, 1, 1)):
    """Learn from deliveries before ``cutoff``, store the model in ``out`` and forecast the lines ordered since."""
    L = cut_lineage(_ledger(spark, data_dir, "po_line_id", "supplier_id", "order_date", "promised_date", "delivery_date"), "deliveries")
    out = out or shared_output_dir(spark, "late-rates")
    sinks.write_table(forecast.fit_late_rates(L, cutoff), out)
    return forecast.late_delivery_forecast(L, spark.read.parquet(out), cutoff)
