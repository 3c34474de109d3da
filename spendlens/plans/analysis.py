"""The analysis facade: every shared intermediate is planned once.

``LedgerAnalysis`` holds the raw inputs and builds each intermediate
lazily.  With ``materialize=True`` the clean ledger and the small peer,
supplier and register tables are written once to the checkpoint folder and
read back, so long decision chains (features, recommendations, priorities)
plan against short lineages instead of re-deriving the ledger along every
path.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.quantiles import value_counts
from spendlens.operators import (
    benchmark,
    compliance,
    negotiation,
    quality,
    recommend,
    risk,
    savings,
    scenarios,
    scorecard,
    spend,
)
from spendlens.params import DEFAULT, Params
from spendlens.plans.refresh import published_ledger
from spendlens.session import cut_lineage
from spendlens.sources.ledger import LedgerInputs, load_inputs


# Clean ledger columns that price comparisons, supplier scores and decisions read.
PRICE_COLUMNS = ["supplier_id", "supplier_name", "supplier_country", "item", "category", "quantity", "unit_price", "line_spend"]
SCORE_COLUMNS = [*PRICE_COLUMNS, "contract_status", "on_time", "is_defect", "delay_days", "lead_time_days"]
DECISION_COLUMNS = [*SCORE_COLUMNS, "po_line_id", "business_unit", "order_date"]


class LedgerAnalysis:
    """Lazily built intermediates of one analysis run.

    With ``columns`` the ledger has, and stores, only these columns.  With
    ``ledger_path`` it is stored there.
    """

    def __init__(self, inputs: LedgerInputs, params: Params = DEFAULT, materialize: bool = True,
                 columns: list[str] | None = None, ledger_path: str | None = None):
        self.inputs = inputs
        self.params = params
        self.materialize = materialize
        self.columns = columns
        self.ledger_path = ledger_path
        self._kept: Observation | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, params: Params = DEFAULT,
                 materialize: bool = True, columns: list[str] | None = None) -> LedgerAnalysis:
        return cls(load_inputs(spark, data_dir), params, materialize, columns)

    @classmethod
    def from_ledger(cls, L: DataFrame, inputs: LedgerInputs, params: Params = DEFAULT,
                    materialize: bool = True) -> LedgerAnalysis:
        """An analysis over an already cleaned ledger (for example one read back)."""
        a = cls(inputs, params, materialize)
        a.__dict__["L"] = L
        return a

    @classmethod
    def from_published(cls, spark: SparkSession, ledger_path: str, data_dir: str, params: Params = DEFAULT,
                       materialize: bool = True) -> LedgerAnalysis:
        """An analysis over a clean ledger that an earlier run published; nothing is cleaned again."""
        L = spark.read.parquet(ledger_path).select(*quality.CLEAN_COLUMNS)
        return cls.from_ledger(L, load_inputs(spark, data_dir), params, materialize)

    @classmethod
    def from_refreshed(cls, spark: SparkSession, folder: str, data_dir: str, params: Params = DEFAULT,
                       materialize: bool = True) -> LedgerAnalysis:
        """An analysis over the ledger that ``ledger_refresh`` or a stream keeps current in ``folder``."""
        return cls.from_ledger(published_ledger(spark, folder), load_inputs(spark, data_dir), params, materialize)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return cut_lineage(df, name) if self.materialize else df

    def _together(self, *names: str) -> None:
        """Compute stored intermediates that do not need each other at the same time."""
        if self.materialize:
            with ThreadPoolExecutor(len(names)) as pool:
                for done in [pool.submit(inheritable_thread_target(lambda n=n: getattr(self, n))) for n in names]:
                    done.result()

    @property
    def spark(self) -> SparkSession:
        return self.inputs.raw.sparkSession

    # ledger
    @cached_property
    def raw_facts(self) -> quality.RawFacts:
        return quality.raw_facts(self.inputs.raw)

    @cached_property
    def L(self) -> DataFrame:
        kept = quality.surviving_first_copies(self.inputs.raw, self.params, self.columns, self.raw_facts)
        if not self.materialize:
            return quality.complete_lines(kept, self.columns)
        if self._has(["supplier_id"]):  # a supplier's lines lie together, which makes sums by supplier cheap
            kept = kept.hint("rebalance", "supplier_id")
        if self.columns is None:  # the quality report needs these counts
            self._kept = Observation("kept-lines")
            kept = kept.observe(self._kept, *quality.kept_counts())
        return cut_lineage(quality.complete_lines(kept, self.columns), "clean-ledger", self.ledger_path)

    @cached_property
    def quality_report(self) -> DataFrame:
        """The data-quality report; lines that the ledger's cleaning has counted are not cleaned again."""
        _, kept = self.L, self._kept  # storing the ledger counts its lines
        return self._keep(quality.quality_report(self.inputs.raw, self.params, facts=self.raw_facts,
                                                 counts=kept.get if kept else None), "quality-report")

    @cached_property
    def Lt(self) -> DataFrame:
        return benchmark.add_region_tier(self.L, self.inputs.region_tiers, self.params)

    @cached_property
    def supplier_categories(self) -> DataFrame:
        """Spend per supplier and category, added up once for all shares, rankings and concentration figures.

        Where the smaller ``peer_sources`` are there already, it comes from them.
        """
        summed = "peer_sources" in self.__dict__
        lines = self.peer_sources.withColumnRenamed("spend", "line_spend") if summed else self.L
        return self._keep(spend.supplier_categories(lines), "supplier-categories")

    # benchmarking
    @cached_property
    def peer_sources(self) -> DataFrame:
        """The ledger per supplier, category and peer group, added up once for price comparisons and,
        where it has their columns, supplier scores and risk."""
        more = []
        if self._has(SCORE_COLUMNS):
            more += scorecard.delivery_sums()
        if self._has(DECISION_COLUMNS):
            more += risk.risk_sums(self.L)
        return self._keep(benchmark.peer_sources(self.Lt, *more), "peer-sources")

    def _has(self, columns: list[str]) -> bool:
        return self.columns is None or set(columns) <= set(self.columns)

    @cached_property
    def price_counts(self) -> DataFrame:
        """How many lines have each price of a peer group, for all price references."""
        on = [F.count_if(F.col("contract_status") == compliance.ON).alias("on_contract_lines")] if self._has(SCORE_COLUMNS) else []
        return value_counts(self.Lt, benchmark.PEER, "unit_price", *on)

    @cached_property
    def reference(self) -> DataFrame:
        return self._keep(benchmark.benchmark_reference(self.Lt, self.params, self.peer_sources, self.price_counts), "benchmark-reference")

    @cached_property
    def benchmark_detail(self) -> DataFrame:
        return benchmark.benchmark_line_detail(self.Lt, self.reference)

    @cached_property
    def item_premium(self) -> DataFrame:
        return self._keep(benchmark.supplier_item_premium(self.peer_sources, self.reference, self.params),
                          "supplier-item-premium")

    @cached_property
    def price_position(self) -> DataFrame:
        return self._keep(benchmark.supplier_price_position(self.item_premium, self.params),
                          "supplier-price-position")

    # compliance
    @cached_property
    def on_contract_ref(self) -> DataFrame:
        return compliance.on_contract_reference(self.Lt, self.__dict__.get("price_counts"))

    @cached_property
    def maverick_detail(self) -> DataFrame:
        return compliance.maverick_line_detail(self.Lt, self.on_contract_ref)

    @cached_property
    def maverick_sums(self) -> DataFrame:
        return self._keep(compliance.maverick_sums(self.maverick_detail), "maverick-sums")

    @cached_property
    def compliance_supplier(self) -> DataFrame:
        return self._keep(compliance.compliance_by_supplier(self.L, self.maverick_sums), "supplier-compliance")

    # supplier scoring
    @cached_property
    def scorecard(self) -> DataFrame:
        spi = scorecard.supplier_spi(scorecard.supplier_metrics(self.peer_sources), self.price_position, self.params)
        return self._keep(scorecard.supplier_scorecard(spi, self.params), "supplier-scorecard")

    @cached_property
    def risk(self) -> DataFrame:
        return self._keep(risk.supplier_risk(self.L, self.params, self.supplier_categories, self.peer_sources), "supplier-risk")

    @cached_property
    def category_risk(self) -> DataFrame:
        return risk.category_concentration_risk(self.supplier_categories, self.params)

    @cached_property
    def item_sources(self) -> DataFrame:
        """Suppliers per item; from the smaller ``peer_sources`` where they are there already."""
        summed = "peer_sources" in self.__dict__
        return risk.item_source_concentration(self.peer_sources.withColumnRenamed("spend", "line_spend") if summed else self.L)

    # savings
    @cached_property
    def register(self) -> DataFrame:
        return self._keep(savings.savings_register(self.L, self.benchmark_detail, self.maverick_detail,
                                                   self.params), "savings-register")

    def cost_register(self, threshold: float | None = None, levers=None) -> DataFrame:
        return savings.cost_register(self.L, self.benchmark_detail, self.maverick_detail, self.params,
                                     threshold, levers)

    @cached_property
    def by_lever(self) -> DataFrame:
        return savings.savings_by_lever(self.register)

    @cached_property
    def payment_terms(self) -> DataFrame:
        return savings.payment_terms_opportunity(self.L, self.inputs.payment_terms, self.params)

    # decisions
    @cached_property
    def features(self) -> DataFrame:
        for shared in ("reference", "benchmark_detail", "maverick_detail", "supplier_categories"):
            getattr(self, shared)
        self._together("scorecard", "risk", "register")
        return self._keep(recommend.supplier_features(self.supplier_categories, self.scorecard, self.price_position,
                                                      self.risk, self.register), "supplier-features")

    @cached_property
    def recommendations(self) -> DataFrame:
        return self._keep(recommend.supplier_recommendations(self.features, self.params),
                          "supplier-recommendations")

    @cached_property
    def priority(self) -> DataFrame:
        return self._keep(negotiation.negotiation_priority_detail(self.recommendations, self.params),
                          "negotiation-priority")

    # scenarios
    @cached_property
    def scenario_table(self) -> DataFrame:
        return self._keep(scenarios.scenario_optimization(
            self.L, self.benchmark_detail, self.maverick_detail, self.inputs.scenarios, self.payment_terms, self.params,
            self.__dict__.get("register")), "scenarios")
