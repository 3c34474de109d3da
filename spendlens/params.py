"""Analysis parameters with their defaults and consistency checks."""

from __future__ import annotations

from dataclasses import dataclass, field


def _close_to_one(weights: tuple[float, ...]) -> bool:
    return abs(sum(weights) - 1.0) <= 1e-9


@dataclass(frozen=True)
class Params:
    """Thresholds, weights and rates used across the analyses.

    The defaults are the published procurement-analytics settings; every
    operator takes a ``Params`` so a user can re-run any phase under other
    assumptions.
    """

    # data quality
    outlier_median_cap: float = 4.0
    outlier_mad_z: float = 8.0
    mad_consistency: float = 0.6745
    slip_warning_days: int = 120
    alert_min_prices: int = 20

    # spend concentration
    pareto_threshold: float = 0.80

    # price benchmarking
    min_txns: int = 20
    min_suppliers: int = 2
    reference_percentile: float = 0.50
    competitive_percentile: float = 0.25
    overpriced_premium: float = 0.10
    persistent_share: float = 0.5
    persistent_min_items: int = 2
    default_region_tier: str = "HighCost"

    # contract compliance
    compliance_target: float = 0.90
    low_compliance_rate: float = 0.5

    # supplier scorecard: cost, delivery, quality, compliance, lead time
    scorecard_weights: tuple[float, ...] = (0.30, 0.20, 0.20, 0.15, 0.15)
    rank_min_spend: float = 250_000.0
    cost_premium_ceiling: float = 0.30
    cost_premium_span: float = 0.35
    defect_tolerance: float = 0.12
    delay_std_tolerance: float = 30.0

    # supplier risk: delivery, quality, price volatility, concentration, trend
    risk_weights: tuple[float, ...] = (0.25, 0.25, 0.20, 0.15, 0.15)
    risk_bands: tuple[float, float, float] = (25.0, 50.0, 75.0)
    late_rate_scale: float = 0.35
    late_delay_scale: float = 25.0
    late_rate_points: float = 70.0
    late_delay_points: float = 30.0
    defect_risk_scale: float = 0.12
    price_cv_scale: float = 0.20
    category_share_scale: float = 0.60
    trend_defect_points: float = 1500.0
    trend_delay_points: float = 4.0
    volatility_min_lines: int = 5
    trend_min_lines: int = 10
    single_source_hhi: float = 0.60
    single_source_top_share: float = 0.40
    high_late_rate: float = 0.25
    high_defect_rate: float = 0.05

    # savings
    capture_rates: tuple[float, float, float] = (0.25, 0.50, 0.75)
    materiality_floor: float = 2_000.0
    price_threshold: float = 0.10
    consolidation_min_suppliers: int = 3
    shiftable_share: float = 0.60
    demand_min_units: int = 3
    demand_discount: float = 0.015
    wacc: float = 0.09
    target_dpo_days: int = 60
    early_pay_term: str = "2_10_NET30"
    early_pay_discount: float = 0.02
    early_pay_capture: float = 0.50

    # negotiation: savings, spend, performance gap, negotiability
    negotiation_weights: tuple[float, ...] = (0.40, 0.25, 0.20, 0.15)
    negotiation_top_n: int = 10
    sole_source_share: float = 0.40

    # recommendations
    high_spi_percentile: float = 0.60
    low_spi_percentile: float = 0.30
    expensive_premium: float = 0.10
    competitive_premium: float = 0.03
    replace_quality_below: float = 50.0
    replace_delivery_below: float = 60.0
    consolidate_min_suppliers: int = 3
    consolidate_max_share: float = 0.08
    consolidate_quality_min: float = 50.0

    # consolidation plan
    fragmented_suppliers: int = 3
    movable_share: float = 0.60

    cost_levers: tuple[str, ...] = field(
        default=("price", "compliance", "consolidation", "demand"))

    def __post_init__(self) -> None:
        for name in ("scorecard_weights", "risk_weights", "negotiation_weights"):
            if not _close_to_one(getattr(self, name)):
                raise ValueError(f"{name} must sum to 1, got {getattr(self, name)}")
        rates = self.capture_rates
        if any(b < a for a, b in zip(rates, rates[1:])):
            raise ValueError(f"capture_rates must not decrease, got {rates}")
        low, mid, high = self.risk_bands
        if not low <= mid <= high:
            raise ValueError(f"risk_bands must be ordered, got {self.risk_bands}")

    @property
    def conservative_capture(self) -> float:
        return self.capture_rates[0]

    @property
    def base_capture(self) -> float:
        return self.capture_rates[1]

    @property
    def aggressive_capture(self) -> float:
        return self.capture_rates[2]


DEFAULT = Params()
