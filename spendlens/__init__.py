"""Spend analytics for purchase-order ledgers on Apache Spark.

The package turns a raw purchase-order line ledger into a clean ledger and
derives spend breakdowns, price benchmarks, contract compliance, supplier
scores and risk, savings estimates, recommended actions, negotiation
priorities, scenario comparisons and a reporting star schema.  Every
operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans the work and it runs at cluster scale.
"""

from spendlens.params import Params

__all__ = ["Params"]
