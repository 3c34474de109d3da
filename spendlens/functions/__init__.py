"""Column expressions shared by the operators."""

from spendlens.functions.columns import (
    clip,
    clip100,
    exact_sum,
    money,
    ratio,
    round_even,
    round_half_up,
    sum_money,
    wavg,
)

__all__ = [
    "clip",
    "clip100",
    "exact_sum",
    "money",
    "ratio",
    "round_even",
    "round_half_up",
    "sum_money",
    "wavg",
]
