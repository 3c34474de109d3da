"""Built-in column helpers: rounding, clipping, exact money sums and ratios.

Everything here is a Catalyst expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and quantities are summed as decimals with six places.  Prices are
# cents, peer prices are quartiles of cents (at most four places) and the
# lever factors add one more, so every line value is exact at this scale and
# sums do not depend on partition order.
MONEY = "decimal(30,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` places: scale, ``rint``, unscale."""
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * scale) / scale


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero (SQL ``ROUND``)."""
    return F.round(_col(c), digits)


def clip(c: Column | str, low: float, high: float) -> Column:
    """Bound a value to ``[low, high]``; null stays null."""
    c = _col(c)
    return F.when(c.isNull(), None).otherwise(F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def clip100(c: Column | str) -> Column:
    return clip(c, 0.0, 100.0)


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of a money or quantity column, as a decimal with six places.

    The result is that of ``sum(money(c))``.  Ordinary amounts are added up as
    whole millionths in two long sums, which cannot overflow and cost a fraction
    of decimal sums.  Only very large amounts and those near a rounding tie
    at the sixth place are added as decimals.
    """
    c = _col(c)
    scaled = c.cast("double") * 1e6
    nearest = F.rint(scaled)
    ordinary = (F.abs(scaled) < 1e14) & (F.abs(scaled - nearest) < 0.4)
    units = F.when(ordinary, nearest.try_cast("long"))
    high, low = F.sum(F.shiftright(units, 20)), F.sum(units.bitwiseAND(F.lit(2**20 - 1)))
    whole = high.cast("decimal(20,0)") * F.lit(2**20).cast("decimal(7,0)") + low.cast("decimal(20,0)")
    total = whole * F.lit("0.000001").cast("decimal(6,6)")
    others = F.sum(F.when(ordinary, None).otherwise(money(c)))
    return F.coalesce(total + others, total, others).cast("decimal(38,6)")


def sum_money(c: Column | str) -> Column:
    """Exact sum of a money or quantity column, returned as double."""
    return exact_sum(c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double, null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def wavg(x: Column | str, w: Column | str) -> Column:
    """Weighted mean ``sum(x*w)/sum(w)`` as an aggregate expression."""
    x, w = _col(x), _col(w)
    return ratio(F.sum(x * w), F.sum(w))
