"""Report metrics as Columns, exact in decimal arithmetic.

Ratios divide unrounded sums and round half away from zero at the end. The
operands are cast to narrow decimal types first so that Spark keeps at least
ten extra digits in the quotient; rounding that quotient once more cannot then
differ from rounding the exact ratio for any realistic divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_T = "decimal(18,0)"
MONEY_T = "decimal(22,4)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _dec(value: int) -> Column:
    return F.lit(value).cast(f"decimal({len(str(value))},0)")


def ratio(numerator: Column, denominator: Column, places: int, out_type: str) -> Column:
    """``round(numerator / denominator, places)``; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, F.round(numerator / denominator, places)).cast(out_type)


def ctr_pct(clicks: Column | str, impressions: Column | str) -> Column:
    """Clicks per 100 impressions, two places, NULL without impressions."""
    c, n = _c(clicks).cast(COUNT_T), _c(impressions).cast(COUNT_T)
    return ratio(c * _dec(100), n, 2, "decimal(10,2)")


def avg_cpc(click_amount: Column | str, clicks: Column | str) -> Column:
    """Click amount per click, four places. A click with a NULL amount still counts."""
    s = F.coalesce(_c(click_amount), F.lit(0)).cast(MONEY_T)
    return ratio(s, _c(clicks).cast(COUNT_T), 4, "decimal(22,4)")


def cpm(impression_cost: Column | str, impressions: Column | str) -> Column:
    """Impression cost per thousand impressions, four places."""
    s = F.coalesce(_c(impression_cost), F.lit(0)).cast(MONEY_T)
    return ratio(s * _dec(1000), _c(impressions).cast(COUNT_T), 4, "decimal(22,4)")


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` to two places, NULL when the whole is 0."""
    return ratio(_c(part).cast(MONEY_T) * _dec(100), _c(whole).cast(MONEY_T), 2, "decimal(10,2)")


def money(amount: Column | str, zero_fill: bool = False, places: int = 2, out_type: str = "decimal(22,2)") -> Column:
    """A summed amount rounded half away from zero; NULL stays NULL unless ``zero_fill``."""
    a = _c(amount)
    if zero_fill:
        a = F.coalesce(a, F.lit(0))
    return F.round(a, places).cast(out_type)


def exact_money(amount: Column | str, zero_fill: bool = True, out_type: str = "decimal(22,4)") -> Column:
    """An unrounded sum with the report's decimal type."""
    a = _c(amount)
    if zero_fill:
        a = F.coalesce(a, F.lit(0))
    return a.cast(out_type)


def budget_spent(budget: Column | str = "budget", remaining: Column | str = "remaining_budget") -> Column:
    """Budget consumed according to the campaign row, two places."""
    return F.round(_c(budget) - _c(remaining), 2).cast("decimal(15,2)")


def budget_used_pct(budget: Column | str = "budget", remaining: Column | str = "remaining_budget") -> Column:
    """Budget consumed as a percentage of budget; NULL for a zero budget. May exceed 100."""
    b = _c(budget)
    return ratio((b - _c(remaining)) * _dec(100), b, 2, "decimal(20,2)")


def pct_of(amount: Column | str, base: Column | str, out_type: str = "decimal(20,2)") -> Column:
    """``100 * amount / base`` to two places for a money amount and a budget."""
    return ratio(_c(amount).cast("decimal(23,4)") * _dec(100), _c(base), 2, out_type)
