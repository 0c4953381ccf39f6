"""Numeric column expressions: guarded ratios, exact money sums and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal and turned back into double at the end, so totals do not
# depend on the order in which partitions are combined.
MONEY = "decimal(38,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Sum of the non-null values as double, computed exactly; null when all are null."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values: the exact sum divided by their count."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_up(c: str | Column, scale: int) -> Column:
    """Rounds half away from zero on the decimal value of the double."""
    return F.round(_col(c), scale)


def round_half_even(c: str | Column, scale: int) -> Column:
    """Rounds half to even (banker's rounding)."""
    return F.bround(_col(c), scale)


def row_margin(profit: str | Column, sales: str | Column, rule: str = "unit") -> Column:
    """Row margin profit / sales under one of two guards.

    ``unit``: divide by 1 when sales is 0 or null, rounded half up to 3 places.
    ``zero``: 0 unless sales > 0, not rounded (null profit with positive sales stays null).
    """
    p, s = _col(profit).cast("double"), _col(sales).cast("double")
    if rule == "unit":
        den = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        return F.round(p / den, 3)
    if rule == "zero":
        return F.when(s > 0, p / s).otherwise(F.lit(0.0))
    raise ValueError(f"unknown margin rule {rule!r}")


def kpi_margin_pct(total_profit: str | Column, total_sales: str | Column) -> Column:
    """round(total_profit / total_sales x 100, 2), null when total_sales is 0 or null."""
    return F.round(F.try_divide(_col(total_profit), _col(total_sales)) * 100, 2)


def concat_text(*cols: str | Column, sep: str = "") -> Column:
    """Joins values as text; a null part gives null."""
    parts = [_col(c).cast("string") for c in cols]
    if not sep:
        return F.concat(*parts)
    joined = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit(sep))
        joined.append(p)
    return F.concat(*joined)
