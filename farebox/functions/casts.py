"""Conversions used when typing raw trip columns.

Spark runs with ANSI semantics, where a malformed cast fails the job. The
lenient forms here give NULL instead; ``strict=True`` keeps the failing cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,3)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int_code(c: str | Column, strict: bool = False) -> Column:
    """A code column to int: whole numbers stay, others round half away from zero.

    Text such as ``'1.0'`` reads as 1 (it goes through decimal); text that is
    not a number gives NULL, or an error when ``strict``.
    """
    col = _col(c)
    as_number = col.cast("decimal(38,6)") if strict else col.try_cast("decimal(38,6)")
    rounded = F.round(as_number, 0)
    return rounded.cast("int") if strict else rounded.try_cast("int")


def to_int_from_double(c: str | Column) -> Column:
    """A double to int, rounding half away from zero; NaN or overflow give NULL."""
    return F.round(_col(c), 0).try_cast("int")


def to_money(c: str | Column, strict: bool = False) -> Column:
    """A raw amount to decimal(18,3), rounded half away from zero at 3 places."""
    rounded = F.round(_col(c), 3)
    return rounded.cast(MONEY) if strict else rounded.try_cast(MONEY)


def fill_missing(c: str | Column, default) -> Column:
    """Replace NULL, and NaN for floating columns, with ``default``."""
    col = _col(c)
    return F.coalesce(F.nanvl(col, F.lit(default)), F.lit(default))


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round through decimal so halves go away from zero, returned as double."""
    return F.round(_col(c).cast("decimal(38,9)"), scale).cast("double")


def steady_sum(c: str | Column) -> Column:
    """Sum of a double column to 14 significant digits, so that the order of the rows doesn't show."""
    total = F.sum(c)
    return F.when(total.isNotNull(), F.format_string("%.13e", total).cast("double"))


def steady_avg(c: str | Column) -> Column:
    """Mean of the non-NULL values from ``steady_sum``; NULL when there are none."""
    return steady_sum(c) / F.nullif(F.count(c), F.lit(0))
