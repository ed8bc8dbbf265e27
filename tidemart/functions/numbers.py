"""Numeric expressions: row totals, rates and number labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_total(*columns: str | Column) -> Column:
    """Sum across a row; NULL when any part is NULL (plain ``+``)."""
    return reduce(lambda a, b: a + b, [_c(c) for c in columns])


def safe_rate(part: str | Column, other: str | Column) -> Column:
    """``part / (part + other)`` where a zero total counts as 1 (so the rate is 0)."""
    p, o = _c(part), _c(other)
    total = p + o
    return p.cast("double") / F.when(total == 0, F.lit(1)).otherwise(total)


def smoothed_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / (b + 1)``, NULL instead of an error when the divisor is 0."""
    return F.try_divide(_c(a).cast("double"), _c(b) + F.lit(1))


def fixed_decimals(x: str | Column, decimals: int) -> Column:
    """Round half to even, then print with exactly ``decimals`` decimals."""
    return F.format_string(f"%.{decimals}f", F.bround(_c(x), decimals))


def percent_label(x: str | Column, decimals: int = 1) -> Column:
    """``12.5%``: the value rounded half to even, followed by a percent sign."""
    return F.concat(fixed_decimals(x, decimals), F.lit("%"))


def rank_label(rank: str | Column, name: str | Column, sep: str = "위 | ") -> Column:
    """``<rank>위 | <name>``, the ranked-bar label."""
    return F.concat(_c(rank).cast("string"), F.lit(sep), _c(name))
