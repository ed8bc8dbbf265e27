"""Reporting-period labels such as ``9월18일~10월2일`` (month 월, day 일; no year)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Month then day, ASCII digits, nothing between them: 9월18일.
MONTH_DAY_PATTERN = r"([0-9]+)월([0-9]+)일"
#: First run of ASCII digits directly followed by 월.
MONTH_PATTERN = r"([0-9]+)월"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_int(c: Column, pattern: str, group: int) -> Column:
    hit = F.regexp_extract(c, pattern, group)
    return F.coalesce(F.when(hit != "", hit).try_cast("int"), F.lit(0))


def period_month(c: str | Column) -> Column:
    """Month of the first ``<digits>월`` in the label, 0 when there is none."""
    return _first_int(_c(c), MONTH_PATTERN, 1)


def period_month_day(c: str | Column) -> Column:
    """Struct (month, day) of the first ``<digits>월<digits>일``; (0, 0) when there is none."""
    c = _c(c)
    return F.struct(
        _first_int(c, MONTH_DAY_PATTERN, 1).alias("month"),
        _first_int(c, MONTH_DAY_PATTERN, 2).alias("day"),
    )


def period_sort_keys(c: str | Column, with_day: bool = True) -> list[Column]:
    """Sort keys for period labels: month (and day), then the label; labels with no
    month come first (month 0)."""
    col = _c(c)
    if with_day:
        md = period_month_day(col)
        return [md["month"], md["day"], col]
    return [period_month(col), col]
