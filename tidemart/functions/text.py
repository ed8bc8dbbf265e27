"""Text expressions: case, capitalisation, prefix and pattern tests, appending, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters stripped from both ends of a token: every Unicode white-space
#: character plus the four information separators U+001C to U+001F.
STRIP_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower(c: str | Column) -> Column:
    return F.lower(_c(c))


def upper(c: str | Column) -> Column:
    return F.upper(_c(c))


def capitalize(c: str | Column) -> Column:
    """First character upper-cased, every later character lower-cased; NULL stays NULL."""
    c = _c(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def starts_with(c: str | Column, prefix: str) -> Column:
    """Literal, case-sensitive prefix test that is false (not NULL) on NULL."""
    return F.coalesce(_c(c).startswith(prefix), F.lit(False))


def contains(c: str | Column, pattern: str, regex: bool = True) -> Column:
    """Case-sensitive search for a regular expression (or a literal), false on NULL."""
    c = _c(c)
    test = c.rlike(pattern) if regex else F.contains(c, F.lit(pattern))
    return F.coalesce(test, F.lit(False))


def append_text(c: str | Column, suffix: str) -> Column:
    """Text followed by ``suffix``; NULL stays NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_c(c), F.lit(suffix))


def number_with_unit(c: str | Column, unit: str) -> Column:
    """A number written as decimal text followed by a unit, e.g. ``187cm``."""
    return F.concat(_c(c).cast("string"), F.lit(unit))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space by Unicode rules (``trim`` only removes U+0020)."""
    return F.regexp_replace(_c(c), STRIP_PATTERN, "")


def split_tokens(c: str | Column, sep: str = ";") -> Column:
    """Split on a literal separator and strip each token; empty tokens are kept."""
    import re

    return F.transform(F.split(_c(c), re.escape(sep), -1), lambda t: F.regexp_replace(t, STRIP_PATTERN, ""))
