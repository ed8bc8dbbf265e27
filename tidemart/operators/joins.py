"""Equi-joins with explicit suffixes for clashing names, lookups by position and
conforming rows to a key list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.order import with_ordinal


def merge(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
          suffixes: tuple[str, str] = ("_x", "_y"), null_equal: bool = False) -> DataFrame:
    """Join on key columns; other names present on both sides get the given suffixes.

    With ``null_equal`` missing keys match each other, as in a spreadsheet merge.
    """
    on = list(on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [F.col(f"`{c}`").alias(c + suffixes[0] if c in clash else c) for c in left.columns]
    rsel = [F.col(f"`{c}`").alias(c + suffixes[1] if c in clash else ("_r_" + c if c in on else c))
            for c in right.columns]
    l2, r2 = left.select(*lsel), right.select(*rsel)
    cond = [(l2[k].eqNullSafe(r2["_r_" + k]) if null_equal else l2[k] == r2["_r_" + k]) for k in on]
    joined = l2.join(r2, cond, how)
    keys = [F.coalesce(l2[k], r2["_r_" + k]).alias(k) if how in ("right", "full", "outer") else l2[k] for k in on]
    rest = [c for c in joined.columns if c not in on and not c.startswith("_r_")]
    return joined.select(*keys, *[F.col(f"`{c}`") for c in rest])


def attach_by_position(df: DataFrame, order: Sequence[str], values: DataFrame, key: str, value: str,
                       name: str) -> DataFrame:
    """Add a column given as a separate (position, value) list, aligned by the row's
    0-based position in ``order``. Raises when the list length differs from the rows."""
    n_rows, n_vals = df.count(), values.count()
    if n_rows != n_vals:
        raise ValueError(f"list has {n_vals} values for {n_rows} rows")
    numbered = with_ordinal(df, order, name="_pos")
    return numbered.join(values.select(F.col(key).alias("_pos"), F.col(value).alias(name)), "_pos", "left").drop("_pos")


def reindex_rows(keys: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Conform ``df`` to a key list: one row per key (with its list columns), values from
    ``df`` or NULL where the key has no row."""
    return keys.join(df, key, "left")
