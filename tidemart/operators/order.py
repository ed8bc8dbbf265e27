"""Row order: dense ordinals, sorts, head and tail, top-k, first row per key, scaling.

Spark rows have no order, so every operator here takes the order explicitly and
ends it with a unique key; missing values sort last in either direction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import durable

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


class Descending(NamedTuple):
    """An order key that runs from the largest value down; missing values come last."""

    column: ColumnLike


def _sorted_by(key: ColumnLike | Descending) -> Column:
    return _col(key.column).desc() if isinstance(key, Descending) else _col(key).asc()


#: How many low bits of :func:`in_order`'s ``_at`` count the rows of a range.
RANGE_BITS = 33


def in_order(df: DataFrame, order_by: Sequence[ColumnLike | Descending], ranges: int | None = None) -> DataFrame:
    """``df`` sorted and stored range by range, with ``_at``: the number of the range in the
    upper bits and the place of the row in it in the lower ``RANGE_BITS``.

    Spark chooses the bounds of the ranges and combines small ones, unless ``ranges`` asks
    for a number of them.
    """
    keys = [_sorted_by(key) for key in order_by]
    spread = df.repartitionByRange(*([ranges] if ranges else []), *keys).sortWithinPartitions(*keys)
    placed = spread.withColumn("_at", F.monotonically_increasing_id())
    if ranges:  # one file may hold several of them
        placed = placed.coalesce(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return durable(placed)


def with_starts(ordered: DataFrame, **amounts: str) -> DataFrame:
    """The rows of :func:`in_order` with ``_range`` and ``_start``, the number of rows in all earlier
    ranges; each of ``amounts`` names a column's sum over them. A few numbers a range pass
    through the driver."""
    held = {"_start": F.count(F.lit(1))} | {name: F.coalesce(F.sum(c), F.lit(0)) for name, c in amounts.items()}
    place = F.shiftright("_at", RANGE_BITS)
    tally = ordered.groupBy(place.alias("_range")).agg(*[a.alias(n) for n, a in held.items()]).orderBy("_range").toArrow()
    before = {n: pc.subtract(pc.cumulative_sum(tally[n]), tally[n]) if tally.num_rows else tally[n] for n in held}
    starts = ordered.sparkSession.createDataFrame(pa.table({"_range": tally["_range"]} | before))
    return ordered.join(F.broadcast(starts), place == F.col("_range"))


def place_in_range() -> Column:
    """The 0-based place of a row of :func:`in_order` within its range."""
    return F.col("_at").bitwiseAND((1 << RANGE_BITS) - 1)


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[ColumnLike | Descending],
    name: str = "ordinal",
    offset: int = 0,
    group_by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add a dense 0-based position (plus ``offset``) in ``order_by`` order, restarting in
    each group of ``group_by``.

    The rows are sorted into ranges and stored. A row's position is its place in its range
    plus the rows of all earlier ranges, so no task sees more than a range, however large a
    group is, and the plan is the same for any number of ranges.

    ``order_by`` must be a total order (end it with a unique key). Missing values come
    first, but last under :class:`Descending`.
    """
    numbered = with_starts(in_order(df, [*group_by, *order_by], ranges)).withColumn(name, F.col("_start") + place_in_range())
    if group_by:
        firsts = numbered.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_by)]).agg(F.min(name).alias("_first"))
        same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group_by)])
        numbered = numbered.join(firsts, same).withColumn(name, F.col(name) - F.col("_first"))
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns if c != name], (F.col(name) + F.lit(offset)).alias(name))


def reset_label(df: DataFrame, order_by: Sequence[ColumnLike], label: str | None = None,
                drop: bool = False, name: str = "index") -> DataFrame:
    """Renumber rows from 0 in ``order_by`` order, keeping or dropping the old label."""
    out = with_ordinal(df, order_by, name=name)
    if drop and label:
        out = out.drop(label)
    return out


def head_rows(df: DataFrame, order_by: Sequence[ColumnLike], n: int = 5, name: str = "position") -> DataFrame:
    """First ``n`` rows in the given order, numbered from 1.

    ``orderBy().limit()`` plans as a top-k (each task keeps n rows); the numbering
    window then only sees those n rows.
    """
    keys = [_col(c) for c in order_by]
    top = df.orderBy(*keys).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("long"))


def tail_rows(df: DataFrame, order_by: Sequence[ColumnLike], n: int = 5, name: str = "position") -> DataFrame:
    """Last ``n`` rows, numbered from 1 in their original (ascending) order."""
    keys = [_col(c) for c in order_by]
    desc = [k.desc() for k in keys]
    bottom = df.orderBy(*desc).limit(n)
    return bottom.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("long"))


def top_k(df: DataFrame, keys: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Top ``k`` rows by ``keys`` (a total order), ranked 1..k; ties get different ranks."""
    top = df.orderBy(*keys).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*keys)).cast("long"))


def largest_values(df: DataFrame, column: str, order_tiebreak: str, n: int, name: str = "position") -> DataFrame:
    """The ``n`` largest non-missing values; earlier rows win ties."""
    keys = [F.col(column).desc(), F.col(order_tiebreak).asc()]
    return top_k(df.where(F.col(column).isNotNull()), keys, n, rank=name)


def dedupe_keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """First row per key when rows are ordered by ``order_by`` (ascending, missing
    values last).

    Written as a ``min_by`` aggregation over a struct rather than a window, so Spark
    combines partial results before the shuffle and a hot key never gathers all of
    its rows in one task.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    ordered = F.struct(*[e for i, c in enumerate(order_by)
                         for e in (F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_o{i}"))])
    packed = F.struct(*[F.col(c) for c in rest])
    agg = df.groupBy(*key).agg(F.min_by(packed, ordered).alias("_row"))
    return agg.select(*[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def min_max_scale(df: DataFrame, column: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``(x - min) / (max - min)``; missing when max equals min.

    Meant for bounded inputs such as a top-k result, where the unpartitioned window
    sees only those rows; use ``partition_by`` to scale within groups.
    """
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    lo, hi = F.min(column).over(w), F.max(column).over(w)
    return df.withColumn(name, F.try_divide(F.col(column) - lo, F.when(hi != lo, hi - lo)))


def ordered_category(df: DataFrame, column: str, order: Sequence[ColumnLike], name: str) -> DataFrame:
    """Freeze the order of first appearance of ``column`` values as a rank column."""
    places = [f"_o{i}" for i in range(len(order))]
    first = F.min(F.struct(*[_col(o).alias(p) for o, p in zip(order, places, strict=True)])).alias("_first")
    firsts = df.groupBy(column).agg(first).select(column, "_first.*")
    ranked = with_ordinal(firsts, [*places, column], name=name).drop(*places)
    return df.join(ranked, df[column].eqNullSafe(ranked[column]), "left").drop(ranked[column])
