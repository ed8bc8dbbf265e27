"""Tables behind charts: long series, stacked segments, side-by-side bar positions,
shares of a whole, slice labels and bubble sizes. Drawing is left to any plotting tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.order import in_order, place_in_range, with_ordinal, with_starts


def series_table(df: DataFrame, x: str, measures: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Wide measures to long rows (x_pos, x, series_no, series, y); NULL values kept."""
    numbered = with_ordinal(df, order, name="x_pos")
    entries = F.array(*[
        F.struct(F.lit(i).alias("series_no"), F.lit(m).alias("series"), F.col(m).alias("y"))
        for i, m in enumerate(measures)
    ])
    return numbered.select("x_pos", F.col(x).alias("x"), F.inline(entries))


def stacked_series(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Bottom and top of each stacked segment per row, NULL counted as 0.

    Each bottom is the sum of the earlier measures of the same row, so it is a
    per-row expression; no window or shuffle is needed.
    """
    parts = []
    running = F.lit(0).cast("long")
    for i, m in enumerate(measures):
        v = F.coalesce(F.col(m), F.lit(0)).cast("long")
        parts.append(F.struct(F.lit(i).alias("series_no"), F.lit(m).alias("series"),
                              running.alias("bottom"), (running + v).alias("top")))
        running = running + v
    return df.select(key, F.inline(F.array(*parts)))


def grouped_series(means: DataFrame, key: str, measures: Sequence[str], width: float = 0.25) -> DataFrame:
    """Side-by-side bar positions: ``x = group_pos + (i - (n - 1) / 2) * width``."""
    n = len(measures)
    numbered = with_ordinal(means, [F.col(key)], name=f"{key}_pos")
    entries = F.array(*[
        F.struct(F.lit(i).alias("series_no"),
                 (F.col(f"{key}_pos") + F.lit((i - (n - 1) / 2) * width)).alias("x"),
                 F.col(m).cast("double").alias("y"))
        for i, m in enumerate(measures)
    ])
    return numbered.select(f"{key}_pos", key, F.inline(entries))


def share_of_total(counts: DataFrame, key: str, value: str, name: str = "slice") -> DataFrame:
    """Each part's percentage of the total and the running share, in key order (missing first).

    The running sum is that within a range of keys plus the total of all earlier ranges, so any
    number of parts will do.
    """
    total = counts.agg(F.sum(value)).first()[0]
    placed = with_starts(in_order(counts, [key]), _earlier=value)
    so_far = F.col("_earlier") + F.sum(value).over(Window.partitionBy("_range").orderBy("_at"))
    return placed.select(
        *counts.columns, (F.lit(100.0) * F.col(value) / F.lit(total)).alias("percent"), (F.col("_start") + place_in_range()).alias(name),
        (F.lit(100.0) * so_far / F.lit(total)).alias("cumulative"),
    )


def share_labels(shares: DataFrame, threshold: float = 10.0) -> DataFrame:
    """``' 62%'``: rounded half to even with a leading space; blank below the threshold."""
    label = F.when(F.col("percent") >= threshold, F.format_string("% .0f%%", F.bround("percent", 0))).otherwise("")
    return shares.withColumn("label", label)


def bubble_table(df: DataFrame, key: str, x: str, y: str, size_col: str, factor: int) -> DataFrame:
    """Points with ``size = size_col * factor`` and a 0-1 colour from ``size_col``.

    The colour's min and max are one aggregate row, collected as two numbers.
    """
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    lo, hi = kept.agg(F.min(size_col), F.max(size_col)).first()
    colour = (
        (F.col(size_col) - F.lit(lo)) / F.lit(hi - lo)
        if lo is not None and hi is not None and hi != lo
        else F.lit(None)
    )
    return kept.select(key, F.col(x).alias("x"), F.col(y).alias("y"),
                       (F.col(size_col) * factor).alias("size"), colour.cast("double").alias("colour"))
