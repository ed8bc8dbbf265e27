"""Summaries: describe, profiles, column statistics, first appearances, grouped means,
sums, sizes and value counts, shares and pivots.

Grouped operators leave out rows whose key is missing, as a spreadsheet group-by does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemart.operators.order import with_ordinal

QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


#: Values between two cuts that are few enough to be sorted in one task.
FEW = 10_000
#: Accuracy of the cuts: a wanted rank is off by at most one in so many.
CUT_ACCURACY = 10_000


def _cuts(x: Column, fractions: Sequence[float]) -> Column:
    """Values a little below and above each of the fractions, and the smallest and the largest one."""
    margin = 3 / CUT_ACCURACY
    around = sorted({min(1.0, max(0.0, f + side)) for f in fractions for side in (-margin, margin)} | {0.0, 1.0})
    return F.percentile_approx(x, around, CUT_ACCURACY)


def values_at(df: DataFrame, ranks: dict[str, set[int]], cuts: dict[str, Sequence[float]]) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank of the sorted non-missing values of some columns.

    ``cuts`` are values of each column, its smallest and largest among them. One pass counts
    the values up to every cut. A rank then lies on a cut or in the gap between two, and the
    next pass reads that gap alone: it sorts a small one and cuts a large one again. No task
    holds more than ``FEW`` values, however many different ones there are.
    """
    found: dict[tuple[str, int], float] = {}
    while ranks:
        tallies = df.agg(*[
            F.array(*[F.struct(F.count_if(x < c).alias("below"), F.count_if(x <= c).alias("upto")) for c in sorted(set(cuts[name]))]).alias(name)
            for name in ranks for x in [F.col(f"`{name}`").cast("double")]
        ]).first()
        gaps: dict[tuple[str, float, float, int, int], set[int]] = {}
        for name, wanted in ranks.items():
            steps = list(zip(sorted(set(cuts[name])), tallies[name], strict=True))
            for rank in wanted:
                k = next(k for k, (_, tally) in enumerate(steps) if rank < tally.upto)
                if rank >= steps[k][1].below:
                    found[name, rank] = steps[k][0]
                else:
                    low, before = steps[k - 1][0], steps[k - 1][1].upto
                    gaps.setdefault((name, low, steps[k][0], before, steps[k][1].below - before), set()).add(rank)
        if not gaps:
            break
        looked = []
        for (name, low, high, before, size), wanted in gaps.items():
            x = F.col(f"`{name}`").cast("double")
            inside = F.when((x > low) & (x < high), x)
            looked.append(F.sort_array(F.collect_list(inside)) if size <= FEW else _cuts(inside, [(r - before) / size for r in wanted]))
        seen = df.agg(*[c.alias(f"g{k}") for k, c in enumerate(looked)]).first()
        ranks, cuts = {}, {}
        for ((name, low, high, before, size), wanted), values in zip(gaps.items(), seen, strict=True):
            if size <= FEW:
                found |= {(name, rank): values[rank - before] for rank in wanted}
            else:
                ranks.setdefault(name, set()).update(wanted)
                cuts[name] = [*cuts.get(name, []), low, *values, high]
    return found


def describe_numeric(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, sample std, min, q25, q50, q75, max per column, NULLs ignored.

    Exact quartiles interpolate between neighbours, which :func:`values_at` finds in a few
    passes. With ``approx_accuracy`` one pass is enough: the quartiles are values present in the
    column, with a rank error of at most ``n / approx_accuracy``.
    """
    aggs = []
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        q = F.percentile_approx(x, QUARTILES, approx_accuracy) if approx_accuracy else _cuts(x, QUARTILES)
        aggs.append(F.struct(F.count(x).alias("n"), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x), q.alias("q")).alias(c))
    stats = df.agg(*aggs).first()
    quartiles = {c: stats[c].q or [None] * 3 for c in columns}
    if not approx_accuracy:
        places = {c: [q * (stats[c].n - 1) for q in QUARTILES] for c in columns if stats[c].n}
        found = values_at(df, {c: {int(p) + k for p in at for k in (0, p % 1 > 0)} for c, at in places.items()}, quartiles)
        quartiles |= {
            c: [found[c, int(p)] * (1 - p % 1) + (found[c, int(p) + 1] * (p % 1) if p % 1 else 0.0) for p in at] for c, at in places.items()
        }
    rows = [(c, n, mean, std, low, *(quartiles[c] if n else [None] * 3), high) for c in columns for n, mean, std, low, high, _ in [stats[c]]]
    numbers = ", ".join(f"{name} double" for name in ("mean", "std", "min", "q25", "q50", "q75", "max"))
    return df.sparkSession.createDataFrame(rows, f"column_name string, count long, {numbers}")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type name and non-NULL count, plus the
    table's row and column counts on every row."""
    n_cols = len(df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return wide.select(F.inline(entries), F.col("_rows").alias("rows"), F.lit(n_cols).alias("columns"))


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"))


def _plain_text(x: Column, dtype) -> Column:
    """A number as decimal digits with no grouping or exponent; text unchanged."""
    if isinstance(dtype, NumericType):
        from pyspark.sql.types import DecimalType, DoubleType, FloatType

        if isinstance(dtype, (DoubleType, FloatType)):
            return F.regexp_replace(F.format_string("%.10f", x), r"\.?0+$", "")
        if isinstance(dtype, DecimalType):
            return x.cast("string")
        return x.cast("string")
    return x.cast("string")


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """min, max (as text), mean, sum (0 when empty), non-NULL and distinct counts.

    For text columns min and max follow code-point order, and mean and sum are NULL.
    Exact distinct counts use one aggregation per column over (column) values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        numeric = isinstance(types[c], NumericType)
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            _plain_text(F.min(x), types[c]).alias("min"),
            _plain_text(F.max(x), types[c]).alias("max"),
            (F.avg(x) if numeric else F.lit(None).cast("double")).alias("mean"),
            (F.coalesce(F.sum(x), F.lit(0)).cast("long") if numeric else F.lit(None).cast("long")).alias("sum"),
            F.count(x).alias("non_null"),
            F.count_distinct(x).alias("distinct"),
        ).alias(f"_s{i}"))
    wide = df.agg(*structs)
    return wide.select(F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(columns))])))


def distinct_first_seen(df: DataFrame, column: str, order: str, name: str = "seen_pos") -> DataFrame:
    """Distinct values (NULL counting as one) in order of first appearance."""
    firsts = df.groupBy(column).agg(F.min(order).alias(f"first_{order}"))
    return with_ordinal(firsts, [F.col(f"first_{order}")], name=name)


def group_means(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    keys = list(keys)
    present = df.where(F.col(keys[0]).isNotNull()) if keys else df
    for k in keys[1:]:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in columns])


def group_means_with_subtotals(df: DataFrame, outer: str, inner: str, columns: Sequence[str]) -> DataFrame:
    """Means per (outer, inner) plus a row per ``outer`` with ``inner`` NULL.

    A rollup does both levels in one aggregation; the grand total is dropped.
    """
    present = df.where(F.col(outer).isNotNull() & F.col(inner).isNotNull())
    rolled = present.rollup(outer, inner).agg(*[F.avg(c).alias(c) for c in columns], F.grouping_id().alias("_g"))
    return rolled.where(F.col("_g") < 3).drop("_g")


def group_sum(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sums per group, 0 when a group has no values (not NULL)."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])


def group_size(df: DataFrame, key: str) -> DataFrame:
    """Rows per group, marking the largest group (ties: smallest key).

    The largest group is found by one more aggregation over the group sizes (the
    smallest of (-size, key)), so no step gathers all groups in one task.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    top = sizes.agg(F.min(F.struct((-F.col("size")).alias("s"), F.col(key).alias("k"))).alias("_t")).select(
        F.col("_t.k").alias("_top")
    )
    marked = sizes.join(F.broadcast(top), sizes[key] == top["_top"], "left")
    return marked.select(key, "size", F.col("_top").isNotNull().alias("is_largest"))


def most_frequent(df: DataFrame, column: str):
    """The commonest non-NULL value (ties: smallest), collected as one value."""
    row = (
        df.where(F.col(column).isNotNull()).groupBy(column).count()
        .orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).collect()
    )
    return row[0][0] if row else None


def group_count_present(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.count(c).alias(c) for c in columns])


def group_value_counts(df: DataFrame, key: str, column: str, rank: str = "rank_in_school") -> DataFrame:
    """Frequency of each value within each group, commonest first (ties: by value)."""
    counts = df.where(F.col(key).isNotNull() & F.col(column).isNotNull()).groupBy(key, column).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col(column).asc())
    return counts.withColumn(rank, F.row_number().over(w).cast("long"))


def group_value_shares(df: DataFrame, key: str, column: str) -> DataFrame:
    """Share (0-1) of each value within its group."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key, column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(key))
    return counts.withColumn("share", F.col("n") / total).drop("n")


def pivot_map(df: DataFrame, index: str, keys: Sequence[str], values: str, sep: str = "-", name: str = "cells") -> DataFrame:
    """One row per ``index`` with its cells in a map from label (``keys`` joined by ``sep``) to the mean of
    ``values``. Labels are data here, not columns, so there can be any number of them; a
    missing cell is a missing label. Rows without a value or with a missing key are left out.
    """
    present = df.dropna(subset=[*keys, values])
    cells = present.groupBy(index, F.concat_ws(sep, *keys).alias("_label")).agg(F.avg(values).alias("_value"))
    return cells.groupBy(index).agg(F.map_from_entries(F.collect_list(F.struct("_label", "_value"))).alias(name))


def pivot_unique(df: DataFrame, index: str, columns: str, values: str, pivot_values: Sequence | None = None,
                 fill=0) -> DataFrame:
    """Long to wide with one cell per (index, column); a duplicate cell raises.

    Pass ``pivot_values`` to avoid the job that finds them.
    """
    kept = df.where(F.col(columns).isNotNull())
    n = F.count(F.lit(1))
    cells = kept.groupBy(index, columns).agg(F.first(values).alias(values), n.alias("_n"))
    # A duplicate cell fails the query instead of being aggregated away.
    guarded = cells.select(index, columns, F.when(F.col("_n") == 1, F.col(values)).otherwise(
        F.raise_error(F.lit("duplicate cell in pivot"))).alias(values))
    wide = guarded.groupBy(index).pivot(columns, list(pivot_values) if pivot_values else None).agg(F.first(values))
    cols = [c for c in wide.columns if c != index]
    return wide.fillna(fill, subset=cols) if fill is not None else wide


def pivot_mean(df: DataFrame, index: str, keys: Sequence[str], values: str, sep: str = "-", fill=0.0) -> DataFrame:
    """Long to wide over several column keys joined as ``a-b``; duplicates averaged;
    only observed pairs, sorted; gaps filled."""
    keyed = df.withColumn("_series", F.concat_ws(sep, *keys))
    series = [r[0] for r in keyed.select("_series").distinct().orderBy("_series").collect()]
    wide = keyed.groupBy(index).pivot("_series", series).agg(F.avg(values))
    return wide.fillna(fill, subset=series) if fill is not None else wide
