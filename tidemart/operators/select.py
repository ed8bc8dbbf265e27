"""Projections and filters: columns by name, position, range or keyword; rows by
label, position, slice or predicate, with NULL-aware complements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.operators.order import head_rows, with_ordinal


# ---------------------------------------------------------------------------
# Columns
# ---------------------------------------------------------------------------

def bind_columns(columns: Sequence[str], roles: dict[str, Sequence[str]]) -> dict[str, str]:
    """For each role, the first column (in column order) whose name contains any of the
    role's keywords, case-sensitive. Raises ``KeyError`` naming the roles with no match."""
    bound, missing = {}, []
    for role, keywords in roles.items():
        hit = next((c for c in columns if any(k in c for k in keywords)), None)
        if hit is None:
            missing.append(role)
        else:
            bound[role] = hit
    if missing:
        raise KeyError(f"no column matches the keywords of: {', '.join(missing)}")
    return bound


def select_by_keyword(df: DataFrame, roles: dict[str, Sequence[str]]) -> DataFrame:
    """Select each role's column (see :func:`bind_columns`) under the role's name."""
    b = bind_columns(df.columns, roles)
    return df.select(*[F.col(f"`{c}`").alias(r) for r, c in b.items()])


def set_label(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Make ``column`` the row label: it moves first, optionally renamed."""
    rest = [c for c in df.columns if c != column]
    return df.select(F.col(f"`{column}`").alias(name or column), *[F.col(f"`{c}`") for c in rest])


def select_names(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*[F.col(f"`{n}`") for n in names])


def column_at(df: DataFrame, position: int, exclude: Sequence[str] = ()) -> str:
    """Name of the column at ``position`` (negative counts from the end), not counting
    the columns in ``exclude`` (such as a label column)."""
    cols = [c for c in df.columns if c not in exclude]
    return cols[position]


def select_positions(df: DataFrame, positions: Sequence[int], exclude: Sequence[str] = ()) -> DataFrame:
    return df.select(*[F.col(f"`{column_at(df, p, exclude)}`") for p in positions])


def columns_between(df: DataFrame, first: str, last: str) -> list[str]:
    """Column names from ``first`` through ``last`` inclusive, in stored order."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    return cols[i : j + 1]


def select_range(df: DataFrame, first: str | int, last: str | int, inclusive: bool | None = None) -> DataFrame:
    """Column range by names (both ends included) or positions (end excluded)."""
    if isinstance(first, str):
        return df.select(*[F.col(f"`{c}`") for c in columns_between(df, first, str(last))])
    return df.select(*[F.col(f"`{c}`") for c in df.columns[first:last]])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; an unknown name raises instead of being ignored."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns: {unknown}")
    return df.drop(*names)


def reorder_columns(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Move the named columns to the front, keeping the others in order."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*[F.col(f"`{c}`") for c in [*first, *rest]])


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Rename some columns by mapping, or all of them by position."""
    if names is not None:
        return df.toDF(*names)
    return df.withColumnsRenamed(mapping or {})


def constant_column(df: DataFrame, name: str, value, dtype: str) -> DataFrame:
    """Add or overwrite a column holding a constant (``None`` for all-missing)."""
    return df.withColumn(name, F.lit(value).cast(dtype))


# ---------------------------------------------------------------------------
# Predicates
# ---------------------------------------------------------------------------

_OPS = {
    ">=": lambda c, v: c >= v,
    ">": lambda c, v: c > v,
    "<=": lambda c, v: c <= v,
    "<": lambda c, v: c < v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def compare(column: str | Column, op: str, value) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return _OPS[op](c, value)


def never_null(pred: Column) -> Column:
    """A test that is false, not NULL, when a value it reads is missing."""
    return F.coalesce(pred, F.lit(False))


def filter_compare(df: DataFrame, column: str, op: str, value, project: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``column op value`` holds (missing values fail), optionally projected.

    The predicate is written without ``coalesce`` so that Spark pushes it into the scan.
    """
    out = df.where(compare(column, op, value))
    return out.select(*project) if project else out


def filter_negated(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Exact complement of :func:`filter_compare`: rows where the test is not true,
    rows with a missing value included."""
    return df.where(~compare(column, op, value) | F.col(column).isNull())


def filter_in(df: DataFrame, column: str, values: Sequence, ignore_case: bool = False) -> DataFrame:
    c = F.lower(F.col(column)) if ignore_case else F.col(column)
    vals = [v.lower() for v in values] if ignore_case else list(values)
    return df.where(c.isin(*vals))


def group_rows(df: DataFrame, key: str, value) -> DataFrame:
    """All rows of one group: a filter, no shuffle."""
    return df.where(F.col(key) == value)


# ---------------------------------------------------------------------------
# Rows by label or position
# ---------------------------------------------------------------------------

def rows_by_label(df: DataFrame, label: str, labels: Sequence[str], strict: bool = False) -> DataFrame:
    """Rows for a list of labels, tagged with the label's place in the list (``request_pos``).

    The request list is a small broadcast table. With ``strict`` a label with no row raises.
    """
    spark = df.sparkSession
    req = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], f"request_pos int, _label string")
    out = df.join(F.broadcast(req), df[label] == req["_label"], "inner").drop("_label")
    if strict:
        found = {r[0] for r in out.select("request_pos").distinct().collect()}
        absent = [v for i, v in enumerate(labels) if i not in found]
        if absent:
            raise KeyError(f"labels not found: {absent}")
    return out


def rows_by_label_range(df: DataFrame, label: str, order: str, start: str, end: str) -> DataFrame:
    """Rows lying between the first row labelled ``start`` and the first labelled ``end``
    in ``order``, both included; empty when ``end`` comes first; raises if a label is absent.

    The two bounds are one small aggregate, collected as two numbers.
    """
    bounds = df.where(F.col(label).isin(start, end)).groupBy(label).agg(F.min(order).alias("o")).collect()
    found = {r[0]: r[1] for r in bounds}
    for v in (start, end):
        if v not in found:
            raise KeyError(f"label not found: {v}")
    return df.where(F.col(order).between(found[start], found[end]))


def rows_by_position(df: DataFrame, order: Sequence[str | Column], positions: Sequence[int] = (),
                     start: int | None = None, stop: int | None = None, name: str = "position") -> DataFrame:
    """Rows at the given 0-based positions, or in ``start <= position < stop`` (open end
    when ``stop`` is None); a row matching both appears once. Only the rows up to the
    last position asked for are numbered, unless the end is open."""
    if start is None or stop is not None:
        numbered = head_rows(df, order, max([0, *[p + 1 for p in positions], stop or 0]), name)
        numbered = numbered.withColumn(name, F.col(name) - 1)
    else:
        numbered = with_ordinal(df, order, name=name)
    p = F.col(name)
    cond = p.isin(*positions) if positions else F.lit(False)
    if start is not None:
        cond = cond | ((p >= start) if stop is None else p.between(start, stop - 1))
    return numbered.where(cond)


def drop_matching_rows(df: DataFrame, label: str, drop_set: DataFrame) -> DataFrame:
    """Remove every row whose label appears in ``drop_set`` (an anti-join)."""
    keys = drop_set.select(F.col(label).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(keys, df[label] == keys["_k"], "left_anti")


def drop_rows_by_label(df: DataFrame, label: str, values: Sequence) -> DataFrame:
    cond = F.lit(False)
    for v in values:
        cond = cond | F.col(label).eqNullSafe(v)
    return df.where(~cond)


def cell_by_label(df: DataFrame, label: str, value: str, column: str, order: str) -> DataFrame:
    """The cell ``column`` of every row labelled ``value``, as text."""
    return df.where(F.col(label) == value).select(order, F.col(column).cast("string").alias("value"))


def cell_by_position(df: DataFrame, row: int, column: int, order: str) -> DataFrame:
    """The cell at a 0-based row position (in ``order``) and column position, as text.

    A top-k of ``row + 1`` rows finds the row without numbering the whole table.
    """
    from pyspark.sql import Window

    name = df.columns[column]
    head = df.orderBy(F.col(order).asc()).limit(row + 1)
    numbered = head.withColumn("_i", F.row_number().over(Window.orderBy(F.col(order).asc())))
    return numbered.where(F.col("_i") == row + 1).select(order, F.col(f"`{name}`").cast("string").alias("value"))
