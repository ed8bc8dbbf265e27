"""Missing values and updates: fills, dropping sparse rows or columns, substitutions,
conditional updates, patch tables, upserts and dictionary recodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tidemart.operators.order import with_ordinal


def fill_all(df: DataFrame, value, exclude: Sequence[str] = ()) -> DataFrame:
    """Fill every missing cell with one value, in one ``select``.

    A text value fills the text columns; a number fills the numeric columns. The
    choice is made from the schema, never from the data.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        fits = (isinstance(value, str) and isinstance(f.dataType, StringType)) or (
            isinstance(value, (int, float)) and not isinstance(value, bool) and isinstance(f.dataType, NumericType)
        )
        if fits and f.name not in exclude:
            c = F.coalesce(c, F.lit(value).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out)


def fill_text(df: DataFrame, value: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Every column but ``exclude`` as text, with ``value`` in each gap, number columns included."""
    return df.select(*[
        F.col(f"`{c}`") if c in exclude else F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(value)).alias(c)
        for c in df.columns
    ])


def fill_column(c: str | Column, value, as_text: bool = False) -> Column:
    """One column with its gaps filled; ``as_text`` turns the column into text first,
    which a text fill on a numeric column requires."""
    col = F.col(c) if isinstance(c, str) else c
    if as_text or isinstance(value, str):
        return F.coalesce(col.cast("string"), F.lit(str(value)))
    return F.coalesce(col, F.lit(value))


def fill_from_column(a: str | Column, b: str | Column) -> Column:
    """Fall back to another column (or expression) where ``a`` is missing."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.coalesce(a, b)


def drop_missing_rows(df: DataFrame, how: str = "any", exclude: Sequence[str] = ()) -> DataFrame:
    """Drop rows with any (or all) data values missing; ``exclude`` lists key columns."""
    subset = [c for c in df.columns if c not in exclude]
    return df.dropna(how=how, subset=subset)


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column (1-based position, name, NULL count) plus the row count.

    One aggregation computes every count; it is unpivoted afterwards.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        (F.count(F.lit(1)) - F.count(F.col(f"`{c}`"))).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ])
    return wide.select(F.col("_rows").alias("rows"), F.inline(entries))


def drop_columns_any_missing(df: DataFrame) -> DataFrame:
    """Remove columns that hold a missing value (one counting job decides)."""
    keep = [r["column_name"] for r in null_counts(df).collect() if r["null_count"] == 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def drop_columns_all_missing(df: DataFrame) -> DataFrame:
    """Remove columns that are missing on every row (one counting job decides)."""
    keep = [r["column_name"] for r in null_counts(df).collect() if r["null_count"] < r["rows"]]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def replace_values(df: DataFrame, mapping: dict, subset: Sequence[str]) -> DataFrame:
    """Whole-value substitution in the given columns; other values, NULL included, stay."""
    out = df
    for c in subset:
        col = F.col(c)
        expr = None
        for old, new in mapping.items():
            expr = (F.when(col == old, F.lit(new)) if expr is None else expr.when(col == old, F.lit(new)))
        if expr is not None:
            out = out.withColumn(c, expr.otherwise(col))
    return out


def update_where(c: str, pred: Column, value) -> Column:
    """A column set to ``value`` where ``pred`` is true and left as it is elsewhere."""
    return F.when(F.coalesce(pred, F.lit(False)), F.lit(value)).otherwise(F.col(c))


def last_edits(log: DataFrame, key: str, order: str) -> DataFrame:
    """A log of edits as one patch row per key: the last value given for each cell by ``order``, the
    largest at a tie. A missing value in the log says nothing about its cell."""
    cells = [c for c in log.columns if c not in (key, order)]
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct(order, F.col(c).alias("_v"))))["_v"].alias(c) for c in cells]
    return log.where(F.col(key).isNotNull()).groupBy(key).agg(*last)


def update_cells(df: DataFrame, key: str, patch: DataFrame, order: str | None = None) -> DataFrame:
    """Apply a patch table (key plus new values per column) to every row carrying a
    patched key; other rows and columns are unchanged and no row is added or removed.

    With ``order``, ``patch`` is a log of edits: the last value for each cell wins, whatever
    the order of its rows, and cells without one stay. Otherwise keys are unique, and a missing
    value empties the cell.
    """
    value_cols = [c for c in patch.columns if c not in (key, order)]
    one = last_edits(patch, key, order) if order else patch.dropDuplicates([key])
    p = one.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_new_{c}") for c in value_cols])
    joined = df.join(p, df[key] == F.col("_k"), "left")
    given = {c: F.col(f"_new_{c}").isNotNull() if order else F.col("_k").isNotNull() for c in value_cols}
    return joined.select(*[F.when(given[c], F.col(f"_new_{c}")).otherwise(df[c]).alias(c) if c in given else df[c] for c in df.columns])


def upsert_rows(df: DataFrame, batch: DataFrame, key: str, order: str, batch_order: str) -> DataFrame:
    """Overwrite rows whose key is in ``batch`` and append the others after all rows.

    Batch values replace the listed columns of existing rows. New keys are appended
    with ``order`` = max(order) + 1, + 2, ... in ``batch_order``; their other columns
    are NULL. Of several batch rows with one key, the first in ``batch_order`` counts.
    Applying the same batch again gives the same table.
    """
    value_cols = [c for c in batch.columns if c not in (key, batch_order)]
    first = F.min(F.struct(batch_order, *value_cols)).alias("_first")
    batch = batch.groupBy(key).agg(first).select(key, "_first.*")
    existing = update_cells(df, key, batch.select(key, *value_cols))
    new = batch.join(df.select(key).distinct(), key, "left_anti")
    top = df.agg(F.max(order)).first()[0] or 0
    numbered = with_ordinal(new, [F.col(batch_order), F.col(key)], name="_pos", offset=top + 1)
    types = {f.name: f.dataType for f in df.schema.fields}
    appended = numbered.select(*[
        F.col("_pos").cast(types[order]).alias(order) if c == order
        else (F.col(c).cast(types[c]).alias(c) if c in (key, *value_cols) else F.lit(None).cast(types[c]).alias(c))
        for c in df.columns
    ])
    return existing.unionByName(appended)


def recode_values(c: str | Column, mapping: dict) -> Column:
    """Map values through a dictionary; values not in it become NULL."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for old, new in mapping.items():
        expr = F.when(col == old, F.lit(new)) if expr is None else expr.when(col == old, F.lit(new))
    return expr if expr is not None else F.lit(None)
