"""Star-schema builders: dense-id dimensions, lookups, key checks and schema conformance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemart.operators.order import with_ordinal
from tidemart.session import durable


def build_dimension(values: DataFrame, value_col: str, id_col: str, name_col: str) -> DataFrame:
    """Distinct non-NULL values numbered 1, 2, 3... in ascending code-point order.

    Ids depend only on the set of values. The distinct is a partial aggregation and
    the numbering works range by range, so a large dimension never lands in one task.
    """
    distinct = values.select(F.col(value_col).alias(name_col)).where(F.col(name_col).isNotNull()).distinct()
    return durable(with_ordinal(durable(distinct), [name_col], name=id_col, offset=1).select(id_col, name_col))


def build_dimensions(df: DataFrame, roles: dict[str, str], known: DataFrame | None = None) -> DataFrame:
    """Several dimensions in one pass: rows (dimension, id, name).

    ``roles`` maps a dimension name to the column holding its values. The columns
    are unpivoted into (dimension, name) pairs, made distinct (partial aggregation
    before the shuffle) and numbered within each dimension. With ``known``, rows of an
    earlier result, only values that it lacks are returned, numbered on from its largest ids.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("name"))
                      for d, c in roles.items()])
        ).alias("p")
    ).select("p.dimension", "p.name")
    distinct = pairs.where(F.col("name").isNotNull()).distinct()
    if known is not None:
        distinct = distinct.join(known, ["dimension", "name"], "left_anti")
    numbered = with_ordinal(durable(distinct), ["name"], name="id", offset=1, group_by=["dimension"])
    if known is not None:
        largest = known.groupBy("dimension").agg(F.max("id").alias("largest"))
        numbered = numbered.join(largest, "dimension", "left").withColumn("id", F.col("id") + F.coalesce("largest", F.lit(0)))
    return durable(numbered.select("dimension", "id", "name"))


def dimension_lookup(df: DataFrame, column: str, dim: DataFrame, name_col: str, id_col: str,
                     out: str | None = None) -> DataFrame:
    """Swap the exact value of ``column`` for its dimension id; unmatched or NULL gives NULL."""
    side = dim.select(F.col(name_col).alias("_k"), F.col(id_col).alias(out or id_col))
    return df.join(side, df[column] == side["_k"], "left").drop("_k")


def unique_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with the row count and the count of distinct rows.

    NULLs compare equal when rows are made distinct. ``distinct_rows`` 1 means the
    key only has exact repeats.
    """
    key = list(key)
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    repeated = df.join(dup.select(*[F.col(k).alias(f"_{k}") for k in key]),
                       reduce(Column.__and__, [df[k].eqNullSafe(F.col(f"_{k}")) for k in key]), "left_semi")
    distinct_rows = repeated.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return dup.join(distinct_rows, key, "inner")


def foreign_key_violations(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent row; NULL keys pass."""
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return child.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_pk"), "left_anti")


def conform_to_schema(df: DataFrame, schema: StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Align columns to a declared schema by name and cast to its types.

    A declared column absent from ``df`` takes its default (or NULL); a column that is
    present keeps its values, NULL included.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)
