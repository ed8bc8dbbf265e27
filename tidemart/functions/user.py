"""A caller's own Python function applied to a column, through Arrow batches."""

from __future__ import annotations

import sys

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


# Code in this module runs inside Python tasks; pickle it by value so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_scalar(fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Wrap ``fn(value) -> value`` as a vectorised UDF; missing values reach ``fn`` as None."""

    @F.arrow_udf(return_type)
    def run(values: pa.Array) -> pa.Array:
        return pa.array([fn(v) for v in values.to_pylist()], to_arrow_type(run.returnType))

    return run


def apply_multi_output(fn: Callable, return_type: StructType | str) -> Callable[..., Column]:
    """Wrap ``fn(value) -> tuple`` as a struct-returning UDF; select ``out.*`` to spread it."""

    @F.arrow_udf(return_type)
    def run(values: pa.Array) -> pa.Array:
        names = run.returnType.names
        rows = [dict(zip(names, fn(v), strict=True)) for v in values.to_pylist()]
        return pa.array(rows, to_arrow_type(run.returnType))

    return run
