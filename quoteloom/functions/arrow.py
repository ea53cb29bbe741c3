"""Arrow UDF helpers for running NumPy code on rows that each hold a bounded unit of work."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import quoteloom


def arrow_function(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap `function` as an Arrow UDF. The package is pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(quoteloom)
    return arrow_udf(function, result_type)


def numpy_call(
    function: Callable[..., Any], result_type: str, *arguments: Column | str
) -> Column:
    """Call `function` on each row's `arguments`. Arrays are passed as NumPy arrays and structs as dicts."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def call_on_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
        return pa.array([function(*row) for row in rows], arrow_type)

    return arrow_function(call_on_batch, result_type)(*arguments)
