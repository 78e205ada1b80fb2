"""Hooks for user-written Python code, always Arrow-batched.

User functions run inside vectorised pandas UDFs or ``mapInPandas``: rows
travel to Python in Arrow batches, never one at a time, and Spark still
partitions and shuffles the work.  NULL inputs are handled here, so the user's
function only sees real values.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Ship this package's functions to Python workers by value, so executors run
# user hooks defined here without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules["lakeshore"])


def map_values(fn: Callable, return_type: str) -> Callable[[Column], Column]:
    """Wrap a per-value function as a vectorised column function; NULL in gives NULL out."""

    kind = to_arrow_type(StructType.fromDDL(f"value {return_type}")["value"].dataType)

    @arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in values.to_pylist()], kind)

    return apply


def map_column(df: DataFrame, fn: Callable, col: str, out: str, return_type: str) -> DataFrame:
    """One value per row from user code."""
    return df.withColumn(out, map_values(fn, return_type)(F.col(col)))


def flat_map_rows(df: DataFrame, fn: Callable, col: str, keep: list[str], item_type: str = "string",
                  pos: str = "pos", item: str = "item") -> DataFrame:
    """Zero or more rows per input row: user code returns a list per value.

    The lists come back as an array column from a vectorised UDF and are
    exploded with their 0-based positions; empty lists give no rows.
    """
    as_list = map_values(lambda v: list(fn(v)), f"array<{item_type}>")
    return df.select(*keep, F.posexplode(as_list(F.col(col))).alias(pos, item))


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run user code over whole partitions, batch by batch, as pandas frames.

    ``fn`` maps one batch to a partial result; combine partial results with a
    grouped aggregate so the final answer does not depend on partitioning.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)
