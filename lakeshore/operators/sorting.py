"""Global sorts with explicit positions, pinned orders and top-k.

Positions are computed without a single-partition window: rows are range
partitioned on the sort order, numbered inside each partition, and shifted by
the row counts of the partitions before them.  Only one row per partition
(its count) is combined globally, so the plan scales with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort; a position column is only added by :func:`with_position`."""
    return df.orderBy(*order)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the total ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be deterministic.  The range-partitioned, locally sorted rows
    are checkpointed to the shared checkpoint folder so that partition contents
    and in-partition record numbers are fixed before the per-partition offsets
    are computed; the offsets table has one row per partition and is broadcast.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("__pid", F.shiftright("__mid", _LOCAL_BITS)).withColumn(
        "__local", F.col("__mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy("__pid").agg(F.count("*").alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    placed = tagged.join(F.broadcast(offsets), "__pid")
    return placed.withColumn(name, (F.col("__off") + F.col("__local") + F.lit(start)).cast("bigint")).drop(
        "__mid", "__pid", "__local", "__off")


def sort_pinned(df: DataFrame, pinned: Column, order: Sequence[Column], last: bool = False,
                name: str = "position") -> DataFrame:
    """Chosen rows first (or last with ``last=True``), the rest in ``order``, with positions."""
    flag = F.when(F.coalesce(pinned, F.lit(False)), 1 if last else 0).otherwise(0 if last else 1)
    return with_position(df, [flag.asc(), *order], name=name)


def top_rows(df: DataFrame, order: Sequence[Column], n: int = 1, name: str = "position") -> DataFrame:
    """The first ``n`` rows under ``order`` with positions 1..n.

    ``orderBy().limit(n)`` plans as a per-partition top-n followed by one small
    merge, so nothing but ``n`` rows per task is exchanged.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def kth_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The k-th row per group under ``order`` (1-based, duplicates counted).

    The ``row_number() <= k`` filter becomes a partial ``WindowGroupLimit``
    before the shuffle, so even a huge group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= k)
    return ranked.filter(F.col("__rn") == k).drop("__rn")
