"""Pivot, unpivot and array explosion.

Pivots take their value list from the caller whenever it is known (months,
channels, statuses), which saves the extra job Spark would run to discover the
distinct values and fixes the output schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_sum(df: DataFrame, keys: Sequence[str], on: Column | str, value: str, values: Sequence,
              names: Sequence[str] | None = None, fill=0) -> DataFrame:
    """Long to wide, summing each cell; empty cells become ``fill``.

    Expressed as one conditional sum per value, which Spark evaluates in a
    single partial aggregation.
    """
    on_col = F.col(on) if isinstance(on, str) else on
    names = list(names) if names else [str(v) for v in values]
    dtype = df.select(F.sum(value).alias("s")).schema["s"].dataType
    aggs = [F.coalesce(F.sum(F.when(on_col == F.lit(v), F.col(value))), F.lit(fill).cast(dtype)).alias(n)
            for v, n in zip(values, names)]
    return df.groupBy(*keys).agg(*aggs)


def pivot_agg(df: DataFrame, keys: Sequence[str], on: str, value: str, values: Sequence, agg: str = "max",
              order: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Pivot with ``first`` (by an explicit order: the row latest in ``order``), ``max``, ``min`` or ``avg``."""
    names = list(names) if names else [str(v) for v in values]
    aggs = []
    for v, n in zip(values, names):
        hit = F.col(on) == F.lit(v)
        if agg == "latest":
            key = F.when(hit, F.struct(*[F.col(o) for o in order]))
            aggs.append(F.max_by(F.col(value), key).alias(n))
        elif agg in ("max", "min", "avg", "sum"):
            aggs.append(getattr(F, agg)(F.when(hit, F.col(value))).alias(n))
        else:
            raise ValueError(f"unsupported pivot aggregate {agg}")
    return df.groupBy(*keys).agg(*aggs)


def pivot_conditional(df: DataFrame, keys: Sequence[str], cases: dict[str, tuple[Column, Column]], fill=0) -> DataFrame:
    """One output column per ``name: (condition, value)``, summing the value where the condition holds."""
    aggs = [F.coalesce(F.sum(F.when(cond, val)), F.lit(fill)).alias(name) for name, (cond, val) in cases.items()]
    return df.groupBy(*keys).agg(*aggs)


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None, name: str = "name",
            value: str = "value", nulls: str = "keep") -> DataFrame:
    """Wide to long; ``nulls`` is ``keep``, ``drop`` or ``zero``."""
    values = list(values) if values is not None else [c for c in df.columns if c not in ids]
    out = df.unpivot(list(ids), values, name, value)
    if nulls == "drop":
        out = out.filter(F.col(value).isNotNull())
    elif nulls == "zero":
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(0)))
    return out


def explode_positions(df: DataFrame, keep: Sequence[str], array_col: str, pos: str = "pos",
                      item: str = "item") -> DataFrame:
    """One row per element with its 0-based position; NULL and empty arrays give none."""
    return df.select(*keep, F.posexplode(array_col).alias(pos, item))


def flatten_nested(df: DataFrame, keep: Sequence[str], col: str, outer_pos: str = "batch_no",
                   inner_pos: str = "pos", item: str = "item") -> DataFrame:
    """An array of arrays to one row per innermost element with both positions."""
    outer = df.select(*keep, F.posexplode(col).alias(outer_pos, "__inner"))
    return outer.select(*keep, outer_pos, F.posexplode("__inner").alias(inner_pos, item))


def explode_records(df: DataFrame, keep: Sequence[str], col: str) -> DataFrame:
    """An array of structs to one row per struct with its fields as columns."""
    return df.select(*keep, F.inline(col))
