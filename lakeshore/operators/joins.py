"""Joins: equi, outer-with-predicate, anti, semi, strategy hints and pair finding.

The pair search :func:`complement_pairs` never enumerates pairs: it first
reduces one side to an aggregate keyed by the value that completes a pair, so
every row meets at most one partner row.  :func:`item_pairs` returns every
co-occurring pair by definition, so its output, and its work, is the number of
pairs per basket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def inner_join(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    return a.join(b, list(keys), "inner")


def left_join_current(src: DataFrame, dim: DataFrame, keys: Sequence[str], active: Column) -> DataFrame:
    """Left outer join with an extra predicate on ``dim`` in the ON clause."""
    cond = [src[k] == dim[k] for k in keys]
    return src.join(dim.filter(active), cond, "left")


def anti_join(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``a`` without a match in ``b`` (NULL keys never match)."""
    cond = None
    for k in keys:
        c = a[k] == b[k]
        cond = c if cond is None else cond & c
    return a.join(b, cond, "left_anti")


def semi_join_newer(a: DataFrame, b: DataFrame, keys: Sequence[str], a_ts: str, b_ts: str) -> DataFrame:
    """Rows of ``a`` with a key match in ``b`` whose ``b_ts`` is later than ``a_ts``."""
    cond = [a[k] == b[k] for k in keys] + [b[b_ts] > a[a_ts]]
    return a.join(b, cond, "left_semi")


def denormalize(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str], str]]) -> DataFrame:
    """Flatten a star or snowflake: join each ``(dim, keys, how)`` in turn."""
    out = fact
    for dim, keys, how in dims:
        out = out.join(dim, list(keys), how)
    return out


def shuffled_join(a: DataFrame, b: DataFrame, keys: Sequence[str], strategy: str = "merge",
                  how: str = "inner") -> DataFrame:
    """Join two large inputs with a sort-merge (``merge``) or shuffled hash (``shuffle_hash``) plan."""
    if strategy not in ("merge", "shuffle_hash"):
        raise ValueError("strategy is 'merge' or 'shuffle_hash'")
    return a.join(b.hint(strategy), list(keys), how)


def complement_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, target,
                     id_col: str, first: str = "first_id", second: str = "second_id") -> DataFrame:
    """Per key, the first pair of rows (a before b) whose values add up to ``target``.

    The chosen pair is the earliest ``b`` that has any earlier partner, and for
    it the latest such ``a``.  No pairs are enumerated:

    1. the first occurrence (in ``order``) of every (key, value) is one
       aggregate row;
    2. each row ``b`` looks up the first occurrence of ``target - value``; it
       has a partner exactly when that occurrence is earlier;
    3. the earliest such ``b`` per key is a ``min`` aggregate;
    4. its latest partner is a ``max`` over rows of the complementary value
       before ``b``, at most one ``b`` per key, so each row meets one partner.
    """
    pos = F.struct(*[F.col(c) for c in order])
    rows = df.filter(F.col(value).isNotNull()).select(*keys, *order, value, id_col).withColumn("__pos", pos)
    firsts = rows.groupBy(*keys, value).agg(F.min("__pos").alias("__first_pos"))
    dtype = rows.schema[value].dataType
    lookup = rows.withColumn("__need", F.lit(target).cast(dtype) - F.col(value))
    f = firsts.withColumnRenamed(value, "__need")
    hits = lookup.join(f, [*keys, "__need"], "inner").filter(F.col("__first_pos") < F.col("__pos"))
    chosen = hits.groupBy(*keys).agg(F.min(F.struct("__pos", "__need", id_col)).alias("__b"))
    chosen = chosen.select(*keys, F.col("__b.__pos").alias("__bpos"), F.col("__b.__need").alias("__need"),
                           F.col(f"__b.{id_col}").alias(second))
    partners = rows.withColumnRenamed(value, "__need").join(chosen, [*keys, "__need"], "inner").filter(
        F.col("__pos") < F.col("__bpos"))
    best = partners.groupBy(*keys, second).agg(F.max(F.struct("__pos", id_col)).alias("__a"))
    return best.select(*keys, F.col(f"__a.{id_col}").alias(first), second)


def item_pairs(df: DataFrame, basket: Sequence[str], item: str, a: str = "item_a", b: str = "item_b",
               out: str = "baskets") -> DataFrame:
    """Unordered item pairs sharing a basket, with the number of such baskets.

    One shuffle brings each basket's distinct items together in a sorted list,
    repeats being dropped before it; the list then pairs every item with those
    after it, row by row, and pairs are counted with partial aggregation.  The
    number of rows produced per basket is the number of pairs it contains, which
    is the output itself.  Baskets with a NULL in their key have no pairs.
    """
    for c in (*basket, item):
        df = df.filter(F.col(c).isNotNull())
    items = df.groupBy(*basket).agg(F.array_sort(F.collect_set(item)).alias("__items"))
    firsts = items.filter(F.size("__items") > 1).select("__items", F.posexplode("__items").alias("__pos", a))
    pairs = firsts.select(a, F.explode(F.slice("__items", F.col("__pos") + 2, F.size("__items"))).alias(b))
    return pairs.groupBy(a, b).agg(F.count("*").alias(out))


def missing_ids(df: DataFrame, keys: Sequence[str], col: str, lo: int | None = 1) -> DataFrame:
    """Integers absent from ``col`` per key, between ``lo`` (or the key's minimum) and its maximum.

    Gaps are found with ``lag`` inside each key and only the missing numbers are
    generated, so the work grows with the number of gaps rather than the range.
    """
    present = df.select(*keys, col).distinct()
    w = Window.partitionBy(*keys).orderBy(col)
    prev = F.lag(col).over(w)
    start = (F.lit(lo) - 1) if lo is not None else F.col(col)
    gaps = present.withColumn("__prev", F.coalesce(prev, start.cast(present.schema[col].dataType)))
    gaps = gaps.filter(F.col(col) - F.col("__prev") > 1)
    out = gaps.select(*keys, F.explode(F.sequence(F.col("__prev") + 1, F.col(col) - 1)).alias(col))
    return out.withColumn(col, F.col(col).cast(df.schema[col].dataType))
