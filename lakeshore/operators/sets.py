"""Set operations on whole rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union keeping duplicates."""
    return reduce(lambda a, b: a.union(b), dfs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union aligned by column name; columns a side lacks become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_multiset(a: DataFrame, b: DataFrame) -> DataFrame:
    """Each row as often as on the side that has more of it: ``a + (b - a)``."""
    return a.unionByName(b.exceptAll(a))


def common_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return a.intersect(b)
