"""Find the rows in which two copies of a table differ, by a tree of checksums.

Every row is hashed, and the hashes of a key range are added up, so a range's
checksum depends neither on the order of rows nor on how they lie in files.
Neighbouring ranges add up to wider ones.  The widest are compared first, and
a range is only opened where its checksums differ; equal ranges are never
read again, let alone joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from lakeshore.session import fresh_path

#: Keys in the narrowest range, and ranges that add up to the next wider one.
RANGE_KEYS, FAN_OUT = 64, 256
SUMS = ("n", "sum_a", "sum_b")


def value_hash(df: DataFrame, name: str, seed: int = 0) -> Column:
    """A 64-bit hash of one column's value that tells NULL, empty text, and NULLs within lists apart."""
    value = F.col(name)
    if isinstance(df.schema[name].dataType, ArrayType | MapType | StructType):
        value = F.to_json(F.struct(value))
    return F.xxhash64(F.lit(seed), value.isNull(), value)


def _total(column: Column) -> Column:
    """Sum of 64-bit hashes, without overflow."""
    return F.sum(column.cast("decimal(20,0)")).cast("decimal(38,0)")


def range_checksums(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(range, n, sum_a, sum_b): rows and two order-free checksums of every range of ``RANGE_KEYS`` keys."""
    hashes = [F.xxhash64(*(value_hash(df, c, seed) for c in columns)) for seed in (0, 1)]
    ranges = df.select(F.floor(F.col(key) / RANGE_KEYS).alias("range"), *(h.alias(s) for h, s in zip(hashes, SUMS[1:], strict=True)))
    return ranges.groupBy("range").agg(F.count("*").alias("n"), *(_total(F.col(s)).alias(s) for s in SUMS[1:]))


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """(range): ranges whose checksums differ, found from the widest ranges down.

    ``left`` and ``right`` are checksums by :func:`range_checksums`; one may lack ranges of the other.
    """
    def wider(sums: DataFrame) -> DataFrame:
        return sums.groupBy(F.floor(F.col("range") / FAN_OUT).alias("range")).agg(*(F.sum(s).cast("decimal(38,0)").alias(s) for s in SUMS))

    def unequal(a: DataFrame, b: DataFrame) -> DataFrame:
        both = a.select("range", F.struct(*SUMS).alias("left")).join(b.select("range", F.struct(*SUMS).alias("right")), "range", "full")
        return both.filter(~F.col("left").eqNullSafe(F.col("right"))).select("range")

    opened = unequal(wider(left), wider(right)).withColumnRenamed("range", "wide")
    inside = F.floor(F.col("range") / FAN_OUT) == F.col("wide")
    return unequal(*(sums.join(opened, inside, "left_semi") for sums in (left, right)))


def table_differences(original: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """(key, difference, changed_columns): one row for each key whose rows differ between the tables.

    ``difference`` is ``lost`` (fewer rows in the copy, or none), ``extra`` (only in
    the copy), ``doubled`` (more rows in the copy) or ``changed`` (as many rows
    with other values), and ``changed_columns`` names what changed.  ``key`` is
    numeric and not NULL; the tables have the same columns.  Equal tables give no row.
    """
    spark, columns = original.sparkSession, sorted(original.columns)
    if sorted(copy.columns) != columns:
        raise ValueError("the tables differ in their columns")
    stored = fresh_path(spark, "checksums")
    for name, df in (("original", original), ("copy", copy)):
        range_checksums(df, key, columns).write.parquet(f"{stored}/{name}")
    differing_ranges(spark.read.parquet(f"{stored}/original"), spark.read.parquet(f"{stored}/copy")).write.parquet(f"{stored}/opened")
    opened = spark.read.parquet(f"{stored}/opened")

    others = [c for c in columns if c != key]
    sides = []
    for side, df in (("original", original), ("copy", copy)):
        rows = df.join(opened, F.floor(F.col(key) / RANGE_KEYS) == opened["range"], "left_semi")
        sides.append(rows.select(F.col(key).alias("key"), F.lit(side == "copy").alias("copied"), *(value_hash(df, c).alias(f"value_{i}") for i, c in enumerate(others))))
    sign = F.when(F.col("copied"), 1).otherwise(-1)
    gaps = [_total(F.col(f"value_{i}").cast("decimal(20,0)") * sign).alias(f"gap_{i}") for i in range(len(others))]
    compared = sides[0].unionByName(sides[1]).groupBy("key").agg(F.count_if(~F.col("copied")).alias("before"), F.count_if("copied").alias("after"), *gaps)
    changed = F.array_compact(F.array(*(F.when(F.col(f"gap_{i}") != 0, F.lit(c)) for i, c in enumerate(others))))
    kind = (F.when(F.col("before") == 0, "extra").when(F.col("after") < F.col("before"), "lost").when(F.col("after") > F.col("before"), "doubled")
            .when(F.size("columns") > 0, "changed"))
    none = F.array().cast("array<string>")
    return compared.withColumn("columns", changed).withColumn("difference", kind).filter("difference is not null").select(
        F.col("key").alias(key), "difference", F.when(F.col("difference") == "changed", F.col("columns")).otherwise(none).alias("changed_columns"))
