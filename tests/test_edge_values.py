"""Values at the edges of what operators accept, with expected rows written by hand."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import functions as F

from lakeshore.functions.columns import numeric_measures
from lakeshore.functions.user import map_column
from lakeshore.operators import layout, windows
from lakeshore.operators.projections import non_numeric_rows
from lakeshore.session import fresh_path


def test_floor_quotient_is_exact(spark):
    rows = [(9_999_999, 10_000_000, 0), (-7, 2, -4), (7, -2, -4), (-8, 2, -4), (9007199254740993, 1, 9007199254740993), (1, 0, None), (None, 3, None)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, expected bigint")
    got = df.select("expected", numeric_measures(F.col("a"), F.col("b"))["quotient"].alias("q")).collect()
    assert all(r["q"] == r["expected"] for r in got)


def test_trailing_line_break_is_not_numeric(spark):
    df = spark.createDataFrame([("12345",), ("12345\n",), ("",), (None,), ("1a",)], "zip string")
    assert sorted(r[0] for r in non_numeric_rows(df, "zip").collect()) == ["12345\n", "1a"]


def test_user_code_sees_exact_integers_beside_nulls(spark):
    df = spark.createDataFrame([(9007199254740993,), (None,)], "n bigint")
    assert {r["same"] for r in map_column(df, lambda n: n, "n", "same", "bigint").collect()} == {9007199254740993, None}


def test_leaders_of_a_long_series(spark):
    series = spark.range(40_000).select(F.lit(1).alias("k"), F.col("id").alias("day"), (-F.col("id") % 1000).alias("v"))
    began = time.time()
    assert windows.series_leaders(series, ["k"], ["day"], "v").count() == 1000
    assert time.time() - began < 15


def test_expiry_compares_numeric_partitions_as_numbers(spark):
    name, archive = f"t_{uuid.uuid4().hex}", fresh_path(spark, "archive")
    spark.createDataFrame([(1, 5), (2, 20), (3, 100)], "v int, part int").write.partitionBy("part").saveAsTable(name)
    assert sorted(r["part"] for r in layout.expire_partitions(spark, name, "part", "20", archive).collect()) == [20, 100]
    assert [r["part"] for r in spark.read.parquet(archive).collect()] == [5]


def test_clustering_on_timestamps_years_apart(spark):
    path = fresh_path(spark, "clustered")
    df = spark.range(100).select("id", F.timestamp_seconds(F.col("id") * 3_000_000).alias("at"))
    layout.cluster_by(df, path, ["id", "at"], 4)
    assert spark.read.parquet(path).count() == 100
