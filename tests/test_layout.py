"""Table layout jobs: file counts, partition replacement, expiry, buckets and schema changes."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import layout as L
from lakeshore.session import fresh_path
from lakeshore.sources import files as IO


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def data_files(path: str) -> list[str]:
    return [f for f in glob.glob(os.path.join(local(path), "**", "*.parquet"), recursive=True)]


def test_compact_writes_few_files(spark):
    df = spark.range(0, 5000).withColumn("v", F.col("id") % 7).repartition(40)
    dst = fresh_path(spark, "compact")
    L.compact(df, dst, 4)
    assert len(data_files(dst)) <= 4
    assert spark.read.parquet(dst).count() == 5000


def test_load_partition_replaces_only_its_date(spark):
    path = fresh_path(spark, "daily")
    batch = spark.range(0, 10)
    L.load_partition(batch, path, "load_date", "2024-06-14")
    L.load_partition(batch, path, "load_date", "2024-06-15")
    L.load_partition(batch.limit(3), path, "load_date", "2024-06-15")
    counts = {r.load_date: r["count"] for r in spark.read.option("basePath", path).parquet(path)
              .withColumn("load_date", F.col("load_date").cast("string")).groupBy("load_date").count().collect()}
    assert counts == {"2024-06-14": 10, "2024-06-15": 3}


def test_expire_partitions_archives_then_drops(spark):
    db = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "2024-03-30"), (2, "2024-03-31"), (3, "2024-04-01"), (4, "2024-04-02")],
                               "id int, d string").withColumn("d", F.col("d").cast("date"))
    L.create_table(spark, f"{db}.t", df, location=fresh_path(spark, "exp"), partition_by=["d"])
    archive = fresh_path(spark, "archive")
    out = L.expire_partitions(spark, f"{db}.t", "d", "2024-04-01", archive=archive)
    assert sorted(r.id for r in out.collect()) == [3, 4]
    assert sorted(r.id for r in spark.read.parquet(archive).collect()) == [1, 2]


def test_bucketed_table_metadata(spark):
    db = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.range(0, 200).withColumnRenamed("id", "account_id")
    L.write_bucketed(df, f"{db}.b", 8, "account_id", fresh_path(spark, "buckets"))
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.b").collect()}
    assert info.get("Num Buckets") == "8" and "account_id" in info.get("Bucket Columns", "")


def test_migrate_refuses_type_change(spark):
    db = f"t_{uuid.uuid4().hex[:8]}"
    L.create_table(spark, f"{db}.s", spark.createDataFrame([(1, 30)], "id bigint, age int"),
                   location=fresh_path(spark, "mig"))
    with pytest.raises(ValueError):
        L.migrate_table(spark, f"{db}.s", f"{db}.s2", [("id", None)], {}, fresh_path(spark, "mig2"),
                        retype={"age": "string"})
    out = L.migrate_table(spark, f"{db}.s", f"{db}.s2", [("years", "age"), ("id", None), ("note", None)],
                          {"note": "string"}, fresh_path(spark, "mig3"), properties={"schema_version": "2"})
    assert out.columns == ["years", "id", "note"] and out.first().note is None
    assert not spark.catalog.tableExists(f"{db}.s")


def test_append_evolving_rejects_type_change(spark):
    path = fresh_path(spark, "evolve")
    IO.append_evolving(spark, spark.createDataFrame([("1", "a")], "id string, name string"), path)
    IO.append_evolving(spark, spark.createDataFrame([("2", "b", "e")], "id string, name string, email string"), path)
    rows = sorted(map(tuple, IO.read_evolved(spark, path).select("id", "name", "email").collect()))
    assert rows == [("1", "a", None), ("2", "b", "e")]
    with pytest.raises(ValueError):
        IO.append_evolving(spark, spark.createDataFrame([(3, "c")], "id int, name string"), path)
