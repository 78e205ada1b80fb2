"""Storage jobs for the transaction tables: layout, partitions, formats, loads, exports and audits.

Every job writes to a fresh location under the session's shared work folder
and returns what it reads back, so a run never overwrites its own input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from lakeshore.operators import changes as CH
from lakeshore.operators import layout as L
from lakeshore.plans.common import current_txns, ts_ntz, txns
from lakeshore.session import fresh_path
from lakeshore.sources import files as IO
from lakeshore.streaming.ingest import merge_latest_batch

log = logging.getLogger(__name__)


def bucketed_txn_table(spark: SparkSession, root: str, name: str = "silver.card_txns_by_account",
                       buckets: int = 64) -> DataFrame:
    """Current transactions as a catalog table in 64 buckets on account_id, sorted within buckets."""
    L.write_bucketed(current_txns(spark, root), name, buckets, "account_id", fresh_path(spark, "txns_bucketed"))
    return spark.table(name)


def compact_txn_files(spark: SparkSession, root: str, n_files: int = 8) -> DataFrame:
    """The transaction table rewritten into at most ``n_files`` files at a new location."""
    dst = fresh_path(spark, "txns_compacted")
    L.compact(txns(spark, root), dst, n_files)
    return spark.read.parquet(dst)


def cluster_txn_files(spark: SparkSession, root: str, n_files: int | None = None) -> DataFrame:
    """Transactions rewritten in Z-order on (account_id, eff_dt) so filters on either skip files.

    The number of files defaults to the session's shuffle partitions, so it
    grows with the parallelism configured for the data size.
    """
    if n_files is None:
        n_files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dst = fresh_path(spark, "txns_clustered")
    L.cluster_by(txns(spark, root), dst, ["account_id", "eff_dt"], n_files)
    return spark.read.parquet(dst)


def convert_txn_format(spark: SparkSession, root: str, fmt: str = "orc", codec: str = "snappy") -> DataFrame:
    """The transaction table converted to ORC with Snappy compression, read back."""
    dst = fresh_path(spark, "txns_orc")
    IO.convert_format(txns(spark, root), dst, fmt, codec)
    return spark.read.format(fmt).load(dst)


def daily_partition_load(spark: SparkSession, root: str, day: str = "20240615",
                         load_date: str = "2024-06-15") -> DataFrame:
    """Store one day's landed batch as its ``load_date`` partition; reloading replaces, never doubles."""
    t = txns(spark, root)
    batch = t.filter(F.col("source_file").like(rf"txn\_{day}\_%"))
    path = fresh_path(spark, "txns_by_load_date")
    L.load_partition(batch, path, "load_date", load_date)
    schema = t.schema.add(StructField("load_date", StringType()))
    return spark.read.schema(schema).parquet(path).filter(F.col("load_date") == load_date)


def expire_txn_partitions(spark: SparkSession, root: str, cutoff: str = "2024-04-01",
                          name: str = "silver.card_txns_by_day") -> DataFrame:
    """Archive, then drop, the eff_dt partitions before ``cutoff`` of a table partitioned by day."""
    t = txns(spark, root)
    # rebalance clusters rows by day for few files per partition, while adaptive
    # execution splits a day that is too large for one task
    L.create_table(spark, name, t.hint("rebalance", "eff_dt"), location=fresh_path(spark, "txns_by_day"),
                   partition_by=["eff_dt"])
    out = L.expire_partitions(spark, name, "eff_dt", cutoff, archive=fresh_path(spark, "txns_archive"))
    return out.select(*t.columns)


def incremental_txn_load(spark: SparkSession, root: str, mark: str | None = "2024-10-01 00:00:00", buckets: int | None = None) -> DataFrame:
    """Upsert transactions ingested after the high-water mark into silver and store the new mark.

    Silver before the load is the latest version of each transaction ingested
    up to the mark.  It lies in hash buckets of ``txn_id``, by default as many as
    the session has shuffle partitions, and the load rewrites only buckets with
    new rows.  The new mark is written as a one-row table beside it and logged.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    feed, base = txns(spark, root), fresh_path(spark, "txns_silver")
    if mark is not None:
        merge_latest_batch(spark, feed.filter(F.col("ingested_at") <= ts_ntz(mark)), f"{base}/table", "txn_id", "ingested_at", buckets)
    batch, new_mark = CH.newer_rows(feed, "ingested_at", mark)
    merge_latest_batch(spark, batch, f"{base}/table", "txn_id", "ingested_at", buckets)
    spark.createDataFrame([(new_mark,)], "high_water_mark timestamp_ntz").write.parquet(f"{base}/mark")
    log.info("incremental_txn_load: new high-water mark %s", new_mark)
    return spark.read.schema(feed.schema).parquet(f"{base}/table").select(*feed.columns)


GOLD_SCHEMA = "n_txns bigint, total_amount decimal(28,2), loaded_until timestamp_ntz, eff_dt date"


def _write_days(rows: DataFrame, until: str, path: str) -> None:
    """Replace the partitions of the days in ``rows``; a day whose transactions have all moved away gets a count of 0."""
    totals = rows.groupBy("eff_dt").agg(F.count("txn_id").alias("n_txns"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    (totals.withColumn("loaded_until", ts_ntz(until)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("eff_dt").parquet(path))


def daily_gold_refresh(spark: SparkSession, root: str, mark: str = "2024-10-01 00:00:00") -> DataFrame:
    """Daily totals brought up to date after ``mark``, rewriting only days that new or late rows touch.

    A transaction that a later row moves to another day touches both days.  The
    table starts with what was known at the mark; the new mark is stored beside
    it, and ``refreshed`` tells which days this run rewrote.
    """
    base, at = fresh_path(spark, "daily_gold"), F.col("ingested_at")
    version = F.struct("txn_id", "eff_dt", "amount")
    txns(spark, root).groupBy("txn_id").agg(
        F.max_by(version, F.when(at <= ts_ntz(mark), at)).alias("old"), F.max_by(version, at).alias("new"),
        F.max(at).alias("ingested_at")).drop("txn_id").write.parquet(f"{base}/versions")
    versions = spark.read.parquet(f"{base}/versions")
    _write_days(versions.filter(F.col("old").isNotNull()).select("old.*"), mark, f"{base}/gold")

    late = versions.filter(at > ts_ntz(mark))
    days = late.select(F.explode(F.array("old.eff_dt", "new.eff_dt")).alias("eff_dt")).dropna().distinct()
    versions.agg(F.greatest(F.max(at), ts_ntz(mark)).alias("high_water_mark")).write.parquet(f"{base}/mark")
    until = spark.read.parquet(f"{base}/mark").first()[0]
    _write_days(days.join(versions.select("new.*"), "eff_dt", "left"), str(until), f"{base}/gold")
    gold = spark.read.schema(GOLD_SCHEMA).parquet(f"{base}/gold").filter(F.col("n_txns") > 0)
    return gold.select("eff_dt", "n_txns", "total_amount", (F.col("loaded_until") > ts_ntz(mark)).alias("refreshed"))


def load_audit_txn_files(spark: SparkSession, root: str, loaded_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Per landed file: tag, row count and ingest time range, appended to an audit table."""
    t = txns(spark, root)
    audit = t.groupBy("source_file").agg(
        F.count("*").alias("row_count"), F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    audit = audit.select("source_file", F.upper(F.substring_index("source_file", ".", 1)).alias("file_tag"),
                         "row_count", "first_ingested_at", "last_ingested_at", ts_ntz(loaded_at).alias("loaded_at"))
    path = fresh_path(spark, "load_audit")
    audit.write.mode("append").parquet(path)
    return spark.read.parquet(path)


ROUTES = {"card": ["pos", "online"], "cash": ["atm"], "transfer": ["transfer"]}


def route_txn_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions written once, one table per route (card, cash, transfer, other) by channel."""
    cur = current_txns(spark, root)
    known = [v for vs in ROUTES.values() for v in vs]
    routes = {name: F.col("channel").isin(*chans) for name, chans in ROUTES.items()}
    routes["other"] = ~F.coalesce(F.col("channel").isin(*known), F.lit(False))
    paths = IO.route_rows(cur, routes, fresh_path(spark, "txn_routes"))
    parts = [spark.read.parquet(p).select("txn_id", "channel", F.lit(r).alias("route")) for r, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXPORT_FIELDS = ["txn_id", "account_id", "eff_dt", "amount", "currency", "merchant", "status"]


def txn_text_export(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions as '|'-delimited lines (and the same fields as headerless CSV)."""
    cur = current_txns(spark, root, *EXPORT_FIELDS).checkpoint()
    fields = [F.date_format("eff_dt", "yyyy-MM-dd").alias("eff_dt") if c == "eff_dt" else F.col(c)
              for c in EXPORT_FIELDS]
    line = IO.delimited_line(fields, "|")
    base = fresh_path(spark, "txn_export")
    IO.write_text(cur, f"{base}/text", line)
    IO.write_csv(cur.select(*fields), f"{base}/csv")
    return spark.read.text(f"{base}/text").withColumnRenamed("value", "line")

