"""Jobs that bring card activity and customer master data together, and retention of personal data."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.changes import dedupe_latest
from lakeshore.operators.layout import write_bucketed
from lakeshore.plans.common import current_txns, party, ts_ntz, txns
from lakeshore.session import fresh_path

log = logging.getLogger(__name__)

PERSONAL = ("name", "email", "phone", "address", "zip_code")


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account: number, exact total and latest day of its current transactions."""
    current = current_txns(spark, root, "account_id", "amount", "eff_dt")
    return current.groupBy("account_id").agg(
        F.count("*").alias("n_txns"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"), F.max("eff_dt").alias("last_eff_dt"))


def party_master(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id: product and zip code of the latest record; ties go to the greatest values."""
    records = party(spark, root).filter("id is not null").select("id", "updated_at", "source_file", "product_id", "zip_code")
    order = [F.col(c).desc_nulls_last() for c in ("updated_at", "source_file", "product_id", "zip_code")]
    return dedupe_latest(records, ["id"], order).select(F.col("id").alias("account_id"), "product_id", "zip_code")


def join_on_buckets(spark: SparkSession, left: DataFrame, right: DataFrame, key: str, buckets: int) -> DataFrame:
    """Full outer join of two tables that are first stored in the same buckets of ``key``.

    Each bucket is one file per table, and the join reads equal buckets side
    by side, so neither it nor any later join on the key shuffles them again.
    ``left`` and ``right`` hold one row per key.
    """
    names = []
    for df in (left, right):
        names.append(f"gold.by_{key}_{uuid.uuid4().hex[:12]}")
        write_bucketed(df.repartition(buckets, key), names[-1], buckets, key, fresh_path(spark, "bucketed"))
    a, b = (spark.table(n).hint("merge") for n in names)
    return a.join(b, key, "full")


def customer_activity_profile(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """One row per customer or account: master data with the totals of its card activity.

    Customers without transactions and accounts without master data are there
    too.  A busy account is added up before it is stored, so it is one row in
    its bucket like any other.  ``buckets`` defaults to the session's shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = party_master(spark, root).withColumn("has_party", F.lit(True))
    joined = join_on_buckets(spark, account_activity(spark, root), known, "account_id", buckets)
    path = fresh_path(spark, "customer_profile")
    joined.select("account_id", F.coalesce("has_party", F.lit(False)).alias("has_party"), "product_id", "zip_code",
                  F.coalesce("n_txns", F.lit(0)).alias("n_txns"), "total_amount", "last_eff_dt").write.parquet(path)
    return spark.read.parquet(path)


def anonymise_inactive_parties(spark: SparkSession, root: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Party records with the personal data of customers inactive since ``cutoff`` removed, in every version.

    A customer is active through any transaction or any record from that day on.
    A record without an id is judged by its own time.  Activity is reduced to one
    row per id on both sides before they meet.
    """
    records = party(spark, root)
    recent = F.col("updated_at") >= ts_ntz(cutoff)
    active = txns(spark, root).filter(F.col("eff_dt") >= F.lit(cutoff).cast("date")).select(F.col("account_id").alias("active_id")).unionAll(
        records.filter(recent & F.col("id").isNotNull()).select("id")).distinct()
    marked = records.join(active, F.col("id") == F.col("active_id"), "left")
    inactive = F.when(F.col("id").isNull(), ~recent).otherwise(F.col("active_id").isNull())
    columns = [F.when(~F.col("anonymised"), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in records.columns]
    path = fresh_path(spark, "party_anonymised")
    marked.withColumn("anonymised", inactive).select(*columns, "anonymised").write.parquet(path)
    stored = spark.read.parquet(path)
    log.info("anonymise_inactive_parties: %d ids anonymised", stored.filter("anonymised").select("id").distinct().count())
    return stored
