"""End-to-end flows: bronze to gold for card transactions, and layer reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.changes import dedupe_latest
from lakeshore.operators.projections import drop_incomplete
from lakeshore.operators.quality import reconcile
from lakeshore.plans.common import current_versions, party, txn_month, txns
from lakeshore.session import fresh_path
from lakeshore.sources.external import read_jdbc, write_jdbc
from lakeshore.sources.files import read_csv

log = logging.getLogger(__name__)


def reconcile_txn_layers(spark: SparkSession, root: str) -> DataFrame:
    """Per day: bronze rows and distinct ids against silver rows and exact amounts."""
    bronze = txns(spark, root).select("txn_id", "eff_dt", "ingested_at", "amount")
    silver = current_versions(bronze)
    return reconcile(bronze, silver, ["eff_dt"], "txn_id", "amount")


def medallion_card_gold(spark: SparkSession, root: str) -> DataFrame:
    """Bronze as received, deduplicated silver, quarantined rows without amount, and monthly gold per product.

    * bronze: the landed feed stored unchanged;
    * silver: the latest version of each transaction with an amount; versions
      without an amount go to quarantine (both written in one partitioned pass,
      ``layers/layer=silver`` and ``layers/layer=quarantine``);
    * gold: per month and product of the account's latest party record,
      transaction count, distinct accounts and exact total;
    * reconciliation: distinct bronze ids must equal silver plus quarantined
      rows; the counts are stored beside the layers and a mismatch fails the job.
    """
    base = fresh_path(spark, "card_medallion")
    txns(spark, root).write.parquet(f"{base}/bronze")
    bronze = spark.read.parquet(f"{base}/bronze")
    # one pass writes both layers: silver rows and quarantined versions without an amount
    layer = F.when(F.col("amount").isNull(), F.lit("quarantine")).otherwise(F.lit("silver"))
    current_versions(bronze).withColumn("layer", layer).write.partitionBy("layer").parquet(f"{base}/layers")
    layers = spark.read.parquet(f"{base}/layers")
    silver = layers.filter(F.col("layer") == "silver").drop("layer")
    quarantined = layers.filter(F.col("layer") == "quarantine").drop("layer")
    latest = dedupe_latest(party(spark, root).filter("id is not null"), ["id"], [F.col("updated_at").desc()], fail_on_conflict=True)
    parties = latest.select(F.col("id").alias("account_id"), "product_id")
    # one row per account and month joins, however many transactions an account has
    monthly = silver.groupBy("account_id", txn_month().alias("txn_month")).agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    gold = monthly.join(parties, "account_id", "left").groupBy("txn_month", "product_id").agg(
        F.sum("n").alias("txn_count"), F.count("account_id").alias("accounts"), F.sum("total").cast("decimal(28,2)").alias("total_amount"))
    gold.write.parquet(f"{base}/gold")
    counts = (bronze.agg(F.count_distinct("txn_id")).first()[0], silver.count(), quarantined.count())
    check = spark.createDataFrame([(*counts, counts[0] == counts[1] + counts[2])],
                                  "bronze_ids bigint, silver_rows bigint, quarantined_rows bigint, match boolean")
    check.write.parquet(f"{base}/reconciliation")
    row = spark.read.parquet(f"{base}/reconciliation").first()
    log.info("medallion_card_gold reconciliation: %s", row.asDict())
    if not row["match"]:
        raise RuntimeError(f"bronze and silver do not reconcile: {row.asDict()}")
    return spark.read.parquet(f"{base}/gold")


def jdbc_to_parquet(spark: SparkSession, url: str, query: str, column: str, lo: int, hi: int, n: int,
                    dst: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Extract a subquery (for example one month by a date range) into Parquet files.

    The database runs ``query``; the read is split into ``n`` ranges of
    ``column`` between ``lo`` and ``hi``, which only divide the work.  The
    destination is overwritten; returns it read back.
    """
    read_jdbc(spark, url, query, column, lo, hi, n, properties).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def csv_to_jdbc(spark: SparkSession, src: str, url: str, table: str, staging: str | None = None,
                batchsize: int = 1000, properties: dict[str, str] | None = None) -> DataFrame:
    """Clean a CSV folder (drop rows with any NULL) and load it into a database table in batches.

    For an all-or-nothing load pass ``staging``: rows go to that table first
    and the caller swaps it in with the database's own rename once the write
    succeeded, so a failed load leaves the target unchanged.
    """
    clean = drop_incomplete(read_csv(spark, src))
    write_jdbc(clean, url, staging or table, batchsize, mode="overwrite" if staging else "append",
               properties=properties)
    return clean
