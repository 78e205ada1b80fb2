"""Jobs over the shared order tables (customer, orders, nation, region)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import quality as Q
from lakeshore.session import read_named


def segment_revenue_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The market segment with the highest order revenue per region and year, ties kept.

    Only customers that pass the quality gate (non-negative account balance;
    an unknown balance passes) count.  Orders are summed exactly as
    ``decimal(18,2)`` per (region, year, segment) before ranking, so the
    ranking window sees one row per segment.  Whether nation and region are
    broadcast follows from their measured sizes.
    """
    customers = read_named(spark, root, "customer").select("c_custkey", "c_nationkey", "c_acctbal", "c_mktsegment")
    passed, _ = Q.quarantine(customers, [Q.check_non_negative("c_acctbal", "acctbal_non_negative")])
    orders = read_named(spark, root, "orders").select("o_custkey", "o_totalprice", "o_orderdate")
    nation = read_named(spark, root, "nation").select(F.col("n_nationkey").alias("c_nationkey"), "n_regionkey")
    region = read_named(spark, root, "region").select(F.col("r_regionkey").alias("n_regionkey"),
                                                      F.col("r_name").alias("region"))
    j = orders.join(passed.select("c_custkey", "c_nationkey", "c_mktsegment"),
                    orders["o_custkey"] == passed["c_custkey"], "inner")
    j = j.join(nation, "c_nationkey")
    j = j.join(region, "n_regionkey")
    totals = j.groupBy("region", F.year("o_orderdate").alias("order_year"), F.col("c_mktsegment").alias("segment")).agg(
        F.count("*").alias("n_orders"), F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("__rev"))
    w = Window.partitionBy("region", "order_year").orderBy(F.col("__rev").desc())
    top = totals.withColumn("__rk", F.rank().over(w)).filter("__rk = 1")
    return top.select("region", F.col("order_year").cast("int"), "segment", "n_orders",
                      F.col("__rev").cast("double").alias("revenue"))
