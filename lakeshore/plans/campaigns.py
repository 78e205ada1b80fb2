"""Campaign revenue from a star schema: order lines by month, customers with their region, and a campaign calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import fresh_path, read_named

#: Name, first day and last day of each campaign.
CAMPAIGNS = (("spring", "1996-03-01", "1996-03-31"), ("autumn", "1998-09-01", "1998-10-31"), ("new_year", "1999-12-15", "2000-01-14"))


def store_order_lines(spark: SparkSession, root: str) -> str:
    """Write the fact table, one row per order line with its order's day and customer, partitioned by order month; returns its path."""
    orders = read_named(spark, root, "orders").select("o_orderkey", "o_custkey", F.to_date("o_orderdate").alias("order_day")).filter("order_day is not null")
    lines = read_named(spark, root, "lineitem").select("l_orderkey", "l_extendedprice", "l_discount")
    facts = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).withColumn("order_month", F.date_format("order_day", "yyyy-MM"))
    path = fresh_path(spark, "order_lines")
    facts.drop("l_orderkey").hint("rebalance", "order_month").write.partitionBy("order_month").parquet(path)
    return path


def campaign_calendar(spark: SparkSession, campaigns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(campaign, order_day, order_month): one row per campaign and day, stored so that scans can be pruned by it."""
    spans = spark.createDataFrame(list(campaigns), "campaign string, first_day string, last_day string")
    days = spans.select("campaign", F.explode(F.sequence(F.to_date("first_day"), F.to_date("last_day"))).alias("order_day"))
    path = fresh_path(spark, "campaign_days")
    days.withColumn("order_month", F.date_format("order_day", "yyyy-MM")).write.parquet(path)
    return spark.read.parquet(path).filter(F.col("campaign").isin([c[0] for c in campaigns]))


def customer_regions(spark: SparkSession, root: str) -> DataFrame:
    """(o_custkey, region) of every customer; NULL where the nation or the region is unknown."""
    nation = read_named(spark, root, "nation").select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_regionkey").alias("r_regionkey"))
    region = read_named(spark, root, "region").select("r_regionkey", F.col("r_name").alias("region"))
    return read_named(spark, root, "customer").join(nation, "c_nationkey", "left").join(region, "r_regionkey", "left").select(
        F.col("c_custkey").alias("o_custkey"), "region")


def campaign_lines(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Order lines of each campaign's days; the calendar's months decide at run time which partitions are read."""
    return facts.join(calendar, ["order_month", "order_day"])


def campaign_revenue(spark: SparkSession, root: str, campaigns: Sequence[tuple[str, str, str]] = CAMPAIGNS) -> DataFrame:
    """Orders and discounted revenue of each campaign by customer region.

    Lines are first added up per order, so distinct orders are counted exactly
    and the join with customers moves one row per order.  Amounts are added to a
    millionth, so the sum doesn't depend on the order of lines.
    """
    lines = campaign_lines(spark.read.parquet(store_order_lines(spark, root)), campaign_calendar(spark, campaigns))
    amount = (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("decimal(28,6)")
    orders = lines.groupBy("campaign", "o_orderkey", "o_custkey").agg(F.sum(amount).alias("revenue"))
    placed = orders.join(customer_regions(spark, root), "o_custkey", "left")
    return placed.groupBy("campaign", "region").agg(F.count_distinct("o_orderkey").alias("n_orders"), F.sum("revenue").cast("double").alias("revenue"))
