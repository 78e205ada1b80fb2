"""Approximate figures for any range of days, from small summaries stored once per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.common import current_txns
from lakeshore.session import fresh_path

#: Sizes of the summaries: distinct counts err by about 0.8 % (one standard deviation), quantiles by under 1 % in rank.
LOG_REGISTERS, QUANTILE_ITEMS = 14, 800


def daily_summaries(rows: DataFrame, group: str, day: str, account: str, amount: str) -> DataFrame:
    """Per group and day: number of amounts, a distinct-count sketch of the accounts and a quantile sketch of the amounts in cents.

    The sketches merge, so any set of days is answered without the rows
    behind them.  The quantile sketch is NULL on a day without amounts.
    """
    cents = (F.col(amount) * 100).cast("bigint")
    return rows.groupBy(group, day).agg(F.count(amount).alias("n_amounts"), F.hll_sketch_agg(account, F.lit(LOG_REGISTERS)).alias("accounts"),
                                        F.when(F.count(amount) > 0, F.kll_sketch_agg_bigint(cents, F.lit(QUANTILE_ITEMS))).alias("amounts"))


def trailing_reach(summaries: DataFrame, group: str, day: str, days: int) -> DataFrame:
    """For every stored day of a group, the merged figures of the ``days`` calendar days that end on it.

    Each summary is handed to the days whose period covers it; there are as many
    summaries as groups and days, however many rows they stand for.
    """
    ends = summaries.select(F.col(group), F.explode(F.sequence(F.col(day), F.date_add(F.col(day), days - 1))).alias("end"), "n_amounts", "accounts", "amounts")
    stored = summaries.select(group, F.col(day).alias("end"))
    merged = ends.join(stored, [group, "end"]).groupBy(group, "end").agg(
        F.sum("n_amounts").alias("n_amounts"), F.hll_union_agg("accounts").alias("accounts"), F.kll_merge_agg_bigint("amounts").alias("amounts"))
    median = F.when(F.col("n_amounts") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)))
    return merged.select(group, F.col("end").alias(day), "n_amounts", F.hll_sketch_estimate("accounts").alias("approx_accounts"),
                         (median.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("approx_median"))


def channel_reach_28_days(spark: SparkSession, root: str) -> DataFrame:
    """Approximate active accounts and median amount per channel over the 28 days up to each day."""
    path = fresh_path(spark, "channel_days")
    daily_summaries(current_txns(spark, root, "channel", "eff_dt", "account_id", "amount"), "channel", "eff_dt", "account_id", "amount").write.parquet(path)
    return trailing_reach(spark.read.parquet(path), "channel", "eff_dt", 28)
