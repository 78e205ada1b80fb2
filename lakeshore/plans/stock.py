"""Jobs over the change feed of the silver stock table keyed by (country, product)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import numeric_measures
from lakeshore.operators import changes as CH
from lakeshore.operators.sorting import sort_pinned
from lakeshore.operators.windows import max_gain
from lakeshore.plans.common import ts_ntz
from lakeshore.session import fresh_path, read_named

KEYS = ["country", "product"]
VALUES = ["sales", "stock"]


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "stock_feed")


def sales_rate() -> F.Column:
    """Sales over stock as double; NULL when stock is 0 or NULL."""
    return F.when(F.col("stock") != 0, F.col("sales").cast("double") / F.col("stock").cast("double"))


def stock_latest_changes(spark: SparkSession, root: str, start: int = 20) -> DataFrame:
    """Each key's latest change from version ``start`` on, before-images dropped."""
    out = CH.latest_changes(feed(spark, root), KEYS, from_version=start)
    return out.select(*KEYS, *VALUES, CH.CHANGE_TYPE, CH.VERSION, CH.COMMIT_TS)


def stock_snapshot_as_of(spark: SparkSession, root: str, version: int | None = 25, ts: str | None = None) -> DataFrame:
    """The stock table at a version (or at the last version committed by ``ts``)."""
    return CH.snapshot_as_of(feed(spark, root), KEYS, VALUES, version=version,
                             ts=ts_ntz(ts) if ts is not None else None)


def stock_change_feed_diff(spark: SparkSession, root: str, old: int = 20, new: int = 30) -> DataFrame:
    """The change rows between the snapshots at versions ``old`` and ``new``."""
    h = feed(spark, root)
    return CH.change_feed(CH.snapshot_as_of(h, KEYS, VALUES, version=old),
                          CH.snapshot_as_of(h, KEYS, VALUES, version=new), KEYS, VALUES, new)


def stock_restore_to_version(spark: SparkSession, root: str, version: int = 25,
                             now: str = "2025-01-01 00:00:00") -> DataFrame:
    """Compensating changes back to ``version``, appended to a copy of the history.

    Returns the compensating rows; restoring again from the appended history
    produces none.
    """
    history_path = fresh_path(spark, "stock_history")
    feed(spark, root).write.parquet(history_path)
    history = spark.read.parquet(history_path)
    rows = CH.restore_to(history, KEYS, VALUES, version=version).checkpoint()
    rows.withColumn(CH.COMMIT_TS, ts_ntz(now)).select(*history.columns).write.mode("append").parquet(history_path)
    return rows


def stock_prune_history(spark: SparkSession, root: str, now: str = "2024-01-12 00:00:00", hours: int = 168) -> DataFrame:
    """Rewrite the history without versions superseded before ``now - hours``."""
    cutoff = F.lit(now).cast("timestamp_ntz") - F.expr(f"INTERVAL {hours} HOURS")
    out = CH.prune_history(feed(spark, root), KEYS, cutoff)
    path = fresh_path(spark, "stock_history")
    out.write.parquet(path)
    return spark.read.parquet(path)


def cdc_stock_to_gold(spark: SparkSession, root: str, start: int = 20) -> DataFrame:
    """Apply the feed from version ``start`` to the gold sales-rate table and write the result.

    Gold before the run is derived from the snapshot just before ``start``;
    each key's latest change since then deletes or upserts its gold row.
    """
    h = feed(spark, root)
    derive = {"sales_rate": sales_rate()}
    before = CH.snapshot_as_of(h, KEYS, VALUES, version=start - 1).select(*KEYS, sales_rate().alias("sales_rate"))
    changes = CH.latest_changes(h, KEYS, from_version=start)
    gold = CH.apply_changes(before, changes, KEYS, derive)
    path = fresh_path(spark, "stock_gold")
    gold.write.parquet(path)
    return spark.read.parquet(path)


def stock_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Ratio, remainder and floor quotient of sales over stock for every feed row; NULL on zero stock."""
    m = numeric_measures(F.col("sales"), F.col("stock"))
    return feed(spark, root).select(*KEYS, CH.VERSION, CH.CHANGE_TYPE, m["ratio"].alias("ratio"),
                                    m["remainder"].alias("remainder"), m["quotient"].alias("quotient"))


def stock_max_gain(spark: SparkSession, root: str) -> DataFrame:
    """Largest rise of each key's stock level over an earlier low, never below 0.

    Within a version an insert comes before an after-image, and of equal types
    the larger stock, so the order of a version's rows never counts as a rise.
    """
    rows = feed(spark, root)
    rows = rows.filter(F.coalesce(F.col(CH.CHANGE_TYPE), F.lit("insert")).isin("insert", "update_postimage"))
    segment = F.floor(F.col(CH.VERSION) / 1024)
    rows = rows.withColumn("updated", F.coalesce(F.col(CH.CHANGE_TYPE) == "update_postimage", F.lit(False))).withColumn("below", -F.col("stock"))
    return max_gain(rows, KEYS, [CH.VERSION, "updated", "below"], "stock", "max_gain", segment=segment)


def pinned_country_order(spark: SparkSession, root: str, pinned: str = "Estova") -> DataFrame:
    """Distinct countries with ``pinned`` first and the rest by code point, numbered from 1."""
    countries = feed(spark, root).select("country").distinct()
    out = sort_pinned(countries, F.col("country") == pinned, [F.col("country").asc()])
    return out.select("country", F.col("position").cast("int").alias("position"))
