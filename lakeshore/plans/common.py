"""Shared inputs of the banking-lakehouse jobs.

Every job takes the Spark session and the folder holding the landed tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Jobs that must store a
table write it to a fresh location under the session's shared work folder and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.changes import dedupe_latest
from lakeshore.session import read_named

TXNS = "card_txns"
PARTY = "party_records"


def txns(spark: SparkSession, root: str) -> DataFrame:
    """The transaction feed as landed: every delivered version, repeats included."""
    return read_named(spark, root, TXNS)


def current_versions(feed: DataFrame) -> DataFrame:
    """The current version of each transaction: the row with the latest ``ingested_at``.

    Rows equal in ``txn_id`` and ``ingested_at`` are copies, so any one of them
    may stand for the group.
    """
    return dedupe_latest(feed, ["txn_id"], [F.col("ingested_at").desc()])


def current_txns(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Current transactions, reading only ``cols`` (plus the dedupe keys) from the scan."""
    feed = txns(spark, root)
    if cols:
        needed = list(dict.fromkeys([*cols, "txn_id", "ingested_at"]))
        feed = feed.select(*needed)
    cur = current_versions(feed)
    return cur.select(*cols) if cols else cur


def txn_month(ts: str = "txn_ts") -> Column:
    return F.date_format(F.col(ts), "yyyy-MM")


def series_segment() -> Column:
    """Segment of an account's time-ordered series: hours since 1970 of the event's wall-clock time.

    It never decreases along ``(txn_ts, txn_id)``, so windows over a hot
    account run as many hour-sized tasks instead of one.  It is built from the
    date and hour fields of the timestamp, so it does not depend on the session
    time zone, and it is an integer, which is cheap to hash and sort.
    """
    ts = F.col("txn_ts")
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def party(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, PARTY)


def ts_ntz(text: str) -> Column:
    """A timestamp-without-time-zone literal."""
    return F.lit(text).cast("timestamp_ntz")
