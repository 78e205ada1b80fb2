"""Histories, balances and refreshes on small rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from lakeshore.operators.changes import unsound_histories, version_history
from lakeshore.plans.storage import daily_gold_refresh
from lakeshore.plans.transactions import account_daily_balance


def test_history_opens_a_row_per_change_only(spark):
    rows = [(1, 1, "a", None), (1, 2, "a", None), (1, 2, "a", None), (1, 3, None, None), (1, 4, "a", None), (2, 1, None, None), (None, 1, "a", None)]
    versions = spark.createDataFrame([(k, datetime(2024, 1, d), v, f) for k, d, v, f in rows], "k int, ts timestamp_ntz, v string, file string")
    got = {(r.k, r.v, r.valid_from.day, r.valid_to.year, r.active_status) for r in version_history(versions, ["k"], "ts", ["v"], ["file", "v"]).collect()}
    assert got == {(1, "a", 1, 2024, "N"), (1, None, 3, 2024, "N"), (1, "a", 4, 9999, "Y"), (2, None, 1, 9999, "Y")}


def test_overlap_with_an_earlier_long_row_is_found(spark):
    rows = [("long", 1, 20, "N"), ("long", 2, 3, "N"), ("long", 5, 30, "Y"), ("empty", 4, 4, "N"), ("empty", 1, 9, "Y"), ("closed", 1, 2, "N"), (None, 1, 2, "N")]
    dim = spark.createDataFrame([(k, date(2024, 1, a), date(2024, 1, b), s) for k, a, b, s in rows],
                                "k string, start_date date, end_date date, active_status string")
    assert {tuple(r) for r in unsound_histories(dim, ["k"]).collect()} == {("long", 1, True), ("closed", 0, False)}


FEED = "txn_id long, account_id long, eff_dt date, amount decimal(18,2), status string, reversal_of long, ingested_at timestamp_ntz"


def land(spark, scratch, rows):
    data = [(t, a, date(2024, 9, d), m, s, r, at) for t, a, d, m, s, r, at in rows]
    spark.createDataFrame(data, FEED).write.parquet(f"{scratch}/card_txns.parquet")
    return scratch


def test_reversals_count_on_the_day_they_undo(spark, scratch):
    from decimal import Decimal as D

    at = datetime(2024, 9, 30)
    root = land(spark, scratch, [
        (1, 7, 1, D(10), "posted", None, at), (2, 7, 2, D(5), "posted", None, at), (3, 8, 3, D(-10), "reversed", 1, at),
        (4, 7, 3, D(99), "pending", None, at), (5, 7, 4, D(-99), "posted", 4, at), (6, 7, 5, None, "posted", None, at), (7, 7, 5, D(10), "posted", 3, at)])
    got = [(r.account_id, r.eff_dt.day, r.net_amount, r.balance) for r in account_daily_balance(spark, root).orderBy("eff_dt").collect()]
    assert got == [(7, 1, 0, 0), (7, 2, 5, 5), (7, 5, 0, 5)]


def test_refresh_rewrites_the_days_a_moved_transaction_touches(spark, scratch):
    before, after = datetime(2024, 9, 30), datetime(2024, 10, 2)
    root = land(spark, scratch, [
        (1, 7, 1, None, "posted", None, before), (1, 7, 2, None, "posted", None, after), (2, 7, 3, None, "posted", None, before),
        (3, 7, 4, None, "posted", None, after)])
    got = {(r.eff_dt.day, r.n_txns, r.refreshed) for r in daily_gold_refresh(spark, root).collect()}
    assert got == {(2, 1, True), (3, 1, False), (4, 1, True)}
