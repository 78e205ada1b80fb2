"""Change processing laws: idempotent merges, one current SCD 2 row, feed round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import changes as CH


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def target(spark):
    return spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, None, 30)], "id int, name string, v int")


@pytest.fixture
def source(spark):
    return spark.createDataFrame([(2, "B", 21), (4, "d", 40), (None, "n", 0)], "id int, name string, v int")


def test_upsert_is_idempotent(target, source):
    keyed = source.filter(F.col("id").isNotNull())
    once = CH.upsert(target, keyed, ["id"])
    assert rows(once) == rows(CH.upsert(once, keyed, ["id"]))
    assert (2, "B", 21) in rows(once) and (1, "a", 10) in rows(once) and (4, "d", 40) in rows(once)


def test_upsert_null_key_never_matches(target, source):
    once = CH.upsert(target, source, ["id"])
    twice = CH.upsert(once, source, ["id"])
    assert rows(once).count((None, "n", 0)) == 1 and rows(twice).count((None, "n", 0)) == 2


def test_dedupe_conflict_fails(spark):
    ts = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, ts, "x"), (1, ts, "y")], "id int, ts timestamp_ntz, v string")
    with pytest.raises(Exception, match="differ"):
        CH.dedupe_latest(df, ["id"], [F.col("ts").desc()], fail_on_conflict=True).collect()
    copies = spark.createDataFrame([(1, ts, "x"), (1, ts, "x")], "id int, ts timestamp_ntz, v string")
    assert CH.dedupe_latest(copies, ["id"], [F.col("ts").desc()], fail_on_conflict=True).count() == 1


def test_scd2_one_current_row_per_key(spark):
    dim = spark.createDataFrame(
        [("1", "23", 1, "Y", dt.date(2024, 1, 1), dt.date(9999, 12, 31)),
         ("12", "3", 2, "Y", dt.date(2024, 1, 1), dt.date(9999, 12, 31)),
         ("1", "23", 0, "N", dt.date(2023, 1, 1), dt.date(2024, 1, 1))],
        "pk1 string, pk2 string, d int, active_status string, start_date date, end_date date")
    # keys that concatenate alike, a value moving to NULL, and a new key with NULL parts
    src = spark.createDataFrame([("1", "23", None), ("12", "3", 2), (None, "9", 5)], "pk1 string, pk2 string, d int")
    out = CH.scd2(dim, src, ["pk1", "pk2"], ["d"], "2024-09-01")
    cur = [r for r in out.collect() if r.active_status == "Y"]
    keys = [(r.pk1, r.pk2) for r in cur if r.pk1 is not None]
    assert len(keys) == len(set(keys))
    assert ("1", "23", None) in [(r.pk1, r.pk2, r.d) for r in cur]
    assert ("12", "3", 2) in [(r.pk1, r.pk2, r.d) for r in cur]
    assert out.count() == 5


def _feed(spark):
    ts = dt.datetime(2024, 1, 1)
    data = [("a", "x", 1, 10, "insert", 1), ("b", "x", 2, 0, None, 1),
            ("a", "x", 1, 10, "update_preimage", 2), ("a", "x", 5, 10, "update_postimage", 2),
            ("b", "x", 2, 0, "delete", 3), ("c", "x", 7, 7, "insert", 3), ("c", "x", 7, 7, "insert", 3)]
    return spark.createDataFrame([(*d, ts + dt.timedelta(days=d[5])) for d in data],
                                 "country string, product string, sales long, stock long, _change_type string, "
                                 "_commit_version long, _commit_timestamp timestamp_ntz")


def test_change_feed_round_trip(spark):
    h = _feed(spark)
    keys, vals = ["country", "product"], ["sales", "stock"]
    for v_old, v_new in [(1, 3), (3, 1), (2, 3)]:
        old = CH.snapshot_as_of(h, keys, vals, version=v_old)
        new = CH.snapshot_as_of(h, keys, vals, version=v_new)
        feed = CH.change_feed(old, new, keys, vals, 9).withColumn(CH.COMMIT_TS, F.lit(None).cast("timestamp_ntz"))
        applied = CH.apply_changes(old, feed.filter(F.col(CH.CHANGE_TYPE) != "update_preimage"), keys)
        assert rows(applied) == rows(new)


def test_prune_keeps_later_snapshots(spark):
    h = _feed(spark)
    keys, vals = ["country", "product"], ["sales", "stock"]
    pruned = CH.prune_history(h, keys, dt.datetime(2024, 1, 3))
    for v in (2, 3):
        assert rows(CH.snapshot_as_of(h, keys, vals, version=v)) == rows(CH.snapshot_as_of(pruned, keys, vals, version=v))


def test_delete_and_update_keep_unknown(spark):
    df = spark.createDataFrame([(1, 70), (2, None), (3, 20)], "id int, age int")
    assert sorted(r.id for r in CH.delete_where(df, F.col("age") > 60).collect()) == [2, 3]
    upd = CH.update_where(df, F.col("age") < 30, {"age": F.lit(0)})
    assert sorted(map(tuple, upd.collect()), key=repr) == sorted([(1, 70), (2, None), (3, 0)], key=repr)


def test_incremental_load_rerun_changes_nothing(spark):
    t0 = dt.datetime(2024, 1, 1)
    src = spark.createDataFrame([(1, t0, "a"), (1, t0 + dt.timedelta(days=2), "b"), (2, t0 + dt.timedelta(days=3), "c")],
                                "id int, ts timestamp_ntz, v string")
    target = src.filter(F.col("ts") <= t0)
    merged, mark = CH.incremental_load(target, src, ["id"], "ts", t0)
    assert mark == t0 + dt.timedelta(days=3)
    again, mark2 = CH.incremental_load(merged, src, ["id"], "ts", mark)
    assert mark2 == mark and rows(again) == rows(merged)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scd2_jobs_keep_a_consistent_history(spark, request, folder):
    from lakeshore.plans import dimensions

    root = request.getfixturevalue(folder)
    keyed = F.col("pk1").isNotNull() & F.col("pk2").isNotNull()
    bad = CH.history_violations(dimensions.scd2_units(spark, root), ["pk1", "pk2"]).filter(keyed)
    assert bad.count() == 0, bad.limit(5).collect()
    # timestamp-driven history: one current row per key, and every version this
    # run closed ends the day before the version it opened (inclusive intervals)
    out = dimensions.scd2_units_by_timestamp(spark, root, as_of="2024-09-01").filter(keyed)
    current = out.filter("active_status = 'Y'").groupBy("pk1", "pk2").count()
    assert current.filter("count != 1").count() == 0
    closed_now = out.filter(F.col("end_date") == F.lit("2024-08-31").cast("date")).select("pk1", "pk2")
    opened_now = out.filter(F.col("start_date") == F.lit("2024-09-01").cast("date")).select("pk1", "pk2")
    assert closed_now.subtract(opened_now).count() == 0
