"""Quality gate laws, global positions and pair searches against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from lakeshore.operators import joins as J
from lakeshore.operators import quality as Q
from lakeshore.operators import sorting as O


def test_quarantine_partitions_input(spark):
    df = spark.createDataFrame([(1, 20), (1, 70), (None, 30), (2, None), (3, -1)], "id int, age int")
    flagged = Q.with_unique_flag(df, ["id"])
    rules = [Q.check_complete("id"), Q.check_unique(["id"]), Q.check_range("age", 18, 60)]
    good, bad = Q.quarantine(flagged, rules)
    assert good.count() + bad.count() == df.count()
    got = {(r.id, r.age): r.failed_rules for r in bad.collect()}
    assert got[(1, 20)] == ["id_unique"] and got[(1, 70)] == ["age_range", "id_unique"]
    assert got[(None, 30)] == ["id_complete"] and (2, None) in [(r.id, r.age) for r in good.collect()]


def test_rule_report_on_empty_input(spark):
    df = spark.createDataFrame([], "id int")
    rep = Q.rule_report(df, [Q.check_complete("id")], [("ratio", F.count("id"), 0.9)]).collect()
    assert all(r.metric is None and r.passed for r in rep)


def test_null_profile(spark):
    df = spark.createDataFrame([(1, None, ""), (2, None, None)], "a int, b string, c string")
    got = {r.column_name: (r.null_count, r.status) for r in Q.null_profile(df).collect()}
    assert got == {"a": (0, "none"), "b": (2, "all"), "c": (1, "some")}


def test_positions_are_dense_and_ordered(spark):
    rnd = random.Random(3)
    data = [(i, None if rnd.random() < 0.1 else rnd.randint(0, 20)) for i in range(300)]
    df = spark.createDataFrame(data, "id int, v int").repartition(7)
    out = O.with_position(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], partitions=5)
    got = sorted((r.position, r.id) for r in out.collect())
    expect = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(expect)]


def test_complement_pairs_brute_force(spark):
    rnd = random.Random(11)
    data = [(rnd.randint(1, 4), i, Decimal(rnd.choice([10, 20, 50, 80, 90, -10, 110])), i) for i in range(120)]
    df = spark.createDataFrame(data, "k int, t int, v decimal(18,2), id int")
    got = {r.k: (r.first_id, r.second_id) for r in J.complement_pairs(df, ["k"], ["t"], "v", Decimal(100), "id").collect()}
    expect = {}
    for k in {d[0] for d in data}:
        s = sorted([d for d in data if d[0] == k], key=lambda d: d[1])
        for j, b in enumerate(s):
            partners = [a for a in s[:j] if a[2] + b[2] == 100]
            if partners:
                expect[k] = (partners[-1][3], b[3])
                break
    assert got == expect


def test_missing_ids_and_pairs(spark):
    lines = spark.createDataFrame([("f", 2), ("f", 5), ("g", 1), ("g", 2)], "f string, n int")
    assert sorted(map(tuple, J.missing_ids(lines, ["f"], "n", 1).collect())) == [("f", 1), ("f", 3), ("f", 4)]
    baskets = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (3, None)],
                                    "k int, m string")
    got = sorted(map(tuple, J.item_pairs(baskets, ["k"], "m").collect()))
    assert got == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_pairs_leave_out_baskets_without_a_full_key(spark):
    rows = [(1, "x", "b"), (1, "x", "a"), (1, "x", ""), (None, "x", "a"), (None, "x", "b"), (2, None, "a"), (2, None, "b"), (3, "x", "a"), (3, "x", "a")]
    baskets = spark.createDataFrame(rows, "k int, d string, m string")
    assert sorted(map(tuple, J.item_pairs(baskets, ["k", "d"], "m").collect())) == [("", "a", 1), ("", "b", 1), ("a", "b", 1)]
    assert J.item_pairs(baskets.filter("k > 3"), ["k", "d"], "m").count() == 0


def test_encryption_round_trip(spark):
    df = spark.createDataFrame([(1, "a@b.io"), (2, None)], "id int, email string")
    key = "0123456789abcdef"
    enc = Q.encrypt_columns(df, ["email"], key)
    assert "a@b.io" not in [r.email for r in enc.collect()]
    back = Q.decrypt_columns(enc, ["email"], key)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([(1, "a@b.io"), (2, None)], key=repr)


def test_protect_columns_is_deterministic(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,)], "email string")
    out = [r.email for r in Q.protect_columns(df, ["email"], "salt").collect()]
    assert out[0] == out[1] and out[2] is None and "x" not in out
