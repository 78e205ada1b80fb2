"""Segmented (hot-key safe) series operators equal plain windows and brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import windows as W


def _series(spark, seed=7, n=400):
    """Made-up rows: key 1 holds most rows (a hot key), NULL values sprinkled in."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 9)
        val = None if rnd.random() < 0.15 else Decimal(rnd.randint(-500, 500)) / 10
        cur = None if rnd.random() < 0.3 else rnd.choice(["USD", " usd", "EUR"])
        rows.append((i, key, rnd.randint(0, 50), val, cur))
    return spark.createDataFrame(rows, "id long, k long, t long, v decimal(18,2), c string")


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_running_sum_segmented_equals_plain(spark, seed):
    df = _series(spark, seed)
    seg = F.floor(F.col("t") / 7)
    a = W.running_sum(df, ["k"], ["t", "id"], "v", "s", segment=seg)
    b = W.running_sum(df, ["k"], ["t", "id"], "v", "s")
    assert _sorted(a, ["id", "s"]) == _sorted(b, ["id", "s"])


def test_fill_groups_and_forward_fill_segmented(spark):
    df = _series(spark, 3)
    seg = F.floor(F.col("t") / 5)
    a = W.fill_groups(df, ["k"], ["t", "id"], "c", "n", "v2", segment=seg)
    b = W.fill_groups(df, ["k"], ["t", "id"], "c", "n", "v2")
    assert _sorted(a, ["id", "n", "v2"]) == _sorted(b, ["id", "n", "v2"])
    f = W.forward_fill(df, ["k"], ["t", "id"], "c", "filled", segment=seg)
    assert _sorted(f, ["id", "filled"]) == _sorted(b, ["id", "v2"])


def test_fill_of_rows_without_key_or_value(spark):
    # segments of ten: a value reaches later segments of its key, and rows without a key only their own segment
    rows = [(1, 1, 5, "USD"), (2, 1, 6, None), (3, 1, 25, None), (4, 1, 26, ""), (5, 1, 31, None), (6, 2, 7, None), (7, 2, 18, None),
            (8, None, 3, "EUR"), (9, None, 4, None), (10, None, 15, None), (11, 1, None, None), (12, 3, None, "GBP"), (13, 3, 2, None)]
    df = spark.createDataFrame(rows, "id long, k long, t long, c string")
    seg = F.floor(F.col("t") / 10)
    filled = {1: "USD", 2: "USD", 3: "USD", 4: "", 5: "", 6: None, 7: None, 8: "EUR", 9: "EUR", 10: None, 11: None, 12: "GBP", 13: "GBP"}
    assert dict(W.forward_fill(df, ["k"], ["t", "id"], "c", "f", segment=seg).select("id", "f").collect()) == filled
    runs = W.fill_groups(df, ["k"], ["t", "id"], "c", "n", "f", segment=seg).select("id", "n", "f").collect()
    assert {r["id"]: r["f"] for r in runs} == filled
    assert {r["id"]: r["n"] for r in runs} == {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 0, 7: 0, 8: 1, 9: 1, 10: 0, 11: 0, 12: 1, 13: 1}
    assert W.forward_fill(df.filter("id > 99"), ["k"], ["t", "id"], "c", "f", segment=seg).count() == 0


def test_neighbours_segmented(spark):
    df = _series(spark, 4)
    seg = F.floor(F.col("t") / 3)
    a = W.with_neighbours(df, ["k"], ["t", "id"], "v", "p", "q", segment=seg)
    b = W.with_neighbours(df, ["k"], ["t", "id"], "v", "p", "q")
    assert _sorted(a, ["id", "p", "q"]) == _sorted(b, ["id", "p", "q"])


def _kadane(values):
    best, cur = None, None
    for v in values:
        cur = v if cur is None or cur < 0 else cur + v
        best = cur if best is None or cur > best else best
    return best


@pytest.mark.parametrize("seed", [5, 6])
def test_best_run_matches_kadane(spark, seed):
    df = _series(spark, seed)
    out = dict(W.best_run(df, ["k"], ["t", "id"], "v", "b", segment=F.floor(F.col("t") / 4)).collect())
    rows = sorted((r.k, r.t, r.id, r.v) for r in df.collect() if r.v is not None)
    expect = {}
    for k in {r[0] for r in rows}:
        expect[k] = _kadane([r[3] for r in rows if r[0] == k])
    assert out == expect


def test_max_gain_matches_brute_force(spark):
    df = _series(spark, 8)
    out = dict(W.max_gain(df, ["k"], ["t", "id"], "v", "g", segment=F.floor(F.col("t") / 6)).collect())
    rows = sorted((r.k, r.t, r.id, r.v) for r in df.collect() if r.v is not None)
    for k in {r[0] for r in rows}:
        vals = [r[3] for r in rows if r[0] == k]
        gains = [vals[j] - vals[i] for j in range(len(vals)) for i in range(j)]
        assert out[k] == max([Decimal(0), *gains])


def test_ranks_match_one_window_per_key(spark):
    df = _series(spark, 9)
    a = W.ranks_by_value_desc(df, ["k"], "v", "id", row_no="r", rank="rk", dense="d")
    b = W.with_ranks(df, ["k"], [F.col("v").desc_nulls_last()], [F.col("id").asc()], "r", "rk", "d")
    assert _sorted(a, ["id", "r", "rk", "d"]) == _sorted(b, ["id", "r", "rk", "d"])


def test_ranks_of_one_large_key_with_a_frequent_value(spark):
    # one key has most rows, most of them at one price or without any; some rows have no key
    df = spark.range(20_000).select("id", F.when(F.col("id") % 50 != 0, 1).when(F.col("id") % 100 != 0, F.col("id") % 7).alias("k"),
                                    F.when(F.col("id") % 10 < 6, 5).when(F.col("id") % 10 < 8, F.col("id") % 90).alias("v"))
    ranked = W.ranks_by_value_desc(df, ["k"], "v", "id")
    expected = W.with_ranks(df, ["k"], [F.col("v").desc_nulls_last()], [F.col("id").asc()])
    assert _sorted(ranked, ranked.columns) == _sorted(expected, ranked.columns)


def test_peaks_leaders_and_swap(spark):
    days = spark.createDataFrame([(1, 1, 5), (1, 2, 7), (1, 3, 3), (1, 4, 9), (2, 1, 4)], "k int, d int, v int")
    assert sorted((r.k, r.d) for r in W.local_peaks(days, ["k"], ["d"], "v").collect()) == [(1, 2), (1, 4), (2, 1)]
    assert sorted((r.k, r.d) for r in W.series_leaders(days, ["k"], ["d"], "v").collect()) == [(1, 4), (2, 1)]
    lines = spark.createDataFrame([("f", 1, "a"), ("f", 2, "b"), ("f", 3, "c")], "f string, n int, s string")
    got = sorted((r.n, r.out) for r in W.swap_adjacent(lines, ["f"], "n", "s", "out").collect())
    assert got == [(1, "b"), (2, "a"), (3, "c")]
