"""CSV deliveries, table comparison, stored summaries, bucketed and pruned joins, and merging of small files, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.operators.changes import conflicting_keys, prune_history
from lakeshore.operators.comparison import differing_ranges, range_checksums, table_differences
from lakeshore.operators.layout import cluster_by, merge_small_files, read_merged
from lakeshore.operators.quality import RowRule
from lakeshore.plans import campaigns, customers, dimensions, reach
from lakeshore.plans.common import current_txns
from lakeshore.session import fresh_path
from lakeshore.sources.deliveries import read_deliveries, write_deliveries
from lakeshore.streaming import ingest
from lakeshore.streaming.ingest import gate_batch, merge_latest_batch


def test_csv_deliveries_return_every_value(spark, scratch):
    texts = ["", None, " ", "  padded\t", 'say "hi"', '"', '""', "a,b", "line\nbreak", "cr\r\nlf", "\r", "back\\slash", '\\"', "é€😀", "#x", "NULL", "null", "'", "\\", "a\\", ",", "\n"]
    rows = [(i, t, u, x, dt.datetime(2024, 1, 1, 2, 3, 4, i), f"d{i % 3}.csv") for i, (t, u, x) in enumerate(
        [(t, texts[-i], v) for i, t in enumerate(texts) for v in (0.1 + 0.2, None, -1e-300)])]
    df = spark.createDataFrame([*rows, rows[0], (None, None, None, None, None, "d9.csv")], "id bigint, a string, b string, x double, at timestamp_ntz, delivery string")
    write_deliveries(df, f"{scratch}/csv", "delivery")
    got, misfits = read_deliveries(spark, f"{scratch}/csv", df.schema, "delivery")
    assert got.schema == df.schema and misfits.count() == 0
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, df.collect()))


def test_csv_deliveries_keep_misfits_aside(spark, scratch):
    lines = ["id,a,delivery_no", "1,x,3", "two,y,4", "3,short", '5,"open\nquote",6', "7,too,many,fields"]
    spark.createDataFrame([("\n".join(lines), "broken.csv")], "value string, delivery string").coalesce(1).write.partitionBy("delivery").text(f"{scratch}/csv")
    schema = spark.createDataFrame([], "id int, a string, delivery_no int, delivery string").schema
    got, misfits = read_deliveries(spark, f"{scratch}/csv", schema, "delivery")
    assert {tuple(r) for r in got.collect()} == {(1, "x", 3, "broken.csv"), (5, "open\nquote", 6, "broken.csv")}
    assert {tuple(r) for r in misfits.collect()} == {("broken.csv", t) for t in ("two,y,4", "3,short", "7,too,many,fields")}


def test_each_difference_is_found_in_its_own_range(spark):
    rows = [(i, f"t{i}", None if i % 3 else "", [None, "a"] if i % 2 else []) for i in range(100_000)]
    schema = "id bigint, a string, b string, c array<string>"
    original = spark.createDataFrame(rows, schema)
    faulty = {7: [], 5_000: [rows[5_000]] * 2, 40_000: [(40_000, "t40000", "", [])], 70_001: [(70_001, "T", None, ["null", "a"])]}
    copy = spark.createDataFrame([x for r in rows for x in faulty.get(r[0], [r])] + [(-1, None, None, None)], schema).repartition(7)
    sums = [range_checksums(df, "id", df.columns) for df in (original, copy)]
    assert {r["range"] for r in differing_ranges(*sums).collect()} == {k // 64 for k in (-1, 7, 5_000, 40_000, 70_001)}
    assert {(r[0], r[1], tuple(r[2])) for r in table_differences(original, copy, "id").collect()} == {
        (-1, "extra", ()), (7, "lost", ()), (5_000, "doubled", ()), (40_000, "changed", ("b",)), (70_001, "changed", ("a", "c"))}
    assert table_differences(original, original.repartition(3), "id").count() == 0


def test_join_on_buckets_has_no_shuffle(spark):
    left = spark.range(500).select(F.col("id").alias("k"), (F.col("id") * 2).alias("a"))
    right = spark.range(250, 800).select(F.col("id").alias("k"), F.lit("x").alias("b"))
    joined = customers.join_on_buckets(spark, left, right, "k", 4)
    joined.count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].replace("BroadcastExchange", "Exchange")
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, left.join(right, "k", "full").collect()))


def test_campaigns_read_only_their_months(spark, sf001):
    facts = spark.read.parquet(campaigns.store_order_lines(spark, sf001))
    lines = campaigns.campaign_lines(facts, campaigns.campaign_calendar(spark, campaigns.CAMPAIGNS))
    assert "dynamicpruning" in lines._jdf.queryExecution().executedPlan().toString()
    months = {r[0] for r in lines.select("order_month").distinct().collect()}
    assert months <= {"1996-03", "1998-09", "1998-10", "1999-12", "2000-01"} and months


def test_summaries_answer_any_period_within_their_error(spark, sf001):
    rows = current_txns(spark, sf001, "channel", "eff_dt", "account_id", "amount").collect()
    by_day: dict[tuple, list] = {}
    for r in rows:
        by_day.setdefault((r["channel"], r["eff_dt"]), []).append(r)
    got = reach.channel_reach_28_days(spark, sf001).collect()
    assert {(r["channel"], r["eff_dt"]) for r in got} == set(by_day) and len(got) == len(by_day)
    for r in got:
        period = [x for k in range(28) for x in by_day.get((r["channel"], r["eff_dt"] - dt.timedelta(days=k)), [])]
        amounts, accounts = sorted(x["amount"] for x in period if x["amount"] is not None), len({x["account_id"] for x in period})
        assert r["n_amounts"] == len(amounts) and abs(r["approx_accounts"] - accounts) <= max(1, 0.05 * accounts)
        if amounts:
            at = [i for i, a in enumerate(amounts, 1) if a == r["approx_median"]]
            assert min(abs(i - len(amounts) / 2) for i in at) <= 0.02 * len(amounts) + 1
        else:
            assert r["approx_median"] is None


def test_only_small_files_are_merged(spark, scratch):
    df = spark.range(60_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    df.filter("id < 50000").coalesce(1).write.parquet(f"{scratch}/t/large")
    df.filter("id >= 50000").repartition(20).write.parquet(f"{scratch}/t/small")
    before = {r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/t").select("path").collect()}
    out = merge_small_files(spark, f"{scratch}/t", f"{scratch}/merged", 1_000_000)
    assert sorted(map(tuple, out.select("id", "rewritten").collect())) == [(i, i >= 50_000) for i in range(60_000)]
    assert out.select("id", "text").exceptAll(df).count() == 0
    assert len([p for p in out.inputFiles() if "/merged/" in p]) == 1 and len(out.inputFiles()) == 2
    assert before == {r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/t").select("path").collect()}
    again = merge_small_files(spark, f"{scratch}/t/large", f"{scratch}/nothing", 1000)
    assert again.filter("rewritten").count() == 0 and read_merged(spark, f"{scratch}/nothing").count() == 50_000


def test_staff_ties_take_the_greatest_department(spark, scratch):
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    staff = [(1, "Ann", "A", 30, "Ops", at[0], at[1]), (2, "Bo", None, 40, "Risk", at[0], at[2])]
    updates = [(1, "Ann", 30, None, at[2]), (1, "Ann", 30, "Audit", at[2]), (1, "Ann", 30, "Zoo", at[1]), (2, "Bo", 40, "Late", at[1]), (2, "Bo", 40, "Late", at[1]),
               (3, "Cy", 20, "Ops", at[0]), (3, "Di", 21, "Ops", at[0])]
    spark.createDataFrame(staff, "employee_id bigint, first_name string, last_name string, age int, department string, created_at timestamp_ntz, updated_at timestamp_ntz"
                          ).write.parquet(f"{scratch}/staff.parquet")
    changes = spark.createDataFrame(updates, "employee_id bigint, first_name string, age int, department string, updated_at timestamp_ntz")
    changes.write.parquet(f"{scratch}/staff_updates.parquet")
    assert {r[0] for r in conflicting_keys(changes, ["employee_id"], "updated_at").collect()} == {1, 3}
    newer = {r["employee_id"]: (r["first_name"], r["age"], r["department"]) for r in dimensions.upsert_staff_if_newer(spark, scratch).collect()}
    assert newer == {1: ("Ann", 30, "Audit"), 2: ("Bo", 40, "Risk"), 3: ("Di", 21, "Ops")}
    overwritten = {r["employee_id"]: r["department"] for r in dimensions.scd1_staff_department(spark, scratch).collect()}
    assert overwritten == {1: "Audit", 2: "Late", 3: "Ops"}


def test_pruned_history_prefers_the_stated_type(spark):
    at = dt.datetime(2024, 1, 1)
    for types in ([None, "insert"], ["insert", None]):
        rows = spark.createDataFrame([("a", 1, t, 1, at) for t in types], "k string, stock int, _change_type string, _commit_version bigint, _commit_timestamp timestamp_ntz")
        assert [r["_change_type"] for r in prune_history(rows.coalesce(1), ["k"], at).collect()] == ["insert"]


def _files(spark, path):
    """Paths of the files that hold a table's rows."""
    return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}


def test_repeated_key_rewrites_its_own_partition_only(spark):
    root, rules = fresh_path(spark, "gate"), [RowRule("positive", F.col("v") > 0)]
    batches = [spark.range(200 * b, 200 * b + 200).select("id", F.lit(1).alias("v")) for b in range(3)]
    for i, batch in enumerate(batches[:2]):
        gate_batch(spark, batch, i, root, rules, "id", "unique")
    before = _files(spark, f"{root}/silver")
    last = batches[2].union(spark.createDataFrame([(7, 1), (7, -1)], "id bigint, v int"))
    for _ in range(2):  # the second run is a replay
        gate_batch(spark, last, 2, root, rules, "id", "unique")
        gone = before - _files(spark, f"{root}/silver")
        assert len(gone) == 1 and "batch_id=0" in gone.pop()
        found = spark.read.parquet(f"{root}/quarantine").select("id", "v", "failed_rules", "batch_id").collect()
        assert sorted(map(tuple, found)) == [(7, -1, ["positive", "unique"], 2), (7, 1, ["unique"], 0), (7, 1, ["unique"], 2)]
        assert spark.read.parquet(f"{root}/silver").count() == 599


def test_partition_without_good_rows_left_is_emptied(spark):
    root = fresh_path(spark, "gate_emptied")
    for i in range(2):
        gate_batch(spark, spark.createDataFrame([(1, 1), (None, 1)], "id bigint, v int"), i, root, [RowRule("known", F.col("id").isNotNull())], "id", "unique")
    assert spark.read.schema("id bigint").parquet(f"{root}/silver").count() == 0
    assert spark.read.parquet(f"{root}/quarantine").count() == 4


def test_merge_rewrites_touched_buckets_only(spark):
    target = fresh_path(spark, "merged")
    rows = spark.range(1000).select("id", F.lit(1).alias("ts"), F.lit("old").alias("v"))
    merge_latest_batch(spark, rows, target, "id", "ts", 16)
    before = _files(spark, target)
    merge_latest_batch(spark, spark.createDataFrame([(5, 2, "new"), (6, 0, "late")], "id bigint, ts int, v string"), target, "id", "ts", 16)
    assert 1 <= len(before - _files(spark, target)) <= 2
    merged = spark.read.parquet(target)
    assert merged.count() == 1000 and [r["id"] for r in merged.filter("v != 'old'").collect()] == [5]


def test_stream_merges_its_batches_in_one_pass(spark, monkeypatch):
    src, target, checkpoint = (fresh_path(spark, name) for name in ("versions", "latest", "latest_checkpoint"))
    merges, merge = [], ingest.merge_latest_batch

    def run():
        stream = ingest.landed_stream(spark, src, StructType.fromDDL("id bigint, ts int"), max_files_per_trigger=1)
        return sorted(map(tuple, ingest.merge_latest_stream(spark, stream, target, checkpoint, "id", "ts", buckets=2).collect()))

    def counted(*args):
        merges.append(1)
        if len(merges) == 1:
            raise InterruptedError("stopped before the merge")
        merge(*args)

    monkeypatch.setattr(ingest, "merge_latest_batch", counted)
    for ts in (2, 4, 1):
        spark.createDataFrame([(0, ts), (ts, ts)], "id bigint, ts int").coalesce(1).write.mode("append").parquet(src)
    with pytest.raises(InterruptedError):
        run()
    # the checkpoint has all batches by now; the next run merges what was stored
    assert run() == [(0, 4), (1, 1), (2, 2), (4, 4)] and len(merges) == 2
    assert run() == [(0, 4), (1, 1), (2, 2), (4, 4)] and len(merges) == 2
    spark.createDataFrame([(0, 3), (1, 5)], "id bigint, ts int").coalesce(1).write.mode("append").parquet(src)
    assert run() == [(0, 4), (1, 5), (2, 2), (4, 4)] and len(merges) == 3


def test_clustered_files_are_skipped_despite_an_outlier(spark):
    # all rows but one lie close together; a filter for one value of either column needs less than half of the files
    path = fresh_path(spark, "clustered")
    rows = spark.range(20_000).select((F.col("id") * 7919 % 1000).alias("a"), (F.col("id") * 104729 % 997).alias("b"))
    cluster_by(rows.union(spark.createDataFrame([(10**12, 10**12), (None, None)], "a bigint, b bigint")), path, ["a", "b"], 16)
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(*[f(c).alias(f"{n}_{c}") for c in "ab" for n, f in (("low", F.min), ("high", F.max))]).collect()
    assert len(files) == 16 and spark.read.parquet(path).count() == 20_002
    for c in "ab":
        needed = [sum(f[f"low_{c}"] <= v <= f[f"high_{c}"] for f in files) for v in range(997)]
        assert sum(needed) / len(needed) < 8
