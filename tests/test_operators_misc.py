"""Small operators on hand-built rows: projections, joins, aggregates, reshaping, sets and file round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import aggregates as A
from lakeshore.operators import joins as J
from lakeshore.operators import layout as L
from lakeshore.operators import projections as P
from lakeshore.operators import quality as Q
from lakeshore.operators import reshape as R
from lakeshore.operators import sets as S
from lakeshore.session import fresh_path
from lakeshore.sources import files as IO


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def people(spark):
    return spark.createDataFrame([(1, "FirstName", 30, "NA"), (2, None, None, "x"), (3, "c", 70, "#")],
                                 "id int, FirstName string, age int, code string")


def test_projections(spark, people):
    assert P.prefix_columns(people, "p_").columns == ["p_id", "p_FirstName", "p_age", "p_code"]
    assert P.snake_case_columns(people).columns == ["id", "first_name", "age", "code"]
    assert P.rename_columns(people, {"age": "years"}).columns == ["id", "FirstName", "years", "code"]
    d = P.derive_columns(people, {"age2": F.col("age") * 2, "one": F.lit(1)}, drop=["code"])
    assert d.columns == ["id", "FirstName", "age", "age2", "one"]
    assert rows(P.filter_rows(people, F.col("age").between(20, 40)).select("id")) == [(1,)]
    assert rows(P.drop_incomplete(people).select("id")) == [(1,), (3,)]
    assert rows(P.nullify_tokens(people, ["NA", "#"]).select("id", "code")) == [(1, None), (2, "x"), (3, None)]
    flags = dict(rows(P.flag_token_rows(people, ["NA", "#"]).select("id", "has_token")))
    assert flags == {1: True, 2: False, 3: True}
    filled = P.fill_by_type(people).filter("id = 2").first()
    assert (filled.FirstName, filled.age) == ("unknown", -9999)
    with pytest.raises(ValueError):
        P.snake_case_columns(spark.createDataFrame([(1, 2)], "FirstName int, first_name int"))


def test_joins(spark):
    a = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "k int, ts int")
    b = spark.createDataFrame([(1, 15, "Y"), (2, 5, "Y"), (2, 25, "N")], "k int, ts int, active string")
    assert rows(J.inner_join(a, b.select("k", "active"), ["k"]).select("k")) == [(1,), (2,), (2,)]
    assert rows(J.anti_join(a, b, ["k"]).select("k")) == [(None,)]
    assert rows(J.semi_join_newer(a, b, ["k"], "ts", "ts").select("k")) == [(1,), (2,)]
    left = J.left_join_current(a, b, ["k"], F.col("active") == "Y")
    assert left.count() == 3
    small = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    assert J.shuffled_join(a, small, ["k"], "shuffle_hash").count() == 2
    star = J.denormalize(a, [(small, ["k"], "left")])
    assert star.columns == ["k", "ts", "name"]


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "g string, v double")
    assert rows(A.group_totals(df, ["g"], ["v"])) == [("a", 2, 4.0), ("b", 1, None)]
    bounds = A.column_bounds(df, ["v"]).first()
    assert (bounds.n_rows, bounds.min_v, bounds.max_v) == (3, 1.0, 3.0)
    m = {r.g: r for r in A.group_metrics(df, ["g"], "v").collect()}
    assert m["a"].average == 2.0 and m["b"].n_values == 0
    words = spark.createDataFrame([("a b  c",), ("",)], "t string")
    assert A.total_words(words, "t").first().n_words == 3
    counts = dict(rows(A.word_count(words, "t")))
    assert counts == {"a": 1, "b": 1, "": 2, "c": 1}


def test_reshape(spark):
    wide = spark.createDataFrame([(1, 5, None)], "id int, a int, b int")
    assert rows(R.unpivot(wide, ["id"], nulls="keep")) == [(1, "a", 5), (1, "b", None)]
    assert rows(R.unpivot(wide, ["id"], nulls="drop")) == [(1, "a", 5)]
    assert rows(R.unpivot(wide, ["id"], nulls="zero")) == [(1, "a", 5), (1, "b", 0)]
    long = spark.createDataFrame([(1, "x", 2), (1, "x", 3), (1, "y", -1), (2, "y", 4)], "id int, k string, v int")
    cond = R.pivot_conditional(long, ["id"], {"xs": (F.col("k") == "x", F.col("v")), "ys": (F.col("k") == "y", F.col("v"))})
    assert rows(cond) == [(1, 5, -1), (2, 0, 4)]
    assert rows(R.pivot_agg(long, ["id"], "k", "v", ["x", "y"], agg="max")) == [(1, 3, -1), (2, None, 4)]
    recs = spark.createDataFrame([(1, [(1, "a"), (2, "b")]), (2, [])], "id int, r array<struct<n:int,s:string>>")
    assert rows(R.explode_records(recs, ["id"], "r")) == [(1, 1, "a"), (1, 2, "b")]


def test_sets(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    b = spark.createDataFrame([(1,), (3,), (3,)], "v int")
    assert rows(S.union_all(a, b)) == [(1,), (1,), (1,), (2,), (3,), (3,)]
    assert rows(S.union_multiset(a, b)) == [(1,), (1,), (2,), (3,), (3,)]
    assert rows(S.common_rows(a, b)) == [(1,)]
    c = spark.createDataFrame([(4, "x")], "v int, w string")
    assert rows(S.union_by_name(a, c)) == [(1, None), (1, None), (2, None), (4, "x")]


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, addr string")
    c = Q.check_completeness(df, "addr", 0.9).first()
    assert abs(c.metric - 2 / 3) < 1e-9 and not c.passed
    rules = [Q.check_satisfies("small_id", "id < 3"), Q.check_complete("addr")]
    good, bad = Q.quarantine(df, rules)
    assert rows(good.select("id")) == [(1,)] and good.count() + bad.count() == 3


def test_file_round_trips(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b,c", "x")], "id int, s string, t string")
    path = fresh_path(spark, "csv")
    IO.write_csv(df, path, header=True)
    back = IO.read_csv(spark, path, "id int, s string, t string")
    assert rows(back) == rows(df)
    text = fresh_path(spark, "text")
    IO.write_text(df, text, IO.delimited_line([F.col("id"), F.col("t")], "|"))
    assert sorted(r.value for r in IO.read_text(spark, text).collect()) == ["1|", "2|x"]
    bad_csv = fresh_path(spark, "bad")
    local = bad_csv[len("file:"):] if bad_csv.startswith("file:") else bad_csv
    os.makedirs(local)
    # made-up file for the test: the second record has a non-numeric id
    with open(os.path.join(local, "f.csv"), "w") as fh:
        fh.write("id,s\n1,a\nzz,b\n")
    kept = IO.read_with_bad_rows(spark, bad_csv, IO.lookup_table(spark, [], "id int, s string").schema)
    assert rows(kept.select("id", "corrupt_record")) == [(1, None), (None, "zz,b")]
    dropped = IO.read_with_bad_rows(spark, bad_csv, IO.lookup_table(spark, [], "id int, s string").schema, "DROPMALFORMED")
    assert rows(dropped) == [(1, "a")]
    spine = IO.number_spine(spark, 3, 6)
    assert rows(IO.sql_over_views(spark, "SELECT sum(id) AS s FROM spine", spine=spine)) == [(12,)]
    assert L.redistribute(spine, 2, how="coalesce").rdd.getNumPartitions() <= 2
    assert L.redistribute(spine, 3, ["id"], how="range").count() == 3
