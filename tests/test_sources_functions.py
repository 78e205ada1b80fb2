"""Landed-line parsing, column expressions and user-code hooks."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshore.functions import columns as C
from lakeshore.functions.user import flat_map_rows, map_column, map_partitions
from lakeshore.operators.projections import snake_case
from lakeshore.sources import landed as LD


def _lines(spark):
    # made-up landed files: two header versions, a short record, a blank line and an empty field
    data = [("a.csv", 1, "Id,Name"), ("a.csv", 2, "1,x"), ("a.csv", 3, "2"), ("a.csv", 4, ""),
            ("b.csv", 1, "Id,Name,Email"), ("b.csv", 2, "3,,z@q.io")]
    return spark.createDataFrame(data, "file_name string, line_no int, line string")


def test_landed_modes(spark):
    lines = _lines(spark)
    keep = {(r.file_name, r.line_no): r for r in LD.landed_records(lines, mode="keep").collect()}
    assert keep[("a.csv", 3)].corrupt_record == "2" and keep[("a.csv", 3)].Id is None
    assert keep[("b.csv", 2)].Name is None and keep[("b.csv", 2)].Email == "z@q.io"
    assert keep[("a.csv", 2)].Email is None and len(keep) == 3
    drop = LD.landed_records(lines, mode="drop")
    assert drop.columns == ["file_name", "line_no", "Id", "Name", "Email"] and drop.count() == 2


def test_column_helpers(spark):
    df = spark.createDataFrame([("1234567890123456", "  Ann  Lee Marie ", "044-123-9"), ("12345", None, None)],
                               "card string, name string, phone string")
    first, middle, last = C.split_full_name(F.col("name"))
    code, rest = C.split_code(F.col("phone"))
    out = df.select(C.mask_column(F.col("card")).alias("m"), first.alias("f"), middle.alias("mi"), last.alias("l"),
                    code.alias("c"), rest.alias("r")).collect()
    assert out[0].m == "1234********3456" and out[1].m == "*****"
    assert (out[0].f, out[0].mi, out[0].l) == ("Ann", "Lee", "Marie") and out[1].f is None
    assert (out[0].c, out[0].r) == ("044", "123-9") and out[1].c is None


def test_json_records(spark):
    body = '[{"field1":"a","field2":5},{"field1":"b","field2":"6"},{"field1":"c","field2":3000000000},{"x":1}]'
    df = spark.createDataFrame([(body,)], "body string")
    recs = df.select(F.inline(C.parse_json_records(F.col("body"), "struct<field1:string,field2:int>"))).collect()
    assert [(r.field1, r.field2) for r in recs] == [("a", 5), ("b", None), ("c", None), (None, None)]


def test_user_hooks(spark):
    df = spark.createDataFrame([(1, 4, "a  b"), (2, None, ""), (3, 7, None)], "id int, age int, line string")
    flags = dict(map(tuple, map_column(df, lambda a: a % 2 == 0, "age", "even", "boolean").select("id", "even").collect()))
    assert flags == {1: True, 2: None, 3: False}
    toks = flat_map_rows(df, str.split, "line", ["id"]).collect()
    assert [(r.id, r.pos, r.item) for r in toks] == [(1, 0, "a"), (1, 1, "b")]

    def count(pdf):
        return pdf.groupby("id").size().reset_index(name="n")

    parts = map_partitions(df.repartition(3), count, "id int, n long").groupBy().sum("n").first()[0]
    assert parts == 3


def test_snake_case():
    assert [snake_case(n) for n in ["EmployeeID", "FirstName", "HireDate", "Email", "HTTPServer"]] == [
        "employee_id", "first_name", "hire_date", "email", "http_server"]
