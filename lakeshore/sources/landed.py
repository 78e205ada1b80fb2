"""Parse delimited files that were landed as raw lines.

Input is a table of ``(file, line number, line)`` rows.  The line numbered 1 of
each file is its header; every other non-blank line is a record split at every
separator (no quoting, no trimming).  A record whose field count differs from
its own file's header is malformed.  Files may carry different headers (a
column added mid-year); records are aligned to the union of header names by
name, not position.

Headers are one row per file, so attaching them to records is a join against
a table that grows with the number of files, not the number of lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.changes import _fail_if

HEADER = "__header"
FIELDS = "__fields"
WELL_FORMED = "__ok"


def split_landed(lines: DataFrame, sep: str = ",", file_col: str = "file_name", no_col: str = "line_no",
                 line_col: str = "line") -> DataFrame:
    """Attach each record line to its file's header and split it into fields.

    Returns the record rows (header and blank lines removed) with the header
    names in ``__header``, the fields in ``__fields`` and ``__ok`` telling
    whether the counts agree.  Records of a file without a header line are
    malformed.
    """
    pattern = re.escape(sep)
    headers = lines.filter(F.col(no_col) == 1).select(
        F.col(file_col).alias("__hfile"), F.split(F.col(line_col), pattern, -1).alias(HEADER))
    records = lines.filter((F.col(no_col) != 1) & (F.btrim(F.col(line_col)) != ""))
    j = records.join(headers, records[file_col] == headers["__hfile"], "left").drop("__hfile")
    fields = F.split(F.col(line_col), pattern, -1)
    return j.withColumn(FIELDS, fields).withColumn(
        WELL_FORMED, F.coalesce(F.size(fields) == F.size(F.col(HEADER)), F.lit(False)))


def header_union(lines: DataFrame, sep: str = ",", file_col: str = "file_name", no_col: str = "line_no",
                 line_col: str = "line") -> list[str]:
    """Union of header names over all files, in order of first appearance.

    Only the distinct header lines reach the driver; their number is the
    number of schema versions, not of files or rows.
    """
    heads = (lines.filter(F.col(no_col) == 1).groupBy(F.col(line_col).alias("h"))
             .agg(F.min(file_col).alias("first")).collect())
    names: list[str] = []
    for row in sorted(heads, key=lambda r: (r["first"], r["h"])):
        for n in row["h"].split(sep):
            if n not in names:
                names.append(n)
    return names


def _field(name: str) -> Column:
    v = F.get(FIELDS, (F.array_position(HEADER, name) - 1).cast("int"))
    return F.when(F.col(WELL_FORMED), F.nullif(v, F.lit("")))


def landed_records(lines: DataFrame, columns: list[str] | None = None, mode: str = "drop", sep: str = ",",
                   keep: tuple[str, ...] = ("file_name", "line_no"), corrupt: str = "corrupt_record",
                   header_col: str | None = None, file_col: str = "file_name", no_col: str = "line_no",
                   line_col: str = "line") -> DataFrame:
    """Records as string columns named by their header, aligned by name.

    ``mode`` handles malformed records like Spark's CSV reader: ``keep`` sets
    every field to NULL and puts the raw line in ``corrupt``; ``drop`` removes
    them; ``fail`` stops the job at the first one.  Empty fields are NULL;
    columns a file's header lacks are NULL.  ``header_col`` optionally keeps
    each record's header names.
    """
    if columns is None:
        columns = header_union(lines, sep, file_col, no_col, line_col)
    parsed = split_landed(lines, sep, file_col, no_col, line_col)
    if mode == "drop":
        parsed = parsed.filter(F.col(WELL_FORMED))
    elif mode == "fail":
        parsed = parsed.filter(_fail_if(~F.col(WELL_FORMED), "malformed record in landed file"))
    elif mode != "keep":
        raise ValueError("mode is keep, drop or fail")
    out = [F.col(k) for k in keep] + [_field(c).alias(c) for c in columns]
    if mode == "keep":
        out.append(F.when(~F.col(WELL_FORMED), F.col(line_col)).alias(corrupt))
    if header_col:
        out.append(F.col(HEADER).alias(header_col))
    return parsed.select(*out)


def classified_lines(lines: DataFrame, columns: list[str], required: tuple[str, ...], sep: str = ",") -> DataFrame:
    """(file_name, line_no, class, *columns): every line with what it is and, for well-formed records, its fields.

    ``class`` is ``header``, ``blank``, ``malformed``, ``incomplete`` (a ``required`` field is empty
    or absent) or ``loaded``; each line has one, tested in this order.
    """
    pattern = re.escape(sep)
    headers = lines.filter("line_no = 1").dropDuplicates(["file_name"]).select("file_name", F.split("line", pattern, -1).alias(HEADER))
    split = lines.join(headers, "file_name", "left").withColumn(FIELDS, F.split("line", pattern, -1))
    rows = split.withColumn(WELL_FORMED, F.coalesce(F.size(FIELDS) == F.size(HEADER), F.lit(False)) & (F.col("line_no") != 1))
    lacks = F.greatest(*(_field(c).isNull() for c in required), F.lit(False))
    kind = (F.when(F.col("line_no") == 1, "header").when(F.col("line").rlike(r"^\s*$"), "blank").when(~F.col(WELL_FORMED), "malformed")
            .when(lacks, "incomplete").otherwise("loaded"))
    return rows.select("file_name", "line_no", kind.alias("class"), *(_field(c).alias(c) for c in columns))


def header_names(lines: DataFrame, sep: str = ",", no_col: str = "line_no", line_col: str = "line",
                 out: str = "column_name") -> DataFrame:
    """Distinct column names over all header lines."""
    return lines.filter(F.col(no_col) == 1).select(
        F.explode(F.split(F.col(line_col), re.escape(sep), -1)).alias(out)).distinct()


def files_matching(lines: DataFrame, like: str, file_col: str = "file_name") -> DataFrame:
    """Rows of files whose name matches a SQL LIKE pattern (for example ``emp_%.csv``)."""
    return lines.filter(F.col(file_col).like(like))
