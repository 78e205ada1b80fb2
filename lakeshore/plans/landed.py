"""Jobs over raw lines of landed text files: employee CSV files and free-text note files.

Employee files (``emp_*.csv``) carry a header line whose columns grew mid-year
(``Email`` was added); records are parsed against their own file's header and
aligned by name.  Note files (``notes_*.txt``) are free text.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore.functions import columns as C
from lakeshore.functions.user import flat_map_rows
from lakeshore.operators import aggregates as A
from lakeshore.operators import layout as L
from lakeshore.operators import quality as Q
from lakeshore.operators.changes import _fail_if
from lakeshore.operators.joins import missing_ids
from lakeshore.operators.projections import snake_case_expr
from lakeshore.operators.sorting import with_position
from lakeshore.operators.windows import swap_adjacent
from lakeshore.session import fresh_path, read_named
from lakeshore.sources import files as IO
from lakeshore.sources import landed as LD

log = logging.getLogger(__name__)

EMP_FILES = r"emp\_%.csv"
NOTE_FILES = r"notes\_%.txt"


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "landed_lines")


def emp_lines(spark: SparkSession, root: str, like: str = EMP_FILES) -> DataFrame:
    return LD.files_matching(landed_lines(spark, root), like)


def note_lines(spark: SparkSession, root: str) -> DataFrame:
    return LD.files_matching(landed_lines(spark, root), NOTE_FILES)


def emp_files_union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """All well-formed employee records as one table, columns aligned by header name."""
    return LD.landed_records(emp_lines(spark, root), mode="drop")


def emp_csv_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every employee record line; malformed ones keep their raw text in ``corrupt_record``."""
    return LD.landed_records(emp_lines(spark, root), mode="keep")


def dated_csv_etl(spark: SparkSession, root: str, edl_eff_dt: str = "20240101") -> DataFrame:
    """Parse one day's employee files, drop incomplete records, store them as that day's partition.

    Records need an EmployeeID and a FirstName.  Malformed records are dropped and
    counted while the partition is written, and the count is logged.
    The partition is written with dynamic overwrite, so other days stay.
    """
    lines = emp_lines(spark, root, rf"emp\_{edl_eff_dt}\_%.csv")
    columns = LD.header_union(lines)
    seen = Observation("landed records")
    records = LD.landed_records(lines, columns, mode="keep", keep=()).observe(seen, F.count("corrupt_record").alias("malformed"))
    records = records.filter("corrupt_record is null").drop("corrupt_record").filter(F.col("EmployeeID").isNotNull() & F.col("FirstName").isNotNull())
    path = fresh_path(spark, "emp_daily")
    L.load_partition(records, path, "edl_eff_dt", edl_eff_dt)
    log.info("dated_csv_etl %s: %d malformed records dropped", edl_eff_dt, seen.get["malformed"])
    schema = StructType([StructField(c, StringType()) for c in columns] + [StructField("edl_eff_dt", StringType())])
    return spark.read.schema(schema).parquet(path).filter(F.col("edl_eff_dt") == edl_eff_dt)


def emp_full_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Load every employee file into the partition of its date and account for each of its lines.

    Lines are classified once.  Well-formed, complete records replace the
    partitions of the dates they belong to and are counted while they are
    written; a count that differs from the audit's stops the job before the audit
    rows are appended.
    """
    lines = emp_lines(spark, root)
    columns = LD.header_union(lines)
    base = fresh_path(spark, "emp_full_load")
    day = F.get(F.split("file_name", "_"), F.lit(1)).alias("edl_eff_dt")
    LD.classified_lines(lines, columns, required=("EmployeeID", "FirstName")).select("*", day).write.parquet(f"{base}/lines")
    stored, written = spark.read.parquet(f"{base}/lines"), Observation("written records")
    loaded = stored.filter("class = 'loaded'").select("file_name", "line_no", *columns, "edl_eff_dt")
    (loaded.observe(written, F.count("*").alias("n")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("edl_eff_dt").parquet(f"{base}/records"))
    classes = [F.count_if(F.col("class") == c).alias(f"{c}_lines") for c in ("blank", "malformed", "incomplete", "loaded")]
    audit = stored.groupBy("file_name", "edl_eff_dt").agg(F.count("*").alias("total_lines"), *classes).checkpoint()
    expected = audit.agg(F.sum("loaded_lines")).first()[0] or 0
    if written.get["n"] != expected:
        raise RuntimeError(f"{written.get['n']} records written, {expected} expected")
    audit.write.mode("append").parquet(f"{base}/audit")
    return spark.read.parquet(f"{base}/audit")


def append_evolving_emp(spark: SparkSession, root: str) -> DataFrame:
    """Append the June, then the July employee batches (which add Email) to one table and read it back."""
    path = fresh_path(spark, "emp_evolving")
    for month in ("202406", "202407"):
        lines = emp_lines(spark, root, rf"emp\_{month}%.csv")
        batch = LD.landed_records(lines, LD.header_union(lines), mode="drop")
        IO.append_evolving(spark, batch, path)
    out = IO.read_evolved(spark, path)
    cols = ["file_name", "line_no", "EmployeeID", "FirstName", "LastName", "Age", "Salary", "Department", "Phone",
            "HireDate", "Email"]
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in cols])


def conform_emp_schema(spark: SparkSession, root: str) -> DataFrame:
    """Employee records in a typed schema, with 'unknown' e-mail for files without one and a list of misfits."""
    recs = LD.landed_records(emp_lines(spark, root), mode="drop", header_col="__hdr")
    conversions = {
        "employee_id": ("EmployeeID", Q.strict_integer(F.col("EmployeeID"), "bigint")),
        "age": ("Age", Q.strict_integer(F.col("Age"), "int")),
        "salary": ("Salary", Q.strict_integer(F.col("Salary"), "int")),
        "hire_date": ("HireDate", Q.strict_date(F.col("HireDate"))),
    }
    has_email = F.array_contains(F.col("__hdr"), "Email")
    defaults = {"email": (has_email, F.when(has_email, F.col("Email")).otherwise(F.lit("unknown")))}
    out = Q.conform_schema(recs, conversions, ["file_name", "line_no", "FirstName", "LastName", "Department", "Phone"],
                           defaults)
    return out.select("file_name", "line_no", "employee_id", F.col("FirstName").alias("first_name"),
                      F.col("LastName").alias("last_name"), "age", "salary", F.col("Department").alias("department"),
                      F.col("Phone").alias("phone"), "hire_date", "email", "bad_fields")


def parse_hire_dates(spark: SparkSession, root: str) -> DataFrame:
    """Hire date read strictly as yyyy-MM-dd, with month end, month number and the previous day."""
    recs = emp_files_union_by_name(spark, root)
    d = Q.strict_date(F.col("HireDate"))
    parts = C.date_parts(d)
    return recs.select("file_name", "line_no", d.alias("hire_date"), parts["month_end"].alias("month_end"),
                       parts["month"].alias("hire_month"), parts["day_before"].alias("day_before"))


def snake_case_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct header column with its snake_case name; two names with one form fail the job."""
    names = LD.header_names(emp_lines(spark, root))
    out = names.withColumn("snake_name", snake_case_expr(F.col("column_name")))
    out = out.withColumn("__forms", F.count("*").over(Window.partitionBy("snake_name")))
    return out.filter(_fail_if(F.col("__forms") > 1, "two header names map to one snake_case name")).drop("__forms")


def emp_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Employee files whose set of header names differs from the file before, in name order.

    Files are numbered across range partitions and joined to their predecessor,
    so no task orders all of them.
    """
    heads = emp_lines(spark, root).filter(F.col("line_no") == 1).dropDuplicates(["file_name"])
    numbered = with_position(heads.select("file_name", F.split("line", ",", -1).alias("names")), [F.col("file_name").asc()], "n")
    before = numbered.select(F.col("file_name").alias("previous_file"), F.col("names").alias("previous_names"), (F.col("n") + 1).alias("n"))
    compared = numbered.join(before, "n").select(
        "file_name", "previous_file", F.array_sort(F.array_except("names", "previous_names")).alias("added_columns"),
        F.array_sort(F.array_except("previous_names", "names")).alias("removed_columns"))
    return compared.filter((F.size("added_columns") > 0) | (F.size("removed_columns") > 0))


def missing_line_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Line numbers absent from each employee file between 1 and its last line."""
    return missing_ids(emp_lines(spark, root), ["file_name"], "line_no", lo=1)


def swap_adjacent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Note lines with each odd line swapped with the next one."""
    return swap_adjacent(note_lines(spark, root), ["file_name"], "line_no", "line", "swapped_line").select(
        "file_name", "line_no", "swapped_line")


def word_count_notes(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies over all note lines, split at single spaces, written as CSV most frequent first."""
    counts = A.word_count(note_lines(spark, root), "line", A.tokens_single_space, "word", "count").checkpoint()
    IO.write_csv(counts.orderBy(F.col("count").desc(), F.col("word")), fresh_path(spark, "word_counts"))
    return counts


def words_per_note_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines and whitespace-separated words per note file."""
    lines = note_lines(spark, root)
    n = F.size(A.tokens_whitespace(F.col("line")))
    return lines.groupBy("file_name").agg(F.count("*").alias("n_lines"), F.sum(n).cast("bigint").alias("n_words"))


def _tokens(line: str) -> list[str]:
    """User code: maximal runs of non-whitespace characters."""
    return line.split()


def note_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token rows of each note line produced by a user-written splitter."""
    return flat_map_rows(note_lines(spark, root), _tokens, "line", ["file_name", "line_no"], "string", "pos", "token")
