"""File sources and sinks: CSV, text, Parquet, ORC, evolving schemas and routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True) -> DataFrame:
    """CSV scan; pass a schema (type inference costs an extra pass over the data)."""
    r = spark.read.option("header", header)
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def read_with_bad_rows(spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE",
                       corrupt: str = "corrupt_record", header: bool = True) -> DataFrame:
    """CSV scan that keeps (``PERMISSIVE``), drops (``DROPMALFORMED``) or fails on (``FAILFAST``) bad rows."""
    r = spark.read.option("header", header).option("mode", mode)
    if mode == "PERMISSIVE":
        schema = StructType(schema.fields + [StructField(corrupt, StringType(), True)])
        r = r.option("columnNameOfCorruptRecord", corrupt)
    return r.schema(schema).csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``."""
    return spark.read.text(path)


def read_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """A catalog table by name, or a stored table by path."""
    if "/" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def read_evolved(spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read files whose schema evolved: columns match by name, absent ones are NULL."""
    r = spark.read.option("mergeSchema", True)
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(*([paths] if isinstance(paths, str) else paths))


def with_source_file(df: DataFrame, out: str = "source_tag", col: Column | None = None) -> DataFrame:
    """Add the upper-cased file name up to its first dot (from ``_metadata`` unless given)."""
    name = col if col is not None else F.col("_metadata.file_name")
    return df.withColumn(out, F.upper(F.substring_index(name, ".", 1)))


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Parquet sink with error-if-exists, ignore, append or overwrite."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """CSV sink, no header by default; NULL is written as an empty field."""
    df.write.mode(mode).option("header", header).option("emptyValue", "").csv(path)


def delimited_line(cols: Sequence[Column], sep: str = "|") -> Column:
    """One text line from columns: NULL as an empty field, values as their text."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_text(df: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    """One text line per row."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def check_append_compatible(existing: StructType, batch: StructType) -> None:
    """Refuse an append whose shared columns change type; new columns are fine."""
    have = {f.name: f.dataType for f in existing.fields}
    bad = [f.name for f in batch.fields if f.name in have and have[f.name] != f.dataType]
    if bad:
        raise ValueError(f"column types differ from the table's: {bad}")


def append_evolving(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append a batch that may add columns; matching columns must keep their types."""
    try:
        existing = spark.read.option("mergeSchema", True).parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None:
        check_append_compatible(existing, df.schema)
    df.write.mode("append").parquet(path)


def route_rows(df: DataFrame, routes: dict[str, Column], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each route's rows (all columns) to its own table under ``root``, in one pass.

    Each row is labelled with the first route whose condition holds (rows
    matching none are dropped) and the input is written once, partitioned by
    that label, so ``<root>/route=<name>`` is the route's table.  Returns the
    route -> path mapping; routes without rows get an empty table.
    """
    label = None
    for name, cond in routes.items():
        hit = F.coalesce(cond, F.lit(False))
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
    labelled = df.withColumn("route", label).filter(F.col("route").isNotNull())
    labelled.write.mode("errorifexists").format(fmt).partitionBy("route").save(root)
    paths = {}
    for name in routes:
        paths[name] = f"{root}/route={name}"
        if not _exists(df.sparkSession, paths[name], fmt):
            df.limit(0).write.format(fmt).save(paths[name])
    return paths


def _exists(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except Exception:
        return False


def convert_format(df: DataFrame, dst: str, fmt: str = "orc", codec: str = "snappy") -> None:
    """Rewrite into another columnar format with the chosen compression codec."""
    df.write.mode("errorifexists").format(fmt).option("compression", codec).save(dst)


def lookup_table(spark: SparkSession, data, schema: StructType | str) -> DataFrame:
    """A small table to join against, from tuples, Rows or a pandas frame."""
    return spark.createDataFrame(data, schema)


def number_spine(spark: SparkSession, lo: int, hi: int, step: int = 1, name: str = "id") -> DataFrame:
    """Generated integers from ``lo`` up to, but excluding, ``hi``."""
    return spark.range(lo, hi, step).withColumnRenamed("id", name)
