"""Typed tables delivered as CSV files, written and read back without losing or altering a value.

One set of options serves both directions: NULL is an empty field and empty text
is a quoted one, quotes are doubled, records may span lines, spaces stay, and
times keep their microseconds.  Each delivery is a folder ``<column>=<name>``, so
the delivery's name comes back as a column without being stored in every record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeshore.session import fresh_path

CORRUPT = "corrupt_record"
FORMAT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "encoding": "UTF-8", "lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_deliveries(df: DataFrame, path: str, delivery: str) -> None:
    """Write ``df`` as CSV files with a header line, one folder for each value of ``delivery``."""
    df.hint("rebalance", delivery).write.mode("errorifexists").options(**FORMAT).partitionBy(delivery).csv(path)


def read_deliveries(spark: SparkSession, path: str, schema: StructType, delivery: str) -> tuple[DataFrame, DataFrame]:
    """(rows, misfits) of all deliveries under ``path``.

    ``rows`` has the columns and types of ``schema``.  A record with a value that
    doesn't fit its type, or with too few or too many fields, is kept aside:
    ``misfits`` has its raw text as ``corrupt_record`` and the delivery it came in.
    The files are parsed once, into a stored table that both results read.
    """
    # Spark reads an empty and a quoted empty field alike unless the latter stands for something no file holds
    empty = f"empty text {uuid.uuid4().hex}"
    typed = StructType([*schema.fields]).add(CORRUPT, StringType())
    reader = spark.read.schema(typed).options(**FORMAT, multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, emptyValue=empty)
    landed, stored = reader.csv(path), fresh_path(spark, "deliveries")
    texts = {f.name for f in landed.schema.fields if f.dataType == StringType()}
    landed.select(*(F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in landed.columns)).write.parquet(stored)
    parsed = spark.read.parquet(stored)
    return parsed.filter(F.col(CORRUPT).isNull()).select(*schema.fieldNames()), parsed.filter(F.col(CORRUPT).isNotNull()).select(delivery, CORRUPT)
