"""Database and paged-API sources and sinks.

``read_jdbc`` splits one subquery into ranges of a numeric column that the
database evaluates in parallel, one connection per partition; the bounds only
set the stride and never filter rows.  ``read_paged`` turns a paged REST
endpoint into a table: the page offsets are a generated range, each task fetches
its pages with bounded retries, and records become rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, query: str, column: str, lo: int, hi: int, n: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel range-split read of ``query`` run by the database."""
    r = (spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) src")
         .option("partitionColumn", column).option("lowerBound", lo).option("upperBound", hi)
         .option("numPartitions", n))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()


def write_jdbc(df: DataFrame, url: str, table: str, batchsize: int = 1000, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Insert rows into a database table in batches, one transaction per partition.

    Spark commits each partition separately; for an all-or-nothing load, write
    a staging table and swap it in with the database's own rename.
    """
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()


def read_paged(spark: SparkSession, fetch: Callable[[int, int], tuple[int, str]], total: int, page_size: int = 500,
               retries: int = 3, backoff: float = 0.0, pages_per_task: int = 16) -> DataFrame:
    """Fetch ``total`` records ``page_size`` at a time on the executors.

    ``fetch(offset, limit)`` returns ``(status_code, body)`` and must be safe
    to repeat.  Each page is retried up to ``retries`` times on a non-200
    status.  Returns ``(req_offset, status_code, body)`` rows, one per page;
    parse the bodies with :func:`lakeshore.functions.columns.parse_json_records`.
    """
    n_pages = max(1, -(-total // page_size))
    offsets = spark.range(0, total, page_size).withColumnRenamed("id", "req_offset")
    offsets = offsets.repartition(max(1, n_pages // pages_per_task))

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for off in b["req_offset"].tolist():
                status, body = 0, ""
                for attempt in range(retries + 1):
                    status, body = fetch(int(off), page_size)
                    if status == 200:
                        break
                    if backoff:
                        time.sleep(backoff * (2 ** attempt))
                out.append((off, status, body))
            yield pd.DataFrame(out, columns=["req_offset", "status_code", "body"])

    return offsets.mapInPandas(pages, "req_offset bigint, status_code int, body string")


def records_of_pages(pages: DataFrame, schema: str, keep=("req_offset",), position: str = "position") -> DataFrame:
    """One row per record of successful pages with its 0-based position in the page."""
    ok = pages.filter(F.col("status_code") == 200)
    from lakeshore.functions.columns import parse_json_records

    return ok.select(*keep, F.posexplode(parse_json_records(F.col("body"), schema)).alias(position, "__r")).select(
        *keep, position, "__r.*")
