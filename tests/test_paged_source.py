"""Paged endpoint ingestion with bounded retries, against a made-up endpoint."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lakeshore.sources.external import read_paged, records_of_pages

TOTAL = 1234


def flaky_fetch(offset: int, limit: int) -> tuple[int, str]:
    """Made-up endpoint for the test: page 500 answers 503 on its first two attempts.

    Attempts are counted in a file per offset so retries inside one task see them.
    """
    import os
    import tempfile

    marker = os.path.join(tempfile.gettempdir(), f"lakeshore-paged-test-{os.getpid()}-{offset}")
    attempts = int(open(marker).read()) + 1 if os.path.exists(marker) else 1
    with open(marker, "w") as fh:
        fh.write(str(attempts))
    if offset == 500 and attempts <= 2:
        return 503, json.dumps({"error": "busy"})
    rows = [{"field1": f"r{i}", "field2": i} for i in range(offset, min(offset + limit, TOTAL))]
    return 200, json.dumps(rows)


def always_down(offset: int, limit: int) -> tuple[int, str]:
    """Made-up endpoint for the test that never answers successfully."""
    return 500, "{}"


def test_pages_are_fetched_with_retries(spark):
    pages = read_paged(spark, flaky_fetch, TOTAL, page_size=500, retries=3)
    got = pages.orderBy("req_offset").collect()
    assert [(r.req_offset, r.status_code) for r in got] == [(0, 200), (500, 200), (1000, 200)]
    recs = records_of_pages(pages, "struct<field1:string,field2:int>")
    assert recs.count() == TOTAL
    assert recs.filter(F.col("field2") != F.col("req_offset") + F.col("position")).count() == 0


def test_retries_are_bounded(spark):
    pages = read_paged(spark, always_down, 1000, page_size=500, retries=2)
    assert [r.status_code for r in pages.collect()] == [500, 500]
    assert records_of_pages(pages, "struct<field1:string,field2:int>").count() == 0
