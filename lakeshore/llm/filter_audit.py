"""How filters interact: what each removes in every order in which they can run.

A document is described by the set of filters that it fails, so all documents
shrink to a count per set.  Orders are ranked lexicographically.  A filter
removes a failing document at some step exactly when none of the filters before it
does, which depends on the first letters of the order alone, and all orders with
the same first letters lie side by side in the ranking.  Each set's removals at
a step are therefore a few intervals of ranks: its count is added where an
interval begins, taken back where it ends, and one running sum over the ranks
gives the totals of every order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from lakeshore.llm.text_chunks import text_chunks
from lakeshore.session import fresh_path

#: The filters of :func:`text_failures`, in the order of their bits.
TEXT_FILTERS = ("few words", "repeated words", "capitals", "symbols", "copy")
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 100, 80, 10
SYMBOL = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(128, 192))
CHUNK_BYTES = 1 << 22


def failed_by_text(text: bytes) -> int:
    """Bits of the first four ``TEXT_FILTERS`` that a UTF-8 text fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * characters) << 2 | bool(SYMBOL.search(text)) << 3)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_chunks(batches, "text", CHUNK_BYTES):
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), part.column("part"), pa.array([failed_by_text(t) for t in texts], pa.int32()),
             pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
            ["id", "part", "failed", "digest"])


def text_failures(documents: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """(id, part, failed): per document its key, its part and the bits of the ``TEXT_FILTERS`` it fails.

    A document is a copy if one with a smaller key has the same text.  NULL texts
    are empty and NULL parts ''.  Documents without a key come after all others
    and are copies only of documents that have one; rows that repeat a key with
    its text are judged alike.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    stored = fresh_path(spark, "text_failures")
    rows.mapInArrow(_judge, f"id {rows.schema['id'].dataType.simpleString()}, part string, failed int, digest binary").write.parquet(stored)
    judged = spark.read.parquet(stored)
    firsts = judged.groupBy("digest").agg(F.min("id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    copy = F.when(F.col("first_digest").isNull(), 1 << 4).otherwise(0)
    return judged.join(firsts, first, "left").select("id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def removal_intervals(n_filters: int) -> list[tuple[int, int, int, int]]:
    """(failed, step, begin, end): orders of rank begin <= rank < end remove a document with these failed bits at this step."""
    found: dict[tuple[int, int], list[list[int]]] = {}
    for step in range(1, n_filters + 1):
        width = factorial(n_filters - step)
        for position, (*before, last) in enumerate(permutations(range(n_filters), step)):
            for failed in range(1 << n_filters):
                if failed >> last & 1 and not any(failed >> b & 1 for b in before):
                    spans = found.setdefault((failed, step), [])
                    if spans and spans[-1][1] == position * width:
                        spans[-1][1] += width
                    else:
                        spans.append([position * width, (position + 1) * width])
    return [(failed, step, begin, end) for (failed, step), spans in found.items() for begin, end in spans]


def audit_filter_orders(failures: DataFrame, part: str, failed: str, filters: Sequence[str], watched: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters and step, with what the step does.

    ``failed`` has bit i set where a document fails ``filters[i]``; at most seven
    filters are ranked.  Columns: the part, ``filter_order`` (names joined),
    ``step`` from 1, ``kept`` after it, ``removed`` by it, ``redundant`` (fail its filter
    but were removed before), ``unique_fails`` (fail this filter only), for each
    boolean column in ``watched`` its ``<name>_lost`` (removed here, where true), and
    ``shapley``: what the step's filter removes, summed over all orders.

    Every part that occurs has all its rows, zeros included.  NULLs in
    ``failed`` count as no failure, in ``watched`` as false; an empty table gives an empty result.
    """
    n = len(filters)
    if not 1 <= n <= 7:
        raise ValueError("between one and seven filters can be ranked")
    spark = failures.sparkSession
    measures = ["removed", *(f"{w}_lost" for w in watched)]
    rows = failures.select(F.col(part).alias("part"), F.coalesce(F.col(failed).cast("int"), F.lit(0)).alias("failed"), *watched)
    counts = rows.groupBy("part", "failed").agg(F.count("*").alias("removed"), *(F.count_if(w).alias(f"{w}_lost") for w in watched))

    intervals = spark.createDataFrame(removal_intervals(n), "failed int, step int, begin int, end int")
    ends = F.explode(F.array(F.struct(F.col("begin").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = counts.join(F.broadcast(intervals), "failed").select("part", "step", ends.alias("at"), *measures).select(
        "part", "step", "at.rank", *((F.col(m) * F.col("at.sign")).alias(m) for m in measures))
    every_rank = counts.select("part").distinct().withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"), *(F.lit(0).cast("long").alias(m) for m in measures))
    along = Window.partitionBy("part", "step").orderBy("rank")
    totals = changes.unionByName(every_rank).groupBy("part", "step", "rank").agg(*(F.sum(m).alias(m) for m in measures)).select(
        "part", "step", "rank", *(F.sum(m).over(along).alias(m) for m in measures))

    steps = [(rank, step, order[step - 1], "".join(filters[i] for i in order))
             for rank, order in enumerate(permutations(range(n))) for step in range(1, n + 1)]
    named = totals.join(F.broadcast(spark.createDataFrame(steps, "rank int, step int, filter int, filter_order string")), ["rank", "step"])
    bit = F.expr("shiftleft(1, filter)")
    per_filter = counts.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).groupBy("part", "filter").agg(
        F.sum("removed").alias("documents"), F.sum(F.when(F.col("failed").bitwiseAND(bit) != 0, F.col("removed")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("failed") == bit, F.col("removed")).otherwise(0)).alias("unique_fails"))
    so_far = F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step"))
    return named.join(per_filter, ["part", "filter"]).select(
        F.col("part").alias(part), "filter_order", "step", (F.col("documents") - so_far).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", *measures[1:],
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
