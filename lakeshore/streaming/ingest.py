"""Structured Streaming jobs over landed files.

* :func:`ingest_new_files` appends each newly landed file to bronze exactly
  once through the file sink, whose commit log and the query checkpoint make a
  restart resume where it stopped.
* :func:`gate_stream` runs the quality rules on every arriving batch and keeps
  silver and quarantine outputs keyed by batch id; a uniqueness rule is judged
  over everything received so far.
* :func:`merge_latest_stream` stores each batch and merges those of a run into
  a silver table, keeping the latest version per key.

``foreachBatch`` is at-least-once, so every batch output is written keyed by
its batch id (or as a merge whose replay changes nothing): a replayed batch
overwrites what it wrote before instead of adding to it.  All runs use
``trigger(availableNow=True)``: process what has landed, then stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from lakeshore.operators.changes import dedupe_latest
from lakeshore.operators.quality import RowRule, failed_rules


def landed_stream(spark: SparkSession, src: str, schema: StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream over the Parquet files landing in ``src`` (sub-folders ``name=value`` become columns)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(src)


def _run_available(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_new_files(spark: SparkSession, src: str, schema: StructType, dst: str, checkpoint: str,
                     derive: dict[str, Column] | None = None, max_files_per_trigger: int = 1000) -> DataFrame:
    """Append every file landed in ``src`` to the bronze folder ``dst`` exactly once.

    ``derive`` adds columns (for example a load tag).  Returns bronze read back
    through the sink's commit log, which only lists committed files.
    """
    stream = landed_stream(spark, src, schema, max_files_per_trigger)
    if derive:
        stream = stream.withColumns(derive)
    stream = stream.select(*schema.fieldNames(), *(derive or {}).keys())
    _run_available(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", dst))
    return spark.read.parquet(dst)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _hash_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def gate_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, rules: Sequence[RowRule],
               key: str, unique_rule: str, buckets: int = 8) -> None:
    """Judge one arriving batch and refresh the outputs it changes.

    All tables have a partition for each batch and hash bucket of the key.  Row
    rules are checked on the batch alone (``root/checked``); ``root/keys`` counts
    the keys of each partition.  A key seen more than once over all batches so
    far fails ``unique_rule`` in every copy.  Earlier rows only change when a key
    that was unique until now arrives again, so of ``root/silver`` and
    ``root/quarantine`` only the partition that holds it is rewritten, next to
    those of the current batch.  Both follow from the other two tables alone: a
    replayed batch mends whatever an interrupted one left.
    """
    checked, index, part = f"{root}/checked", f"{root}/keys", ["batch_id", "bucket"]
    new = batch.withColumns({"__failed": failed_rules(rules), "batch_id": F.lit(batch_id), "bucket": _hash_bucket(key, buckets)})
    _overwrite_partitions(new.hint("rebalance", *part), checked, *part)
    rows = spark.read.schema(new.schema).parquet(checked).filter(F.col("batch_id") <= batch_id)
    counts = rows.filter((F.col("batch_id") == batch_id) & F.col(key).isNotNull()).groupBy(*part, key).agg(F.count("*").alias("__n"))
    _overwrite_partitions(counts.hint("rebalance", *part), index, *part)

    seen = spark.read.schema(counts.schema).parquet(index).filter(F.col("batch_id") <= batch_id)
    arrived, before = seen.filter(F.col("batch_id") == batch_id), seen.filter(F.col("batch_id") < batch_id)
    once = before.join(arrived.select("bucket", key), ["bucket", key], "left_semi").groupBy("bucket", key).agg(
        F.sum("__n").alias("__n"), F.min("batch_id").alias("batch_id")).filter("__n = 1")
    place = F.concat_ws("/", *part)
    # at most as many as the tables have partitions
    touched = {r[0] for r in once.select(place).distinct().collect()}

    def affected(table: DataFrame) -> DataFrame:
        return table.filter((F.col("batch_id") == batch_id) | place.isin(*touched))

    repeated = seen.join(affected(seen).select("bucket", key).distinct(), ["bucket", key], "left_semi").groupBy("bucket", key).agg(
        F.sum("__n").alias("__n")).filter("__n > 1").select("bucket", key, F.array(F.lit(unique_rule)).alias("__again"))
    judged = affected(rows).join(repeated, ["bucket", key], "left").withColumn(
        "failed_rules", F.array_sort(F.concat("__failed", F.coalesce("__again", F.array().cast("array<string>")))))
    judged = judged.select(*batch.columns, "failed_rules", (F.size("failed_rules") == 0).alias("passed"), *part).checkpoint()
    silver = judged.filter("passed")
    _overwrite_partitions(judged.filter("NOT passed").hint("rebalance", *part), f"{root}/quarantine", *part)
    _overwrite_partitions(silver.hint("rebalance", *part), f"{root}/silver", *part)
    # a partition whose last good row has moved to quarantine has nothing to overwrite it with
    left = {r[0] for r in silver.select(place).distinct().collect()} if touched else set()
    for emptied in sorted(touched - left):
        batch_part, bucket_part = emptied.split("/")
        silver.drop(*part).limit(0).write.mode("overwrite").parquet(f"{root}/silver/batch_id={batch_part}/bucket={bucket_part}")


def gate_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                rules: Callable[[], Sequence[RowRule]], key: str, unique_rule: str) -> tuple[DataFrame, DataFrame]:
    """Run the quality gate on every arriving batch; returns (silver, quarantine) read back."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        gate_batch(spark, batch, batch_id, root, rules(), key, unique_rule)

    _run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    rows = spark.read.schema(StructType([*stream.schema, *StructType.fromDDL("failed_rules array<string>, passed boolean")]))
    return rows.parquet(f"{root}/silver").drop("batch_id", "bucket"), rows.parquet(f"{root}/quarantine").drop("batch_id", "bucket")


def merge_latest_batch(spark: SparkSession, batch: DataFrame, target: str, key: str, ts: str, buckets: int) -> None:
    """Merge one batch into ``target``, keeping the latest ``ts`` per ``key``.

    The target is partitioned into hash buckets of the key; only the buckets
    the batch touches are read, merged and replaced (dynamic partition
    overwrite).  The merged buckets are checkpointed first, so the write does
    not read the files it replaces.  Replaying a batch leaves the table as it is.
    """
    b = dedupe_latest(batch, [key], [F.col(ts).desc()]).withColumn("bucket", _hash_bucket(key, buckets))
    if _exists(spark, target):
        touched = [r[0] for r in batch.select(_hash_bucket(key, buckets)).distinct().collect()]
        current = spark.read.parquet(target).filter(F.col("bucket").isin(touched))
        b = dedupe_latest(current.unionByName(b), [key], [F.col(ts).desc()]).checkpoint()
    _overwrite_partitions(b.hint("rebalance", "bucket"), target, "bucket")


def _merge_arrived(spark: SparkSession, arrived: str, schema: StructType, target: str, key: str, ts: str, buckets: int) -> None:
    """Merge the batches stored in ``arrived`` that ``target`` doesn't have yet, all in one pass.

    The last batch merged is noted once the merge is complete, so whatever an
    interrupted one left is merged again, which changes nothing else.
    """
    if not _exists(spark, arrived):
        return
    mark = f"{target}_merged"
    done = spark.read.parquet(mark).agg(F.max("batch_id")).first()[0] if _exists(spark, mark) else -1
    new = spark.read.schema(StructType([*schema, *StructType.fromDDL("batch_id bigint")])).parquet(arrived).filter(F.col("batch_id") > done)
    last = new.agg(F.max("batch_id")).first()[0]
    if last is not None:
        merge_latest_batch(spark, new.drop("batch_id"), target, key, ts, buckets)
        spark.createDataFrame([(last,)], "batch_id bigint").write.mode("append").parquet(mark)


def merge_latest_stream(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, key: str, ts: str,
                        buckets: int | None = None) -> DataFrame:
    """Deduplicate arriving records and merge them into ``target``; returns the table read back.

    New versions can belong to any bucket, so a merge for each batch would
    rewrite the whole table as often as batches arrive.  Each batch is stored
    in ``<target>_arrived`` instead, where a replay overwrites it, and the run
    merges all of its batches at once.  Batches that a stopped run has stored
    but not merged are merged by the next run.

    ``buckets`` defaults to the session's shuffle partitions, so the table's
    hash buckets follow the parallelism the cluster is configured for.
    """
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    arrived = f"{target}_arrived"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), arrived, "batch_id")

    _run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    _merge_arrived(spark, arrived, stream.schema, target, key, ts, buckets)
    return spark.read.parquet(target).drop("bucket")
