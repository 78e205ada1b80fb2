"""Table layout and maintenance: catalog tables, partitions, buckets, compaction, clustering.

Tables are created at explicit external locations, so replacing or dropping a
catalog entry never deletes data the job did not write itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_table(spark: SparkSession, name: str, df: DataFrame, location: str | None = None,
                 partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Create the database if absent and create or replace ``db.table`` from a query."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    w = df.write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if location:
        w = w.option("path", location)
    w.saveAsTable(name)
    return spark.table(name)


def load_partition(df: DataFrame, path: str, col: str, value: str) -> None:
    """Stamp a batch with ``col = value`` and replace only that partition of the table at ``path``.

    Dynamic partition overwrite leaves every other partition in place, so
    loading the same batch twice gives the same partition, not a doubled one.
    """
    (df.withColumn(col, F.lit(value)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(col).parquet(path))


def write_bucketed(df: DataFrame, name: str, n: int, key: str, location: str) -> None:
    """Save a catalog table hash-bucketed and sorted by ``key`` so joins on it skip the shuffle."""
    if "." in name:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    df.write.mode("overwrite").bucketBy(n, key).sortBy(key).option("path", location).saveAsTable(name)


def migrate_table(spark: SparkSession, name: str, new_name: str, columns: Sequence[tuple[str, str | None]],
                  add: dict[str, str], location: str, properties: dict[str, str] | None = None,
                  retype: dict[str, str] | None = None) -> DataFrame:
    """Evolve a table's schema into ``new_name``.

    ``columns`` gives the new column order as ``(new name, old name or None)``;
    ``add`` declares new columns and their types (added with ``ALTER TABLE ADD
    COLUMNS`` first, NULL in every row).  Parquet catalog tables cannot rename
    or reorder columns in place, so the rows are rewritten under the new name
    and the old name is dropped.  Changing an existing column's type is refused.
    """
    old = spark.table(name)
    if retype:
        changed = [c for c, t in retype.items() if c in old.columns and old.schema[c].dataType.simpleString() != t]
        if changed:
            raise ValueError(f"refusing to change the type of existing columns: {changed}")
    if add:
        cols = ", ".join(f"`{c}` {t}" for c, t in add.items() if c not in old.columns)
        if cols:
            spark.sql(f"ALTER TABLE {_q(name)} ADD COLUMNS ({cols})")
    old = spark.table(name)
    select = [F.col(src if src else new).alias(new) for new, src in columns]
    spark.sql(f"DROP TABLE IF EXISTS {_q(new_name)}")
    old.select(*select).write.mode("overwrite").option("path", location).saveAsTable(new_name)
    spark.sql(f"DROP TABLE {_q(name)}")
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {_q(new_name)} SET TBLPROPERTIES ({props})")
    return spark.table(new_name)


def expire_partitions(spark: SparkSession, name: str, col: str, cutoff: str, archive: str | None = None) -> DataFrame:
    """Archive, then drop, the partitions of a catalog table with ``col`` before ``cutoff``.

    The archive is one filtered write (partition pruning reads only old
    partitions); the drop is one ``ALTER TABLE ... DROP PARTITION`` listing the
    expired values, which come from the catalog's partition list.  Both compare
    values in the column's own type.  An external table's files stay in place.
    """
    table = spark.table(name)
    old = table.filter(F.col(col) < F.lit(cutoff).cast(table.schema[col].dataType))
    if archive:
        old.write.mode("overwrite").partitionBy(col).parquet(archive)
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {_q(name)}").collect()]
    values = [(dict(kv.split("=", 1) for kv in p.split("/"))[col],) for p in parts]
    kind = table.schema[col].dataType
    before = F.col("value").try_cast(kind) < F.lit(cutoff).cast(kind)
    expired = [r["value"] for r in spark.createDataFrame(values, "value string").filter(before).distinct().collect()]
    if expired:
        specs = ", ".join(f"PARTITION (`{col}` = '{v}')" for v in expired)
        spark.sql(f"ALTER TABLE {_q(name)} DROP IF EXISTS {specs}")
    return spark.table(name)


def compact(df: DataFrame, dst: str, n_files: int, fmt: str = "parquet") -> None:
    """Rewrite ``df`` into at most ``n_files`` evenly sized files at a new location."""
    df.repartition(n_files).write.mode("errorifexists").format(fmt).save(dst)


def merge_small_files(spark: SparkSession, path: str, dst: str, target_bytes: int) -> DataFrame:
    """Merge the Parquet files under ``path`` that are smaller than ``target_bytes`` into files of about that size.

    Larger files are neither read nor moved.  The merged files go to ``dst/files``,
    and the list of the files that now make up the table, (path, rewritten), to
    ``dst/manifest`` once they are complete.  Until then, and for readers that
    started before, the old files remain as they were; removing them is up to
    the table's owner.  Returns the table by :func:`read_merged`.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path).select("path", "length")
    files = {r["path"]: r["length"] for r in found.collect()}
    small = sorted(p for p, size in files.items() if size < target_bytes)
    listed = [(p, False) for p in sorted(files.keys() - set(small))]
    if small:
        rows = spark.read.option("mergeSchema", True).parquet(*small)
        rows.repartition(-(-sum(files[p] for p in small) // target_bytes)).write.parquet(f"{dst}/files")
        listed.append((f"{dst}/files", True))
    spark.createDataFrame(listed, "path string, rewritten boolean").coalesce(1).write.parquet(f"{dst}/manifest")
    return read_merged(spark, dst)


def read_merged(spark: SparkSession, dst: str) -> DataFrame:
    """The table that a manifest of :func:`merge_small_files` lists; ``rewritten`` marks the rows of merged files."""
    listed = spark.read.parquet(f"{dst}/manifest").collect()
    parts = []
    for rewritten in (False, True):
        paths = [r["path"] for r in listed if r["rewritten"] == rewritten]
        if paths:
            parts.append(spark.read.option("mergeSchema", True).parquet(*paths).withColumn("rewritten", F.lit(rewritten)))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)


def quantile_band(value: Column, bounds: Sequence[int]) -> Column:
    """How many of the ascending ``bounds`` are at or below ``value``, by binary search; 0 for NULL."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < bounds[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(value.isNull(), 0).otherwise(search(0, len(bounds)))


def z_value(cols: Sequence[Column], bits: int = 16) -> Column:
    """Interleave the bits of integer columns already scaled to ``[0, 2^bits)``."""
    z = F.lit(0).cast("long")
    n = len(cols)
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(c, b).bitwiseAND(1)
            z = z.bitwiseOR(F.shiftleft(bit, b * n + i))
    return z


def cluster_by(df: DataFrame, dst: str, cols: Sequence[str], n_files: int, bits: int = 6) -> None:
    """Rewrite so rows close in all of ``cols`` share files (a Z-order layout).

    Each column is cut at its approximate quantiles (one aggregate for all) into
    ``2 ** bits`` bands of about as many rows each, so neither outliers nor dense
    stretches spoil the layout.  The bits of the bands are interleaved into one
    key, and rows are range partitioned and sorted on it, then on the columns
    themselves; Parquet min/max statistics then skip files for filters on any of
    the columns.
    """
    numeric = {c: (F.col(c).cast("long") if df.schema[c].dataType.typeName() not in ("date", "timestamp", "timestamp_ntz")
                   else F.unix_date(F.col(c)) if df.schema[c].dataType.typeName() == "date"
                   else F.unix_micros(F.col(c).cast("timestamp"))) for c in cols}
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = df.agg(*[F.percentile_approx(e, shares, 100 << bits).alias(c) for c, e in numeric.items()]).first()
    keyed = df.withColumn("__z", z_value([quantile_band(e, bounds[c] or []) for c, e in numeric.items()], bits))
    (keyed.repartitionByRange(n_files, "__z", *cols).sortWithinPartitions("__z", *cols).drop("__z")
     .write.mode("errorifexists").parquet(dst))


def redistribute(df: DataFrame, n: int, by: Sequence[str] = (), how: str = "hash") -> DataFrame:
    """Round-robin (no keys), hash or range distribution, or merge partitions (``coalesce``)."""
    if how == "coalesce":
        return df.coalesce(n)
    if how == "range":
        return df.repartitionByRange(n, *by)
    return df.repartition(n, *by) if by else df.repartition(n)
