"""Groups of near-duplicate documents: MinHash candidates, links confirmed on full shingle sets.

1. Every whole text becomes a set of hashed five-word shingles, with the minima
   of 192 universal hash functions in 32 bands of 6.  Two texts of similarity
   0.8 share no band about 6 times in 100,000 pairs, of 0.85 once in four million.
2. Texts with equal sets form one class from here on, however many copies it has.
3. Classes that share a band are linked to the band's smallest class.  The
   connected components of these links are candidate groups: each true link
   lies inside one.
4. Inside a candidate group classes are compared, first by the share of equal
   minima, then exactly on their sets.  Comparison floods outwards from one
   class to those not reached yet, so the output is a tree, never all pairs.  A
   large group is cut into blocks, and each pair of blocks is its own task.
5. The connected components of the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from lakeshore.llm import shingles as sh
from lakeshore.llm.arrow_memory import releasing
from lakeshore.llm.components import connected_components
from lakeshore.session import fresh_path

MIN_PERCENT = 80
#: Least share of equal minima at which a pair is compared in full: over five standard deviations under the threshold.
MIN_AGREEMENT_GAP = 0.15
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 2_000_000
CHUNK_BYTES = 1 << 20


def _chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of a batch of about ``CHUNK_BYTES`` of text (or one longer text), with the shingle set of each row."""
    texts = [(t or "").encode("utf-8", "replace") for t in batch.column(text).to_pylist()]
    begin, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield batch.slice(begin, i + 1 - begin), sh.shingle_sets(texts[begin:i + 1])
            begin, size = i + 1, 0


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _chunks(batch, "text"):
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list[int | None] = [None] * len(sets)
            bands: list[np.ndarray | None] = [None] * len(sets)
            if full:
                for i, b in zip(full, sh.band_keys(sh.minima([sets[i] for i in full])), strict=True):
                    keys[i], bands[i] = sh.set_key(sets[i]), b
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "text_key", "n_shingles", "node", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _chunks(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("root"), part.column("node"), part.column("blocks"), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["root", "node", "blocks", "shingles"])


def confirmed_links(sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links that span the true groups among ``sets``: (reached set, set it was reached from), by position."""
    signatures = sh.minima(sets)
    sizes = np.array([len(s) for s in sets])
    least = min_percent / 100 - MIN_AGREEMENT_GAP
    waiting, links = np.arange(len(sets)), []
    while len(waiting):
        frontier, waiting = [int(waiting[0])], waiting[1:]
        while frontier and len(waiting):
            pivot = frontier.pop()
            size = np.minimum(sizes[waiting], sizes[pivot]) * 100 >= min_percent * np.maximum(sizes[waiting], sizes[pivot])
            near = np.flatnonzero(size)
            near = near[(signatures[waiting[near]] == signatures[pivot]).mean(1) >= least]
            reached = []
            for k in near.tolist():
                other = int(waiting[k])
                both = len(np.intersect1d(sets[pivot], sets[other], assume_unique=True))
                if 100 * both >= min_percent * (len(sets[pivot]) + len(sets[other]) - both):
                    links.append((other, pivot))
                    frontier.append(other)
                    reached.append(k)
            waiting = np.delete(waiting, reached)
    return links


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """(node, root) of classes that may have a link."""
    classes = sketches.filter("node is not null").select("node", "bands").dropDuplicates(["node"])
    keyed = classes.select("node", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub != last").drop("last")
    return connected_components(keyed.join(hubs, "band").select(F.col("node").alias("u"), F.col("hub").alias("v")))


def near_duplicate_groups(documents: DataFrame, key: str, text: str, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document with its group of near duplicates.

    Two documents are linked when 100 * |intersection| >= ``min_percent`` *
    |union| of their shingle sets; a group holds all that links reach.  Columns:
    ``id`` (the key), ``text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``representative``, true on
    the group's first (id, text) alone; rows repeated in full share it.

    NULL, empty and blank texts have no shingles and are groups of their own.
    Rows without an id take part; their group has a NULL ``component_id`` only
    if no member has one.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    keyed = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    id_type = keyed.schema["id"].dataType.simpleString()
    stored = fresh_path(spark, "sketches")
    keyed.mapInArrow(releasing(_sketches), f"id {id_type}, text_key bigint, n_shingles bigint, node bigint, bands array<bigint>").write.parquet(stored)
    sketches = spark.read.parquet(stored)

    candidates = _candidate_groups(sketches)
    first_text = sketches.groupBy("node").agg(F.min(F.struct("id", "text_key")).alias("at"), F.max("n_shingles").alias("n"))
    members = candidates.join(first_text, "node")
    blocks = members.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    wanted = members.join(blocks, "root").select("root", "node", "blocks", F.col("at.id").alias("at_id"), F.col("at.text_key").alias("at_key"))
    texts = keyed.join(wanted, F.col("id").eqNullSafe(F.col("at_id")) & (F.col("text_key") == F.col("at_key")))
    sets = texts.select("root", "node", "blocks", "text").mapInArrow(releasing(_full_sets), "root bigint, node bigint, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least(block, "other").alias("i"), F.greatest(block, "other").alias("j"), "node", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        found = dict(zip(table.column("node").to_pylist(), table.column("shingles").to_pylist(), strict=True))
        nodes = sorted(found)
        links = confirmed_links([np.frombuffer(found[n], np.uint64) for n in nodes], min_percent)
        return pa.table({"u": pa.array([nodes[a] for a, _ in links], pa.int64()), "v": pa.array([nodes[b] for _, b in links], pa.int64())})

    groups = connected_components(pairs.groupBy("root", "i", "j").applyInArrow(compare, "u bigint, v bigint"))

    own = F.coalesce("root", "node")
    placed = sketches.drop("bands").join(groups, "node", "left").withColumn("component", own).drop("root", "node")
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "text_key")
    firsts = placed.filter("component is not null").groupBy("component").agg(F.min(order).alias("first"))
    joined = placed.join(firsts, "component", "left")
    return joined.select(
        "id", "text_key", "n_shingles", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("component").isNull() | (F.col("first") == order)).alias("representative"))


def drop_near_duplicates(documents: DataFrame, key: str, text: str, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, columns unchanged.

    Rows repeated in full count as one document.  Both steps that move whole
    documents go by the same hashes of key and text, so these move once.
    """
    def hashes(key: str, text_key: Column) -> list[Column]:
        return [F.xxhash64(F.lit(seed), F.col(key).isNull(), F.col(key), text_key).alias(f"_hash{seed}") for seed in (0, 1)]

    keep = near_duplicate_groups(documents, key, text, min_percent).filter("representative").select(hashes("id", F.col("text_key")))
    rows = documents.select(F.struct("*").alias("_row"), *hashes(key, F.xxhash64(text)))
    return rows.join(keep.hint("merge"), ["_hash0", "_hash1"], "left_semi").dropDuplicates(["_hash0", "_hash1"]).select("_row.*")
