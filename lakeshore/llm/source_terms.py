"""How the vocabularies of text sources differ within a language.

Terms are counted by sorting pointers.  A shard of texts stays one buffer; every
term is a pointer to its first byte, and a multikey quicksort compares eight bytes
at a time, going deeper only where pointers still tie.  Equal terms end up as
one run, whose length is the term's count and whose number of documents is its
document frequency.  Spark adds up the runs of all shards.

Each source then has a share of every term in integer parts per billion, and two
sources differ by the sum of (p - q)^2 / (p + q) over all terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from lakeshore.llm.shingles import LOWER_ASCII
from lakeshore.llm.text_chunks import text_chunks
from lakeshore.session import fresh_path

MIN_DOCUMENTS = 10
TOP_TERMS = 10
PARTS = 1_000_000_000
CHUNK_BYTES = 1 << 23
#: Most entries, sources times terms, of one block of shares.
BLOCK_SHARES = 1 << 20
_LETTER = np.array([b >= 128 or 97 <= b <= 122 for b in range(256)])


def equal_runs(buffer: bytes, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pointers sorted by group and term: (order, where each run of equal ones begins in it), for terms of growing length.

    Terms are free of zero bytes.  Within a run pointers keep their order.
    """
    slices = np.ndarray(len(buffer) + 1, ">u8", buffer + bytes(8), strides=(1,))
    pending, run, depth = np.arange(len(starts)), groups, 0
    while len(pending):
        left = lengths[pending] - depth
        unused = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        key = slices[starts[pending] + depth].astype(np.uint64) >> unused << unused
        order = np.lexsort((key, run))
        pending, run, key, ended = pending[order], run[order], key[order], left[order] <= 8
        for done in (True, False):
            chosen = np.flatnonzero(ended == done)
            r, k = run[chosen], key[chosen]
            new = np.concatenate([[True], (r[1:] != r[:-1]) | (k[1:] != k[:-1])]) if len(chosen) else np.empty(0, bool)
            if done and len(chosen):
                yield pending[chosen], np.flatnonzero(new)
        pending, run, depth = pending[chosen], np.cumsum(new), depth + 8


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_chunks(batches, "text", CHUNK_BYTES):
        places = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"]).to_pylist()
        names = {(p["lang"], p["source"]): None for p in places}
        codes = {name: i for i, name in enumerate(names)}
        of_document = np.array([codes[p["lang"], p["source"]] for p in places])
        buffer = b" ".join(texts).translate(LOWER_ASCII)
        edges = np.diff(np.concatenate([[False], _LETTER[np.frombuffer(buffer, np.uint8)], [False]]).view(np.int8))
        starts = np.flatnonzero(edges == 1)
        lengths = np.flatnonzero(edges == -1) - starts
        document = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")

        group, terms = list(range(len(names))), [None] * len(names)
        counts, documents = [np.zeros(len(names), np.int64)], [np.zeros(len(names), np.int64)]
        for order, begins in equal_runs(buffer, starts, lengths, of_document[document]):
            owner = document[order]
            fresh = np.concatenate([[True], owner[1:] != owner[:-1]])
            fresh[begins] = True
            counts.append(np.diff(begins, append=len(order)))
            documents.append(np.add.reduceat(fresh, begins, dtype=np.int64))
            first = order[begins]
            group += of_document[document[first]].tolist()
            terms += [buffer[a:b] for a, b in zip(starts[first].tolist(), (starts[first] + lengths[first]).tolist(), strict=True)]
        code = pa.array(group, pa.int32())
        langs, sources = (pa.array([n[i] for n in names], pa.string()).take(code) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [langs, sources, pa.array(terms, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts)), pa.array(np.concatenate(documents))],
            ["lang", "source", "term", "n", "documents"])


def count_terms(documents: DataFrame, text: str, lang: str, source: str, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n): how often each source uses the terms found in ``min_documents`` documents of its language.

    Terms are runs of letters, of ASCII or not, with A-Z lower-cased.  Each
    source that occurs also has a row with a NULL term and n = 0, so sources
    without terms are there too.  NULLs in the three columns count as ''.
    """
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, documents bigint")
    per_source = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    in_language = F.sum("documents").over(Window.partitionBy("lang", "term"))
    return per_source.withColumn("documents", in_language).filter(F.col("term").isNull() | (F.col("documents") >= min_documents)).drop("documents")


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(PARTS * (n + 2) / (total + 2 * n_terms)), exactly."""
    scaled = (n + 2).cast("decimal(19,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, F.greatest(total + 2 * n_terms, F.lit(1)).cast("decimal(19,0)"))


def _distances(block: pa.Table) -> pa.Table:
    """Sums of (p - q)^2 / (p + q) over a block's terms, for each ordered pair of its sources."""
    defaults = block.filter(pc.is_null(block.column("term")))
    sources, usual = defaults.column("source").to_pylist(), np.asarray(defaults.column("share"), np.int64)
    used = block.filter(pc.is_valid(block.column("term")))
    terms = used.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(usual[:, None], len(terms.dictionary), axis=1)
    row = {s: i for i, s in enumerate(sources)}
    shares[[row[s] for s in used.column("source").to_pylist()], np.asarray(terms.indices)] = np.asarray(used.column("share"), np.int64)
    value = np.array([((shares - own) ** 2 // (shares + own)).sum(1) for own in shares], np.int64).reshape(len(sources), len(sources))
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = pa.array(sources, pa.string())
    lang = pa.repeat(block.column("lang")[0], len(a))
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value[a, b]})


def source_divergence(documents: DataFrame, text: str, lang: str, source: str, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language differ, and by which terms: (lang, source, part, item, value, rank).

    Part ``pair`` has every other source of the language with the distance to
    it; part ``term`` has the ``top_terms`` terms that the source uses more than its
    language does, by what they add to the distance from it.  Ranks go from 1,
    the largest value first and equal ones by item.

    All sources that occur take part, also without any term.  Where no term is
    frequent enough all distances are 0.  An empty table gives an empty result.
    The output has one row per pair of sources of a language.
    """
    spark = documents.sparkSession
    stored = fresh_path(spark, "source_terms")
    count_terms(documents, text, lang, source, min_documents).write.parquet(stored)
    counts = spark.read.parquet(stored)
    used = counts.filter("term is not null")
    of_language = used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    languages = of_language.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_language = sources.groupBy("lang").agg(F.count("*").alias("n_sources")).join(languages, "lang", "left").fillna(0, ["n_terms", "lang_total"])
    sized = in_language.withColumn("blocks", F.greatest(F.ceil(F.col("n_terms") * F.col("n_sources") / BLOCK_SHARES), F.lit(1)).cast("int"))
    known = sources.join(sized, "lang")
    shared = used.join(known, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("n_terms")))

    blocks = shared.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", "share")
    defaults = known.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"),
                            _share(F.lit(0).cast("bigint"), F.col("total"), F.col("n_terms")).alias("share"))
    distances = blocks.unionAll(defaults).groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value bigint")
    pairs = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    terms = shared.join(of_language, ["lang", "term"]).withColumn("usual", usual).filter("share > usual").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).select(*columns).unionAll(
        top.withColumn("part", F.lit("term")).select(*columns))
