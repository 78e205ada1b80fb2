"""Find benchmark passages inside training documents.

Words are maximal runs of ASCII letters and digits and of non-ASCII characters,
ASCII letters in lower case.  A benchmark item is cut into windows of
``width`` consecutive words (an item of fewer words is one window), and every
document word inside an occurrence of a window counts as hit.

Each Arrow batch of documents is one shard with an FM-index of its own.  The
index's alphabet is the benchmark's vocabulary: any other word can't be part of
a window, so the shard keeps only the stretches of known words that are long
enough to hold one, parted by a separator.  All windows are searched backwards
at once, occurrences are located from sampled positions, and overlapping ones
merge into spans.

The benchmark travels in blocks of at most ``block_words`` words, each searched
in a pass of its own, so broadcasts stay bounded however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeshore.llm.arrow_memory import releasing
from lakeshore.llm.columns import unused_name
from lakeshore.llm.fm_index import FmIndex

WIDTH = 13
BLOCK_WORDS = 2_000_000
SEPARATOR = 1
#: Bytes of words as they are compared; every other byte becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Phrases:
    """The windows of a block of benchmark items, as matrices of word numbers by window length."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], width: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, item_words in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + SEPARATOR + 1) for w in item_words]
            length = min(width, len(ids))
            for i in range(len(ids) - length + 1):
                owners = windows.setdefault(length, {}).setdefault(tuple(ids[i:i + length]), set())
                if item is not None:
                    owners.add(item)
        self.shortest = min(windows, default=0)
        self.by_length = {n: (np.array(list(w), np.int64), list(w.values())) for n, w in windows.items()}


def shard_hits(texts: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """(document, first word, end word, items) arrays of all window occurrences in one shard."""
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    get = phrases.numbers.get
    known = np.fromiter((get(w, 0) for t in texts for w in t), np.int64, int(lengths.sum()))
    breaks = np.zeros(len(known) + 1, bool)
    breaks[starts[lengths > 0]] = True
    inside = known > 0
    begins = np.flatnonzero(inside & (breaks[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (np.append(breaks[1:-1], True) | ~np.append(inside[1:], False))) + 1 if len(known) else begins
    long_enough = ends - begins >= phrases.shortest
    begins, ends = begins[long_enough], ends[long_enough]
    if not len(begins):
        return np.empty((0, 3), np.int64), np.empty(0, np.int64), []
    sizes = ends - begins + 1  # a separator follows each stretch
    offsets = np.cumsum(sizes) - sizes
    source = np.arange(sizes.sum()) - np.repeat(offsets, sizes) + np.repeat(begins, sizes)
    symbols = known[np.minimum(source, len(known) - 1)]
    symbols[offsets + sizes - 1] = SEPARATOR
    index = FmIndex(symbols)
    hits, owners, sets = [], [], []
    for length, (matrix, items) in phrases.by_length.items():
        window, position = index.locate(*index.rows(matrix))
        first = source[position]
        document = np.searchsorted(starts, first, "right") - 1
        hits.append(np.stack([document, first - starts[document], first - starts[document] + length], 1))
        owners.append(window + len(sets))
        sets += items
    return np.concatenate(hits), np.concatenate(owners), sets


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _search_pass(documents: DataFrame, text: str, found: str, phrases: Phrases) -> DataFrame:
    """Adds what one block of phrases finds to the ``found`` column."""
    shared = documents.sparkSession.sparkContext.broadcast(phrases)
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [words(t) for t in batch.column(text).to_pylist()]
            hits, owners, sets = shard_hits(texts, shared.value)
            before = batch.column(found).to_pylist()
            spans = {}
            items: dict[int, set[str]] = {}
            order = np.lexsort((hits[:, 1], hits[:, 0]))
            for (document, first, end), owner in zip(hits[order].tolist(), owners[order].tolist(), strict=True):
                spans.setdefault(document, []).append((first, end))
                items.setdefault(document, set()).update(sets[owner])
            rows = []
            for i, (t, b) in enumerate(zip(texts, before, strict=True)):
                merged = merge_spans([(s["first"], s["end"]) for s in b["spans"]] + spans.get(i, []))
                rows.append({"n_words": len(t), "spans": [{"first": s, "end": e} for s, e in merged],
                             "items": sorted({*b["items"], *items.get(i, ())})})
            at = batch.schema.get_field_index(found)
            yield batch.set_column(at, pa.field(found, kind), pa.array(rows, kind))

    return documents.mapInArrow(releasing(search), documents.schema)


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Benchmark items with their words, in blocks of at most ``block_words`` words (or one longer item)."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).toLocalIterator():
        item_words = words(row["text"])
        if item_words:
            if block and size + len(item_words) > block_words:
                yield block
                block, size = [], 0
            block.append((row["item"], item_words))
            size += len(item_words)
    yield block


def find_benchmark_passages(documents: DataFrame, text: str, benchmark: DataFrame, item: str = "item_id", item_text: str = "text",
                            width: int = WIDTH, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` with a struct column ``contamination``.

    Fields: ``n_words``; ``spans``, the merged stretches of hit words as
    half-open word positions; ``n_hit``, their total length; ``items``, the
    sorted distinct ids of items with an occurring window; ``contaminated``,
    true when at least one word in twenty is hit.

    NULL, empty and wordless texts have no words and are never contaminated.
    Repeated rows are judged alike.  Items without words find nothing; hits of
    an item without an id count, though no id is listed.  A column already
    named ``contamination`` is replaced, and empty tables give empty results.
    """
    found = unused_name(documents, "found")
    none = F.struct(F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<struct<first:int,end:int>>").alias("spans"),
                    F.array().cast("array<string>").alias("items"))
    marked = documents.withColumn(found, none)
    marked = marked.to(StructType.fromDDL(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema)))
    for block in benchmark_blocks(benchmark, item, item_text, block_words):
        marked = _search_pass(marked, text, found, Phrases(block, width))
    n_hit = F.aggregate(F.col(found)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    verdict = F.col(found).withField("n_hit", n_hit).withField("contaminated", (n_hit > 0) & (20 * n_hit >= F.col(found)["n_words"]))
    return marked.withColumn("contamination", verdict).drop(found)
