"""Language-model scores from word and word-pair counts in a log-frequency Bloom filter.

The filter holds a count as its quantised logarithm q: the n-gram is stored q
times, together with each of the numbers 1 to q.  Reading a count means to ask for the
n-gram with 1, 2, 3 and so on until the filter says no, so a count costs a few
bits and no key is kept.  A token's probability after the word before it is

    (count(previous, token) + STRENGTH * P(token)) / (count(previous) + STRENGTH)

with P the add-one share of the token.  A text begins after the end of another,
so every token is also the context of exactly one.  The logarithm of a
text's probability is then a sum of terms that need one word's counts each.

Filter and vocabulary grow with the corpus.  They are cut into blocks by word,
and blocks are broadcast in passes of bounded size, each of which adds its
own terms for every text.  So any corpus fits, and the sum is the same for
any number of passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeshore.llm.shingles import mix, word_hashes
from lakeshore.llm.text_chunks import text_chunks
from lakeshore.llm.word_table import binary_rows
from lakeshore.session import fresh_path

STRENGTH = 100.0
#: Bits of the filter for every entry, and bits that an entry sets: fewer than one in a hundred other n-grams find theirs set.
BITS, PROBES = 16, 5
#: Smallest count of each quantised level, from 1.
LEVELS = np.unique(np.ceil(1.5 ** np.arange(100)).clip(max=2.0 ** 62)).astype(np.int64)
#: The count that a level stands for, from level 0.
COUNTS = np.concatenate([[0.0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2, LEVELS[-1:]])
#: Text that one block of the filter learns from, and vocabulary and filter of one pass, in bytes.
BLOCK_TEXT, PASS_BYTES = 1 << 23, 1 << 26
#: Words with at least this share of all tokens, so at most so many words, are known in every pass.
COMMON = 1 << 18
CHUNK_BYTES = 1 << 20
#: Logarithms are added up as whole multiples of 1 / UNITS, so a sum doesn't depend on the order of its terms.
UNITS = 1 << 36
END = np.uint64(0x9E3779B97F4A7C15)
_PREVIOUS, _STEP = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_LOW = np.uint64(0xFFFFFFFF)


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text followed by ``END``; hashes of the pairs that end there; tokens per text."""
    words, counts = word_hashes(texts)
    tokens = np.insert(words, np.cumsum(counts), END)
    return tokens, mix(np.roll(tokens, 1) * _PREVIOUS + tokens), counts + 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def entries(grams: np.ndarray, level: int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Of n-grams at a level, in filters of ``size`` words of 64 bits: the word of each, and the ``PROBES`` bits it sets there."""
    h = mix(grams + np.full(1, level, np.uint64) * _STEP)
    bits = np.zeros(len(h), np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << ((h >> np.uint64(32 + 6 * i)) & np.uint64(63))
    return (((h & _LOW) * np.asarray(size, np.uint64)) >> np.uint64(32)).astype(np.int64), bits


def filled_filter(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter, in words of 64 bits, that holds these n-grams with their quantised counts."""
    levels = np.searchsorted(LEVELS, counts, "right")
    filled = np.zeros(int(levels.sum()) * BITS // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        np.bitwise_or.at(filled, *entries(grams[levels >= level], level, len(filled)))
    return filled


def probed_counts(grams: np.ndarray, filters: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Count of each n-gram by the filter of ``size`` words that starts at word ``begin`` of ``filters``."""
    levels, asked = np.zeros(len(grams), np.int8), np.arange(len(grams))
    for level in range(1, len(LEVELS) + 1):
        word, bits = entries(grams, level, size)
        found = filters[begin + word] & bits == bits
        asked, grams, begin, size = asked[found], grams[found], begin[found], size[found]
        if not len(asked):
            break
        levels[asked] = level
    return COUNTS[levels]


def _places(tokens: np.ndarray, is_common: np.ndarray, pairs: np.ndarray, n_blocks: int) -> np.ndarray:
    """Block of each pair: that of its last word, or for a common word one of all blocks."""
    return (np.where(is_common, pairs, tokens) % np.uint64(n_blocks)).astype(np.int64)


def _packed(blocks: np.ndarray, keys: np.ndarray, counts: np.ndarray, words: bool) -> pa.RecordBatch:
    order = np.argsort(blocks, kind="stable")
    found, sizes = np.unique(blocks, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int64()), pa.array(np.full(len(found), words)), binary_rows(keys[order], sizes), binary_rows(counts[order].astype(np.int64), sizes)],
        ["block", "words", "keys", "counts"])


PACKED = "block bigint, words boolean, keys binary, counts binary"


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (b"".join(table.column(c).to_pylist()) for c in ("keys", "counts"))
    return summed(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64))


@dataclass
class FrequencyFilter:
    """A trained model: ``path`` has its blocks; ``common`` and ``common_counts`` the frequent words."""

    path: str
    n_blocks: int
    n_passes: int
    n_tokens: int
    n_words: int
    common: np.ndarray
    common_counts: np.ndarray


def train_frequency_filter(corpus: DataFrame, text: str, pass_bytes: int = PASS_BYTES) -> FrequencyFilter:
    """Counts all words and word pairs of ``corpus`` and stores them in the blocks of a filter.

    NULL, empty and blank texts have the end token alone.  An empty corpus gives
    a model without counts.
    """
    spark = corpus.sparkSession
    texts = corpus.select(F.col(text).alias("text"))
    n_blocks = max((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_TEXT, 1)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_chunks(batches, "text", CHUNK_BYTES):
            words, counts = np.unique(tokens_of(part)[0], return_counts=True)
            yield _packed(words % np.uint64(n_blocks), words, counts, words=True)

    def merge(table: pa.Table) -> pa.Table:
        words, counts = _unpacked(table)
        return pa.table({"block": table.column("block")[:1], "words": [True], "keys": [words.tobytes()], "counts": [counts.tobytes()],
                         "n_words": [len(words)], "n_tokens": [int(counts.sum())]})

    vocabulary = fresh_path(spark, "vocabulary")
    texts.mapInArrow(count_words, PACKED).groupBy("block").applyInArrow(merge, f"{PACKED}, n_words bigint, n_tokens bigint").write.parquet(vocabulary)
    words = spark.read.parquet(vocabulary)
    n_words, n_tokens = (int(n or 0) for n in words.agg(F.sum("n_words"), F.sum("n_tokens")).first())

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = _unpacked(pa.Table.from_batches([batch]))
            often = counts * COMMON >= n_tokens
            yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(counts[often])], ["word", "n"])

    known = words.select("keys", "counts").mapInArrow(frequent, "word bigint, n bigint").toArrow()
    common, common_counts = summed(np.asarray(known.column("word"), np.int64).view(np.uint64), np.asarray(known.column("n"), np.int64))
    shared = spark.sparkContext.broadcast(common)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_chunks(batches, "text", CHUNK_BYTES):
            tokens, pairs, _ = tokens_of(part)
            pairs, first, counts = np.unique(pairs, return_index=True, return_counts=True)
            yield _packed(_places(tokens[first], np.isin(tokens[first], shared.value), pairs, n_blocks), pairs, counts, words=False)

    def fill(table: pa.Table) -> pa.Table:
        words, counts = _unpacked(table.filter(table.column("words")))
        pairs, pair_counts = _unpacked(table.filter(pc.invert(table.column("words"))))
        bits = filled_filter(np.concatenate([words, pairs]), np.concatenate([counts, pair_counts]))
        return pa.table({"block": table.column("block")[:1], "keys": [words.tobytes()], "counts": [counts.tobytes()], "bits": [bits.tobytes()],
                         "size": [16 * len(words) + bits.nbytes]})

    path = fresh_path(spark, "frequency_filter")
    counted = texts.mapInArrow(count_pairs, PACKED).unionByName(words.select("block", "words", "keys", "counts"))
    counted.groupBy("block").applyInArrow(fill, "block bigint, keys binary, counts binary, bits binary, size bigint").write.parquet(path)
    size = spark.read.parquet(path).agg(F.sum("size")).first()[0] or 0
    return FrequencyFilter(path, n_blocks, max(-(-size // pass_bytes), 1), n_tokens, n_words, common, common_counts)


def _add_terms(texts: DataFrame, model: FrequencyFilter, number: int, stored: str) -> None:
    """Append to ``stored`` the terms of every text that need the blocks of one pass."""
    spark = texts.sparkSession
    loaded = spark.read.parquet(model.path).filter(F.col("block") % model.n_passes == number).drop("size").toArrow()
    words, counts = _unpacked(loaded)
    bits = loaded.column("bits").to_pylist()
    begins, sizes = np.zeros(-(-model.n_blocks // model.n_passes), np.int64), np.ones(-(-model.n_blocks // model.n_passes), np.int64)
    index = np.asarray(loaded.column("block"), np.int64) // model.n_passes
    lengths = np.array([len(b) // 8 for b in bits], np.int64)
    begins[index], sizes[index] = np.cumsum(lengths) - lengths, lengths
    shared = spark.sparkContext.broadcast((words, counts, np.frombuffer(b"".join(bits) or bytes(8), np.uint64), begins, sizes))
    del loaded, bits
    common, common_counts = model.common, COUNTS[np.searchsorted(LEVELS, model.common_counts, "right")]
    n_blocks, n_passes, total = model.n_blocks, model.n_passes, model.n_tokens + model.n_words + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, filters, begins, sizes = shared.value

        def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            if not len(keys):
                return np.zeros(len(wanted), values.dtype)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, values[at], 0)

        def probe(grams: np.ndarray, blocks: np.ndarray) -> np.ndarray:
            return probed_counts(grams, filters, begins[blocks // n_passes], sizes[blocks // n_passes])

        for part, texts in text_chunks(batches, "text", CHUNK_BYTES):
            tokens, pairs, lengths = tokens_of(texts)
            distinct, where = np.unique(tokens, return_inverse=True)
            block = (distinct % np.uint64(n_blocks)).astype(np.int64)
            here = block % n_passes == number
            exact, single = np.zeros(len(distinct), np.int64), look_up(common, common_counts, distinct)
            is_common = single > 0
            exact[here], single[here] = look_up(words, counts, distinct[here]), probe(distinct[here], block[here])
            base = np.where(here, np.log10((exact + 1) / total), 0)
            context = np.where(here, np.log10(single + STRENGTH), 0)

            place = _places(tokens, is_common[where], pairs, n_blocks)
            mine = np.flatnonzero(place % n_passes == number)
            value = -context[where]
            value[mine] += np.log10(probe(pairs[mine], place[mine]) + STRENGTH * (single[where[mine]] + 1) / total)

            begin = np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(v, begin) for v in ((exact > 0).astype(np.int64)[where], np.rint(base * UNITS).astype(np.int64)[where],
                                                        np.rint(value * UNITS).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_key"), pa.array(lengths, pa.int64()), *map(pa.array, sums)],
                                             ["id", "text_key", "n_tokens", "n_known", "base", "score"])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, text_key bigint, n_tokens bigint, n_known bigint, base bigint, score bigint"
    texts.mapInArrow(score, schema).write.mode("append").parquet(stored)
    shared.destroy()


def score_texts(documents: DataFrame, key: str, text: str, model: FrequencyFilter) -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every document.

    ``n_tokens`` counts words and the end, ``n_known`` those that the training
    corpus has.  ``base_score`` is the log10 probability by exact single counts
    with add-one smoothing, ``score`` that by the filter.

    NULL, empty and blank texts have the end alone.  Repeated rows, and rows
    without a key, each have their own result.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    stored = fresh_path(spark, "text_terms")
    for number in range(model.n_passes):
        _add_terms(texts, model, number, stored)
    rows = F.count("*") / model.n_passes
    wide = [(F.sum(F.col(c).cast("decimal(20,0)")) / rows).cast("decimal(20,0)").alias(c) for c in ("n_known", "base", "score")]
    totals = spark.read.parquet(stored).groupBy("id", "text_key").agg(F.first("n_tokens").alias("n_tokens"), rows.cast("int").alias("rows"), *wide)
    return totals.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "id", "n_tokens", F.col("n_known").cast("bigint").alias("n_known"), (F.col("base").cast("double") / UNITS).alias("base_score"),
        (F.col("score").cast("double") / UNITS).alias("score"))
