"""Toxicity of whole texts from two class-conditional Kneser-Ney models over the characters of words.

One model learns from toxic documents, one from ordinary ones.  Both back off
to the same shared model, whose counts come from every word of the corpus,
labelled or not, so an expression that is rare in both classes says nothing
about either.  A word's evidence is the difference of its two log-likelihoods,
a document's the mean over its words, and a logistic curve fitted on labelled
documents that the models haven't seen turns it into a probability.

Every distinct n-gram has its own counts, in Spark tables that grow with the
corpus.  They are joined to the n-grams of the distinct words.  What the words
that count as evidence are worth stays in a table too: documents are sifted with
a filter of fixed size for words that may be in it, and only those are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from lakeshore.llm.columns import unused_name
from lakeshore.llm.shingles import mix
from lakeshore.session import fresh_path

ORDER = 6
DISCOUNT = 0.75
#: Weight of the shared model against the counts of one class, in observations.
STRENGTH = 20
#: A word's log-likelihood ratio counts from here on: less is what a class's topics and languages explain.
MARGIN = 2.5
#: Characters that the lowest model takes as equally likely.
ALPHABET = 128
CLASSES = ("toxic", "ordinary")
BEGIN, END = 2, 3
NOT_LETTERS = r"[^\p{L}\p{M}]+"
PENDING_KEYS = 1 << 20
#: Log ratios are added up as whole multiples of 1 / UNITS, so a sum doesn't depend on the order of its terms.
UNITS = 1 << 32
#: The filter of telling words has 2 ** FILTER_BITS bits (8 MB), two of them for each word.  A fuller filter only lets more words through to the join.
FILTER_BITS = 26
#: Bits of one bitmap that Spark builds.
BITMAP = 1 << 15
#: Slots of the table of upper bounds (8 MB); the bounds are whole multiples of 1 / STEPS.
SLOTS, STEPS = 1 << 22, 1 << 10


@dataclass
class Grams:
    """The n-grams of a list of words: one line per length from 1 to ``ORDER``, one column per character.

    ``gram`` and ``context`` are 64-bit hashes; ``length`` is the longest n-gram
    that fits before each character within its word.
    """

    gram: np.ndarray
    context: np.ndarray
    length: np.ndarray
    word: np.ndarray


def word_grams(words: list[str]) -> Grams:
    text = "".join(f"{chr(BEGIN)}{w}{chr(END)}" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    word = np.cumsum(codes == BEGIN) - 1
    inside = np.arange(len(codes)) - np.flatnonzero(codes == BEGIN)[word]
    predicted = inside > 0
    history, grams, contexts = np.full(len(codes), 1, np.uint64), [], []
    for _ in range(ORDER):
        here = mix(history * np.uint64(0x9E3779B97F4A7C15) + codes)
        grams.append(here[predicted].view(np.int64))
        contexts.append(history[predicted].view(np.int64))
        history = np.concatenate([np.ones(1, np.uint64), here[:-1]])
    return Grams(np.stack(grams), np.stack(contexts), np.minimum(inside[predicted] + 1, ORDER), word[predicted])


@dataclass
class BackoffModels:
    """Counts of n-grams and of their contexts, for both classes and for the shared backoff, and the distinct words behind them."""

    grams: DataFrame
    contexts: DataFrame
    words: DataFrame


def _smoothed(kind: str, lower: Column) -> Column:
    strength = 0 if kind == "shared" else STRENGTH
    total = F.col(f"{kind}_total") + strength
    seen = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) + (F.col(f"{kind}_followers") * DISCOUNT + strength) * lower
    return F.when(total > 0, seen / total).otherwise(lower)


def letter_words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_LETTERS)


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, context, lower, size, toxic, ordinary, shared) sums of a partition's distinct words; ``lower`` is the n-gram without its first character."""
    def summed(keys: np.ndarray, contexts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        distinct, first = np.unique(keys[order], return_index=True)
        return distinct, contexts[order][first], np.add.reduceat(values[order], first) if len(first) else values

    def rows(keys: np.ndarray, contexts: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, (keys, *contexts.T, *values.T))), ["gram", "context", "lower", "size", *CLASSES, "shared"])

    none = np.empty(0, np.int64), np.empty((0, 3), np.int64), np.empty((0, 3), np.int64)
    pending = none
    for batch in batches:
        g = word_grams(batch.column("word").to_pylist())
        classes = np.stack([np.asarray(batch.column(c)) for c in CLASSES], 1)[g.word]
        for k in range(ORDER):
            own = np.where((g.length == k + 1)[:, None], classes, 0)
            used = k < g.length
            parts = np.column_stack([g.context[k][used], g.gram[max(k - 1, 0)][used], np.full(used.sum(), k + 1)])
            more = summed(g.gram[k][used], parts, np.column_stack([own, used])[used].astype(np.int64))
            pending = tuple(np.concatenate(both) for both in zip(pending, more, strict=True))
        if len(pending[0]) > PENDING_KEYS:
            pending = summed(*pending)
            if len(pending[0]) > PENDING_KEYS // 2:
                yield rows(*pending)
                pending = none
    if len(pending[0]):
        yield rows(*summed(*pending))


def _distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, context, lower, size) of the n-grams of each batch of words; ``lower`` is the n-gram without its first character."""
    for batch in batches:
        g = word_grams(batch.column("word").to_pylist())
        for k in range(ORDER):
            grams, first = np.unique(g.gram[k][k < g.length], return_index=True)
            at = np.flatnonzero(k < g.length)[first]
            columns = grams, g.context[k][at], g.gram[max(k - 1, 0)][at], np.full(len(at), k + 1, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "context", "lower", "size"])


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def train_backoff_models(documents: DataFrame, text: str, toxic: Column) -> BackoffModels:
    """Counts over every word of ``documents``.

    ``toxic`` is true or false for labelled rows and NULL for the others, which
    only feed the shared counts.  Those count an n-gram once for each distinct
    word that has it, so frequent words don't drown the rest.
    """
    words = documents.select(toxic.alias("toxic"), F.explode(letter_words(F.col(text))).alias("word")).filter("word != ''")
    counts = _stored(words.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("ordinary")), "word_counts")
    kinds = [*CLASSES, "shared"]
    rows = counts.mapInArrow(_gram_rows, "gram bigint, context bigint, lower bigint, size bigint, toxic bigint, ordinary bigint, shared bigint")
    grams = _stored(rows.groupBy("gram").agg(*[F.first(c).alias(c) for c in ("context", "lower", "size")], *[F.sum(k).alias(k) for k in kinds]), "gram_counts")
    contexts = grams.groupBy("context").agg(*[F.sum(k).alias(f"{k}_total") for k in kinds], *[F.count_if(F.col(k) > 0).alias(f"{k}_followers") for k in kinds])
    return BackoffModels(grams, contexts, counts.select("word"))


def ratio_bounds(ratios: DataFrame) -> np.ndarray:
    """An upper bound of ``ratio`` for each slot of ``gram``: the largest of all n-grams that share it."""
    bound = F.ceil(F.max("ratio") / (UNITS // STEPS)).cast("smallint")
    found = ratios.groupBy(F.col("gram").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).agg(bound.alias("bound")).toArrow()
    bounds = np.zeros(SLOTS, np.int16)
    bounds[np.asarray(found.column("slot"))] = np.asarray(found.column("bound"))
    return bounds


def telling_words(words: DataFrame, models: BackoffModels, margin: float = MARGIN) -> DataFrame:
    """Those of the distinct ``words`` whose log P(word | toxic) - log P(word | ordinary) exceeds ``margin``.

    Columns: ``id``, the word's ``xxhash64``, and ``excess``, by how much, in
    whole multiples of 1 / ``UNITS``.  The n-grams of ``models.words`` all have
    counts, so these need no table of their own.
    """
    needed = models.grams
    if words is not models.words:
        distinct = words.mapInArrow(_distinct_grams, "gram bigint, context bigint, lower bigint, size int").dropDuplicates(["gram"])
        needed = distinct.join(models.grams.drop("context", "lower", "size"), "gram", "left")
    counted = _stored(needed.join(models.contexts, "context", "left").drop("context").fillna(0), "gram_contexts")
    levels: list[DataFrame] = []
    for size in range(1, ORDER + 1):
        level = counted.filter(F.col("size") == size)
        if levels:
            level = level.join(levels[-1].select(F.col("gram").alias("lower"), F.col("p").alias("lower_p")), "lower")
        else:
            level = level.withColumn("lower_p", F.lit(1 / ALPHABET))
        level = level.withColumn("p", _smoothed("shared", F.col("lower_p")))
        toxic, ordinary = (_smoothed(c, F.col("p")) for c in CLASSES)
        ratio = F.round((F.log(toxic) - F.log(ordinary)) * UNITS).cast("bigint")
        levels.append(_stored(level.select("gram", "p", ratio.alias("ratio")), "gram_ratios"))
    ratios = reduce(DataFrame.unionAll, levels).select("gram", "ratio")
    bounds = words.sparkSession.sparkContext.broadcast(ratio_bounds(ratios))

    def longest_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, gram): the longest n-gram before each character of each word that may exceed the margin."""
        for batch in batches:
            g = word_grams(batch.column("word").to_pylist())
            top = g.gram[g.length - 1, np.arange(len(g.word))]
            possible = np.bincount(g.word, bounds.value[top & (SLOTS - 1)], batch.num_rows) > margin * STEPS
            kept = possible[g.word]
            yield pa.RecordBatch.from_arrays([pa.array(np.asarray(batch.column("id"))[g.word[kept]]), pa.array(top[kept])], ["id", "gram"])

    longest = words.select(F.xxhash64("word").alias("id"), "word").mapInArrow(longest_grams, "id bigint, gram bigint")
    return longest.join(ratios, "gram").groupBy("id").agg((F.sum("ratio") - int(margin * UNITS)).alias("excess")).filter("excess > 0")


def id_filter(ids: DataFrame) -> np.ndarray:
    """A Bloom filter over the column ``id`` as bytes; its size doesn't depend on the number of ids."""
    slots = F.array(*[F.shiftrightunsigned("id", at).bitwiseAND((1 << FILTER_BITS) - 1) for at in (0, FILTER_BITS)])
    marked = ids.select(F.explode(slots).alias("slot")).groupBy(F.floor(F.col("slot") / BITMAP).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITMAP).alias("bits")).toArrow()
    bits = np.zeros(((1 << FILTER_BITS) // BITMAP, BITMAP // 8), np.uint8)
    for part, marks in zip(*(c.to_pylist() for c in marked.columns), strict=True):
        bits[part] = np.frombuffer(marks, np.uint8)
    return bits.ravel()


def maybe_in(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id may be in the filter: true for all that are, and for few others."""
    found = np.ones(len(ids), bool)
    for at in (0, FILTER_BITS):
        slots = (ids.view(np.uint64) >> np.uint64(at)) & np.uint64((1 << FILTER_BITS) - 1)
        found &= (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def measure_evidence(documents: DataFrame, text: str, models: BackoffModels, evidence: str = "evidence",
                     margin: float = MARGIN, distinct_words: DataFrame | None = None) -> DataFrame:
    """``documents`` without ``text`` but with ``evidence``: the mean over the text's words of what their log-likelihood ratio exceeds ``margin`` by.

    NULL, empty and letterless texts have evidence 0.  A column already named ``evidence`` is replaced.
    ``distinct_words`` (word) saves a pass where all words of ``documents`` are known, as after training on them.
    """
    words, count, row, total = (unused_name(documents, n) for n in ("words", "n_words", "row", "total"))
    if distinct_words is None:
        distinct_words = documents.select(F.explode(letter_words(F.col(text))).alias("word")).filter("word != ''").distinct()
    telling = _stored(telling_words(distinct_words, models, margin), "telling_words")
    shared = documents.sparkSession.sparkContext.broadcast(id_filter(telling))
    others = documents.drop(text, evidence).columns
    ids = F.transform(F.filter(letter_words(F.col(text)), lambda w: w != ""), lambda w: F.xxhash64(w))
    source = documents.select(*others, ids.alias(words))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(words)
            column = batch.column(at)
            lengths = np.asarray(column.value_lengths(), np.int64)
            every = np.asarray(column.flatten(), np.int64)
            found = maybe_in(shared.value, every)
            ends = np.append(0, np.cumsum(found))[np.append(0, np.cumsum(lengths))]
            likely = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(every[found]))
            yield batch.set_column(at, words, likely).append_column(count, pa.array(lengths))

    sifted = source.mapInArrow(sift, source.withColumn(count, F.lit(0).cast("bigint")).schema)
    sifted = _stored(sifted.withColumn(row, F.monotonically_increasing_id()), "likely_words")
    sums = sifted.select(row, F.explode(words).alias("id")).join(telling, "id").groupBy(row).agg(F.sum("excess").alias(total))
    mean = F.coalesce(total, F.lit(0)) / UNITS / F.greatest(count, F.lit(1))
    return sifted.join(sums, row, "left").select(*others, mean.alias(evidence))


def scale(evidence: np.ndarray | Column) -> np.ndarray | Column:
    """Evidence on a log scale, level below the least that a text with a toxic word has."""
    return (F if isinstance(evidence, Column) else np).log(evidence + 0.01)


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, rounds: int = 60) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best tells ``toxic`` from ``evidence``, lightly regularised (Newton's method).

    Without examples of both classes the slope is 0 and the offset is the log odds of what there is.
    """
    x = np.column_stack([scale(evidence), np.ones(len(evidence))])
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return 0.0, float(np.log(share / (1 - share)))
    spread = x[:, 0].std() or 1.0
    x[:, 0] /= spread
    w, ridge = np.zeros(2), np.diag([1e-2, 1e-4])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
        w += np.clip(step, -5, 5)
    return float(w[0] / spread), float(w[1])


def probability(evidence: Column, curve: tuple[float, float]) -> Column:
    return 1 / (1 + F.exp(-(scale(evidence) * F.lit(curve[0]) + F.lit(curve[1]))))
