"""Quality rules for whole documents, in DataFrame functions only.

Two kinds of rule decide about a document.  Base rules read its shape: too few
words, or too many words inside repeated three-word windows.  The second rule
is a hashed n-gram log-likelihood ratio: word n-grams are hashed into a fixed
number of buckets, one multinomial over the buckets is estimated from trusted
texts and one from the whole raw corpus, and a document's score is the mean log
ratio of its n-grams.  Documents under a fixed threshold are rejected, always
the same ones.

The bucket table has a fixed size whatever the corpus size, so it travels as
one array held by a scalar subquery, and scoring needs no shuffle.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from lakeshore.llm.columns import bind, unused_name, whitespace_words

SYMBOLS = "[#*$%&|<>]"
N_BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_MEAN_LOG_RATIO = -0.5
#: N-grams in raw proportions that the target starts from.
PRIOR_GRAMS = 65_536


def ngrams(words: Column, order: int) -> Column:
    """Each window of ``order`` words as one string; a text of fewer words has the single window of all of them."""
    if order == 1:
        return words
    return bind(words, lambda ws: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(ws) - order + 1, F.lit(1))), lambda i: F.array_join(F.slice(ws, i, order), " ")))


def bucket_of(gram: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(n_buckets)).cast("int")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words that lie in a ``width``-word window found twice or more in the same text.

    Window hashes are 64 bits wide.  Only texts with a repeated window sort
    (hash, position) pairs, which puts equal windows side by side.
    """
    def window_hashes(ws: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(ws) - width), lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(width)]))

    def repeated_starts(pairs: Column) -> Column:
        marked = F.transform(pairs, lambda p, i: F.when(
            (p["h"] == F.get(pairs, i + 1)["h"]) | (p["h"] == F.get(pairs, i - 1)["h"]), p["at"]))
        return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(bind(pairs, repeated_starts), covered))

    return bind(words, lambda ws: F.when(F.size(ws) <= width, F.lit(0)).otherwise(bind(window_hashes(ws), count)))


def duplicate_lines(text: Column) -> Column:
    r"""Number of ``\n``-separated lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))


def count_grams(corpus: DataFrame, text: str, trusted: Column, order: int = 1, n_buckets: int = N_BUCKETS) -> DataFrame:
    """(bucket, raw, target): n-grams of all rows of ``corpus``, and of those that ``trusted`` marks."""
    grams = corpus.select(trusted.alias("trusted"), F.explode(ngrams(whitespace_words(F.col(text)), order)).alias("gram"))
    return grams.groupBy(bucket_of(F.col("gram"), n_buckets).alias("bucket")).agg(F.count("*").alias("raw"), F.count_if("trusted").alias("target"))


def count_grams_by_key(corpus: DataFrame, key: str, text: str, trusted_keys: DataFrame, order: int = 1, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Like :func:`count_grams`, with the trusted rows given by the keys in the one column of ``trusted_keys``.

    Texts never move: a document meets the keys as a list of bucket numbers.
    Both sides grow with the corpus, so neither is broadcast.
    """
    raw = count_grams(corpus, text, F.lit(False), order, n_buckets).drop("target")
    buckets = F.transform(ngrams(whitespace_words(F.col(text)), order), lambda gram: bucket_of(gram, n_buckets))
    keys = trusted_keys.toDF("key").filter("key is not null").distinct().hint("merge")
    good = corpus.select(F.col(key).alias("key"), buckets.alias("buckets")).filter("key is not null").join(keys, "key")
    return raw.join(good.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("target")), "bucket", "left")


def log_ratio_table(counts: DataFrame, n_buckets: int = N_BUCKETS, prior: float = PRIOR_GRAMS) -> DataFrame:
    """One row with ``log_ratios``: per bucket of ``counts``, log P(trusted) - log P(raw corpus).

    The target starts from ``prior`` n-grams in raw proportions, so few trusted
    texts leave every ratio near 0.  Without trusted text or without any text
    every ratio is 0.
    """
    every = counts.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    table = every.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("raw", F.lit(0)).alias("raw"), F.coalesce("target", F.lit(0)).alias("target"))
    row = table.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias("b"),
                    F.sum("raw").alias("n_raw"), F.sum("target").alias("n_target"))
    share = prior / (F.col("n_target") + prior)
    return row.select(F.transform("b", lambda b: F.when((F.col("n_target") == 0) | (b["raw"] == 0), F.lit(0.0)).otherwise(
        F.log(share + (1 - share) * (b["target"] / F.col("n_target")) / (b["raw"] / F.col("n_raw"))))).alias("log_ratios"))


def score_documents(documents: DataFrame, text: str, counts: DataFrame, order: int = 1, n_buckets: int = N_BUCKETS,
                    min_mean_log_ratio: float = MIN_MEAN_LOG_RATIO, prior: float = PRIOR_GRAMS) -> DataFrame:
    """``documents`` with a struct column ``quality`` of measures, score and verdicts.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``mean_log_ratio``, ``base_failed`` and ``kept``.

    Every row gets a verdict: NULL, empty and blank texts have zero counts and
    fail the base rules; repeated rows are judged alike; a column already named
    ``quality`` is replaced.  An empty table gives an empty result.

    ``counts`` are the n-grams of the corpus and of its trusted part, by
    :func:`count_grams` or :func:`count_grams_by_key` with the same ``order`` and ``n_buckets``.
    """
    ratios, judged = (unused_name(documents, n) for n in ("log_ratios", "judged"))
    table = log_ratio_table(counts, n_buckets, prior)
    body = F.coalesce(F.col(text), F.lit(""))

    def measure(ws: Column) -> Column:
        total = F.aggregate(ngrams(ws, order), F.lit(0.0), lambda s, g: s + F.get(F.col(ratios), bucket_of(g, n_buckets)))
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(F.regexp_replace(body, f"{SYMBOLS}+", ""))).cast("long").alias("n_symbols"),
            duplicate_lines(F.col(text)).cast("long").alias("n_dup_lines"),
            repeated_window_words(ws).cast("long").alias("n_repeat_words"),
            (total / F.greatest(F.size(ws) - order + 1, F.lit(1))).alias("mean_log_ratio"))

    def judge(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        return m.withField("base_failed", failed).withField("kept", ~failed & (m["mean_log_ratio"] >= min_mean_log_ratio))

    scored = documents.withColumn(ratios, table.scalar()).withColumn(judged, bind(bind(whitespace_words(F.col(text)), measure), judge))
    return scored.drop(ratios, "quality").withColumnRenamed(judged, "quality")
