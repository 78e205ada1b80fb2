"""Training-corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored
before the next stage reads it.  All but the last return the columns of
``documents``, extra ones and NULLs included; the last returns every remaining
document with its token ids.  Repeated rows are one document from the near
duplicates on, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from lakeshore.llm import bpe, decontamination, jobs, language, near_duplicates
from lakeshore.llm.columns import unused_name
from lakeshore.session import fresh_path, read_named

#: Least mean probability of the likeliest language at which a document stays.
MIN_LANGUAGE_SCORE = 0.3


def _kept(docs: DataFrame, column: str, judge: Callable[[DataFrame], DataFrame], rule: Column) -> DataFrame:
    """The rows of ``docs`` whose verdict, which ``judge`` adds as ``column``, passes ``rule``; a column of that name is kept."""
    spare = unused_name(docs, column)
    judged = judge(docs.withColumnRenamed(column, spare))
    return judged.filter(rule).drop(column).withColumnRenamed(spare, column).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; NULL, empty and short texts don't."""
    return _kept(docs, "quality", lambda d: jobs.judged_by_rules(spark, d, folder), F.col("quality.kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; all with a letter if no document tells a language to learn."""
    model = jobs.language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    sure = (F.col("language.predicted") != "und") & (F.col("language.score") >= MIN_LANGUAGE_SCORE)
    return _kept(docs, "language", lambda d: language.identify_languages(d, "text", model), sure)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, "doc_id", "text")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than one word in twenty repeats the benchmark."""
    benchmark = read_named(spark, folder, "benchmark")
    return _kept(docs, "contamination", lambda d: decontamination.find_benchmark_passages(d, "text", benchmark), ~F.col("contamination.contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them: (doc_id, source, lang, n_tokens, ids, round_trip)."""
    vocabulary = jobs.tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, "text", vocabulary), "ids", vocabulary)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "source", "lang", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``folder`` and returns the last one's result."""
    docs = read_named(spark, folder, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
