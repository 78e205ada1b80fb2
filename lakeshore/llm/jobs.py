"""Corpus jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text) lie in the folder as Parquet.  Tokenizer files
lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from lakeshore.llm import (bpe, decontamination, filter_audit, frequency_filter, language, licenses, near_duplicates, quality_rules, rule_ensemble,
                           sharding, source_terms, token_files, toxicity)
from lakeshore.llm.columns import id_bucket
from lakeshore.session import fresh_path, read_named, work_dir

#: Most labelled rows whose keys are broadcast to train on.
MAX_LABELLED = 200_000
SHARDS = [f"shard-{i:04d}" for i in range(256)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labels_by_document(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """(doc_id, label): one row per labelled document; of differing labels the larger counts."""
    labels = read_named(spark, folder, "labels").filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return labels.groupBy("doc_id").agg(F.max(label).alias(label))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a rule ensemble, trained on two thirds of the labels."""
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    stored = fresh_path(spark, "text_statistics")
    read_named(spark, folder, "documents").select("doc_id", rule_ensemble.text_statistics(F.col("text")).alias("statistics")).write.parquet(stored)
    measured = spark.read.parquet(stored)
    known = measured.filter(~held_out).join(labels_by_document(spark, folder, "quality"), "doc_id")
    score = rule_ensemble.fit_rule_ensemble(known, "statistics", "quality").score(F.col("statistics"))
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to a token table and reports each document as read back from it."""
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(read_named(spark, folder, "documents"), "doc_id", "text", tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, "text", read_named(spark, folder, "benchmark"))
    c = F.col("contamination")
    return found.select("doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"), F.size(c["items"]).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"), c["contaminated"].alias("contaminated"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every text and decodes it again, with digests of the ids and of the decoded text."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_texts(read_named(spark, folder, "documents").select("doc_id", "text"), "text", vocabulary).drop("text")
    return bpe.decode_ids(encoded, "ids", vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_by_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` with the ``quality`` struct of the quality rules; texts labelled good are the trusted ones."""
    good = read_named(spark, folder, "labels").filter("quality = 1").select("doc_id")
    return quality_rules.score_documents(documents, "text", quality_rules.count_grams_by_key(documents, "doc_id", "text", good))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = judged_by_rules(spark, read_named(spark, folder, "documents").select("doc_id", "text"), folder)
    return judged.select("doc_id", "quality.*")


def language_model(documents: DataFrame) -> language.LanguageModel:
    """Learned from four fifths of the documents with a known language."""
    return language.train_language_model(documents.filter(id_bucket(F.col("doc_id"), 5) != 0), "text", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text", "lang")
    labelled = language.identify_languages(documents, "text", language_model(documents))
    return labelled.select("doc_id", (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("language.predicted").alias("lang_pred"),
                           F.col("language.score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.

    Of the labelled documents to learn from, four in five feed the class models
    and the rest fit the curve from evidence to probability.
    """
    work_dir(spark)
    bucket = id_bucket(F.col("doc_id"), 4)
    sample = labels_by_document(spark, folder, "toxic").filter(bucket != 2).orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED)
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    known = documents.join(F.broadcast(sample), "doc_id", "left")
    for_curve = id_bucket(F.concat(F.lit("curve "), F.col("doc_id")), 5) == 0
    models = toxicity.train_backoff_models(known, "text", F.when(~for_curve, F.col("toxic") == 1))
    stored = fresh_path(spark, "toxicity_evidence")
    toxicity.measure_evidence(documents, "text", models, distinct_words=models.words).write.parquet(stored)
    measured = spark.read.parquet(stored)
    examples = measured.join(F.broadcast(sample), "doc_id").filter(for_curve).select("evidence", "toxic").toArrow()
    curve = toxicity.fit_curve(np.asarray(examples.column("evidence")), np.asarray(examples.column("toxic")) == 1)
    score = toxicity.probability(F.col("evidence"), curve)
    return measured.select("doc_id", (bucket == 2).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_named(spark, folder, "documents"), "doc_id", "text", min_percent=85)
    kept: Column = F.coalesce(F.col("id") == F.col("component_id"), F.col("representative"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", kept.alias("kept"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of every document, by its id, or by its text where it has none."""
    placed = sharding.assign_shards(read_named(spark, folder, "documents"), ["doc_id", "text"], SHARDS)
    return placed.select("doc_id", "source", "shard")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices that are a document's whole text or a run of its lines."""
    return licenses.scan_licenses(read_named(spark, folder, "documents"), "doc_id", "text")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, at each step of every order they can run in."""
    failures = filter_audit.text_failures(read_named(spark, folder, "documents"), "doc_id", "text", "lang").withColumnRenamed("id", "doc_id")
    for label in ("quality", "toxic"):
        failures = failures.join(labels_by_document(spark, folder, label), "doc_id", "left")
    watched = failures.select("part", "failed", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filter_orders(watched, "part", "failed", "ABCDE", ["good", "toxic"])


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a language model learned from six sevenths of them."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    model = frequency_filter.train_frequency_filter(documents.filter(F.coalesce(id_bucket(F.col("doc_id"), 7) != 2, F.lit(True))), "text")
    scores = frequency_filter.score_texts(documents, "doc_id", "text", model)
    return scores.select(F.col("id").alias("doc_id"), F.coalesce(id_bucket(F.col("id"), 7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabularies of the sources of each language differ."""
    return source_terms.source_divergence(read_named(spark, folder, "documents"), "text", "lang", "source")
