"""The corpus jobs and the pipeline on a folder of small tables made up for the tests.

The documents have NULLs in every column, an empty text, copies, repeated rows
and extra columns named like the columns that the stages add.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from lakeshore.llm import jobs

SCHEMA = "doc_id bigint, text string, lang string, source string, quality string, language int, contamination string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    words = {"en": ["the", "house", "river", "of", "and", "mountain", "light", "walk"], "de": ["der", "Haus", "Fluss", "von", "und", "Gebirge", "Licht", "gehen"]}
    made = [(i, " ".join(f"{w}{rng.choice(['', 's', 'en'])}" for w in rng.choices(words[lang], k=90)), lang, f"s{i % 3}") for i in range(60) for lang in ["en", "de"][i % 2:][:1]]
    made += [(100, made[0][1], "en", "s1"), (100, made[0][1], "en", "s1"), (101, None, None, None), (102, "", "en", "s1"), (None, made[1][1], None, "s2")]
    root = tmp_path_factory.mktemp("corpus")

    def store(name: str, rows: list, schema: str) -> None:
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    store("documents", [(*r, "own", 7, "own") for r in made], SCHEMA)
    store("labels", [(i, int(i % 5 != 0), int(i % 7 == 0)) for i in range(60)] + [(None, 1, 0), (3, None, None)], "doc_id bigint, quality int, toxic int")
    store("benchmark", [("b1", " ".join(made[4][1].split()[:30])), (None, None), ("b2", "")], "item_id string, text string")
    return str(root)


def test_pipeline_keeps_columns_and_one_of_each_copy(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {tuple(r[4:]) for r in kept.collect()} == {("own", 7, "own")}
    ids = [r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()]
    assert len(ids) == len(set(ids)) and not {4, 100, 101, 102, None} & set(ids)
    assert len(ids) >= 55


def test_empty_corpus_stays_empty(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


@pytest.mark.parametrize("job, columns", [
    (jobs.text_quality, "doc_id held_out score predicted"),
    (jobs.token_id_files, "doc_id start n_tokens ids_crc32"),
    (jobs.benchmark_contamination, "doc_id n_words n_hit n_items items_sha256 contaminated"),
    (jobs.bpe_round_trip, "doc_id n_tokens ids_sha256 decoded_sha256"),
    (jobs.document_languages, "doc_id held_out lang_pred score"),
    (jobs.document_toxicity, "doc_id held_out score predicted"),
    (jobs.near_duplicate_documents, "doc_id n_shingles component_id kept"),
    (jobs.document_shards, "doc_id source shard"),
    (jobs.document_likelihoods, "doc_id held_out n_tokens n_known train_tokens base_score score"),
])
def test_jobs_give_every_document_a_row(spark, folder, job, columns):
    result = job(spark, folder)
    assert result.columns == columns.split()
    assert result.count() == 65


def test_report_jobs(spark, folder):
    audit = jobs.filter_order_audit(spark, folder)
    assert audit.count() == 3 * 600 and audit.columns[-3:] == ["good_lost", "toxic_lost", "shapley"]
    assert jobs.source_vocabularies(spark, folder).filter("part = 'pair'").count() == 14
    assert jobs.license_notices(spark, folder).count() == 0
