"""Corpus operators on small rows made up for the tests, against brute force, exact round trips or held-out accuracy.

``odd_documents`` has NULLs in every column, empty and very long texts, repeated rows and an extra column.
"""

from __future__ import annotations

import os
import re
import textwrap
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakeshore.llm import (bpe, decontamination, elias_fano, language, licenses, near_duplicates, quality_rules, rule_ensemble, sharding,
                           token_files, toxicity, word_table)
from lakeshore.llm.arrow_memory import releasing
from lakeshore.llm.byte_gru import ByteGru
from lakeshore.llm.components import connected_components
from lakeshore.llm.fm_index import FmIndex
from lakeshore.session import fresh_path

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
BASE = [f"w{i}" for i in range(120)]
SCHEMA = "doc_id bigint, text string, quality string, words string"


@pytest.fixture(scope="module")
def odd_documents(spark):
    near = BASE[:60] + ["changed"] + BASE[61:]
    rows = [(1, " ".join(BASE)), (2, " ".join(near)), (3, " ".join(BASE).upper().replace(" ", " \n")), (3, " ".join(BASE).upper().replace(" ", " \n")),
            (4, None), (5, ""), (6, " \t\n"), (None, " ".join(BASE[::-1])), (None, " ".join(BASE)), (7, "short text"), (8, "Short  text"),
            (9, "It's É a<|endoftext|>b  \n c!'s ΑΣ. 'the' x1y2 　z é —. <|startoftext|>"), (10, " ".join(f"long{i % 9000}" for i in range(60_000))),
            (11, "same line\nsame line\n \n\nsame line\n### |")]
    return spark.createDataFrame([(i, t, None, "extra") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_brute_force(odd_documents):
    got = quality_rules.score_documents(odd_documents, "text", quality_rules.count_grams(odd_documents, "text", F.lit(False))).select("text", "quality.*").collect()
    assert len(got) == odd_documents.count()
    for row in got:
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows: dict[tuple, list[int]] = {}
        for i in range(len(words) - 2):
            windows.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_ratio_rejects_text_unlike_the_trusted(spark):
    good = [(i, " ".join(np.random.default_rng(i).choice(BASE, 80))) for i in range(40)]
    bad = [(100 + i, " ".join(f"{w}%%{i}" for w in BASE[:80])) for i in range(5)]
    table = spark.createDataFrame(good + bad, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(None, 1)], "doc_id bigint, quality int")
    counts = quality_rules.count_grams_by_key(table, "doc_id", "text", labels.select("doc_id"))
    marked = table.select("text", F.coalesce(F.col("doc_id") < 20, F.lit(False)).alias("good"))
    assert sorted(counts.fillna(0).collect()) == sorted(quality_rules.count_grams(marked, "text", F.col("good")).collect())
    kept = {r["doc_id"] for r in quality_rules.score_documents(table, "text", counts, prior=100).filter("quality.kept").collect()}
    assert kept == {i for i, _ in good}


def test_fm_index_finds_every_occurrence():
    text = np.random.default_rng(0).integers(1, 4, 300)
    index = FmIndex(text)
    phrases = np.array([[1, 2, 3], [2, 2, 2], [3, 1, 9], [1, 1, 1]])
    found = sorted(zip(*(a.tolist() for a in index.locate(*index.rows(phrases))), strict=True))
    assert found == [(p, i) for p, phrase in enumerate(phrases) for i in range(298) if (text[i:i + 3] == phrase).all()]


@pytest.mark.parametrize("block_words", [5, 1000])
def test_benchmark_passages_match_brute_force(spark, odd_documents, block_words):
    items = [(1, " ".join(BASE[5:25])), (2, "TEXT,short"), (2, "text short"), (3, None), (None, " ".join(BASE[40:60])), (4, "short: text"), (5, "!?")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    found = decontamination.find_benchmark_passages(odd_documents, "text", benchmark, block_words=block_words).select("text", "contamination.*")
    for row in found.collect():
        own, hit, ids = words(row["text"]), set(), set()
        for item, text in items:
            phrase = words(text)
            n = min(13, len(phrase))
            for k in range(len(phrase) - n + 1 if phrase else 0):
                for i in range(len(own) - n + 1):
                    if own[i:i + n] == phrase[k:k + n]:
                        hit.update(range(i, i + n))
                        ids |= {str(item)} - {"None"}
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(ids))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))


@pytest.mark.parametrize(("percent", "chosen"), [(80, {}), (85, {"min_percent": 85})])
def test_near_duplicates_match_brute_force(spark, odd_documents, percent, chosen):
    rng = np.random.default_rng(5)
    copies = []
    for i in range(40):
        text = list(BASE)
        for k in rng.choice(len(text), rng.integers(0, 5), replace=False):
            text[k] = f"x{rng.integers(99)}"
        copies.append((100 + i, " ".join(text), None, None))
    documents = odd_documents.unionAll(spark.createDataFrame(copies, SCHEMA))
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    edges = [(a, b) for a, b in combinations(range(len(rows)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = list(range(len(rows)))
    for _ in rows:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    expected = []
    for i, (key, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
        expected.append((key, len(sets[i]), min(ids, default=None)))
    got = near_duplicates.near_duplicate_groups(documents, "doc_id", "text", **chosen).select("id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    kept = near_duplicates.drop_near_duplicates(documents, "doc_id", "text", **chosen)
    assert kept.columns == documents.columns
    assert kept.count() == len({root[i] for i in range(len(rows)) if sets[i]}) + 3  # the three texts without words


def test_texts_over_four_fifths_alike_are_near_duplicates(spark):
    other = BASE[:40] + ["changed"] + BASE[41:80] + ["changed"] + BASE[81:]  # 106 of 126 shingles in common
    pair = spark.createDataFrame([(1, " ".join(BASE)), (2, " ".join(other))], "doc_id bigint, text string")
    assert near_duplicates.drop_near_duplicates(pair, "doc_id", "text").count() == 1
    assert near_duplicates.drop_near_duplicates(pair, "doc_id", "text", min_percent=85).count() == 2


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (90, 90), (None, 3)], "u bigint, v bigint")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(51)} | {(90, 80), (80, 80)}


def test_component_rounds_are_stored_in_few_files(spark, monkeypatch):
    stored = []

    def checkpoint(frame, *args, original=type(spark.range(0)).checkpoint):
        stored.append(original(frame, *args))
        return stored[-1]

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint)
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = {tuple(r) for r in connected_components(spark.range(20).selectExpr("id + 1 as u", "id as v")).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {(i, 0) for i in range(21)}
    assert len(stored) > 2 and max(s.rdd.getNumPartitions() for s in stored[1:]) <= spark.sparkContext.defaultParallelism


def test_freed_arrow_memory_leaves_the_worker():
    def held() -> int:
        with open("/proc/self/status") as status:
            return int(re.search(r"RssAnon:\s+(\d+)", status.read())[1]) // 1024

    def work(batches):
        for batch in batches:
            parts = [pa.array(np.ones(1 << 14)).take(pa.array(np.arange(1 << 14))) for _ in range(2000)]
            del parts
            yield batch

    before = held()
    assert len(list(releasing(work)(iter([pa.record_batch({"n": [1]})])))) == 1
    assert held() - before < 60


def test_bpe_matches_the_tokenizer_and_round_trips(odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in bpe.decode_ids(bpe.encode_texts(odd_documents, "text", path), "ids", path).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_token_files_match_the_tokenizer(spark, odd_documents, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, stored = Tokenizer.from_file(path), fresh_path(spark, "tokens")
    token_files.write_token_files(odd_documents, "doc_id", "text", path, stored, block_ids=100)
    got = sorted(map(tuple, token_files.read_token_files(spark, stored).collect()), key=lambda r: r[1])
    rows = sorted(((r["doc_id"], r["text"] or "") for r in odd_documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    start = 0
    for (key, at, ids), (doc_id, text) in zip(got, rows, strict=True):
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (key, at, np.frombuffer(ids, "<u4").tolist()) == (doc_id, start, expected)
        start += len(expected)
    empty = fresh_path(spark, "tokens")
    token_files.write_token_files(no_documents, "doc_id", "text", path, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 1000, 10**9], np.cumsum(np.random.default_rng(1).integers(0, 900, 500)).tolist()])
def test_elias_fano_round_trip(values):
    code = elias_fano.encode(np.array(values, np.int64))
    assert elias_fano.decode(code).tolist() == values
    assert [elias_fano.select(code, i) for i in range(len(values))] == values


def test_gru_gradients_match_differences():
    network, rng = ByteGru(3, 4), np.random.default_rng(0)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    batch = rng.integers(0, 256, (5, 9), dtype=np.uint8), np.array([9, 9, 4, 1, 7]), np.array([0, 1, 2, 1, 0])
    gradient = network.gradients(*batch)[1]
    for name, weight in network.weights.items():
        place = np.unravel_index(np.abs(gradient[name]).argmax(), weight.shape)
        weight[place] += 1e-3
        above = network.gradients(*batch)[0]
        weight[place] -= 2e-3
        assert (above - network.gradients(*batch)[0]) / 2e-3 == pytest.approx(gradient[name][place], rel=1e-2)
        weight[place] += 1e-3


def test_language_of_unseen_texts(spark, odd_documents, no_documents):
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ber"]}  # made-up languages
    rng = np.random.default_rng(2)
    rows = [(i, " ".join("".join(rng.choice(syllables[k], 3)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train_language_model(table.filter("doc_id < 80"), "text", "lang")
    got = language.identify_languages(table.filter("doc_id >= 80"), "text", model).collect()
    assert all(r["language"]["predicted"] == r["lang"] for r in got)
    odd = language.identify_languages(odd_documents, "text", model).select("doc_id", "language.*").collect()
    assert {r["doc_id"] for r in odd if r["predicted"] == "und"} == {4, 5, 6}
    unknown = language.train_language_model(no_documents, "text", "quality")
    assert {r["language"]["predicted"] for r in language.identify_languages(odd_documents, "text", unknown).collect()} == {"und"}


def test_copies_take_one_place_in_the_language_sample(spark):
    rows = [("the same text", "aa")] * 500 + [(f"text {i}", "aa") for i in range(30)]
    table = spark.createDataFrame(rows, "text string, lang string").repartition(8)
    sample = [r["excerpt"] for r in language.training_sample(table, "text", "lang", 31).collect()]
    assert sorted(sample) == sorted({t for t, _ in rows})


def test_documents_stay_where_no_language_can_be_learned(spark):
    table = spark.createDataFrame([(1, "some text", None), (2, "других слов", None), (3, "12 !", None), (4, None, None)], "doc_id bigint, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == {1, 2}


def test_toxicity_of_unseen_texts(spark, odd_documents, no_documents):
    rng = np.random.default_rng(3)  # "grolk" is a made-up insult
    rows = [(i, " ".join([*rng.choice(BASE, 40), *(["grolk"] if i % 4 == 0 else [])]).replace("w", "word "), i % 4 == 0) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean")
    models = toxicity.train_backoff_models(table, "text", F.when(F.col("doc_id") < 120, F.col("toxic")))
    got = toxicity.measure_evidence(table, "text", models).filter("doc_id >= 120").toPandas()
    assert got[got.toxic].evidence.min() > got[~got.toxic].evidence.max()
    curve = toxicity.fit_curve(got.evidence.to_numpy(), got.toxic.to_numpy())
    scored = toxicity.measure_evidence(odd_documents, "text", models).select(toxicity.probability(F.col("evidence"), curve).alias("p")).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r["p"] <= 1 for r in scored)
    untrained = toxicity.train_backoff_models(no_documents, "text", F.lit(None).cast("boolean"))
    assert {r["evidence"] for r in toxicity.measure_evidence(odd_documents, "text", untrained).collect()} == {0.0}


def test_toxic_words_count_among_millions_of_ngrams(spark):
    rng = np.random.default_rng(6)  # all words are random letters, made up for the test
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    ordinary = ["".join(w) for w in rng.choice(letters, (60_000, 10))]
    toxic = ["".join(w) for w in rng.choice(letters, (40, 6))]
    rows = [(i, " ".join(ordinary[i::300] * 20), False) for i in range(300)] + [(1000 + i, f"{w} " * 10, True) for i, w in enumerate(toxic)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean").repartition(8)
    found = toxicity.measure_evidence(table, "text", toxicity.train_backoff_models(table, "text", F.col("toxic"))).filter("evidence > 0")
    assert {r["doc_id"] for r in found.collect()} == set(range(1000, 1040))


def test_filter_of_words_finds_all_its_ids(spark):
    rng = np.random.default_rng(8)
    ids = rng.integers(-2**63, 2**63 - 1, 20_000)
    bits = toxicity.id_filter(spark.createDataFrame([(int(i),) for i in ids[:10_000]], "id bigint"))
    found = toxicity.maybe_in(bits, ids)
    assert found[:10_000].all() and found[10_000:].mean() < 0.01
    assert not toxicity.maybe_in(toxicity.id_filter(spark.createDataFrame([], "id bigint")), ids).any()


def test_ratio_bounds_are_never_too_low(spark):
    rows = [(5, 7), (5 + toxicity.SLOTS, -toxicity.UNITS), (-1, 3 * toxicity.UNITS), (9, -toxicity.UNITS)]
    bounds = toxicity.ratio_bounds(spark.createDataFrame(rows, "gram bigint, ratio bigint"))
    assert (bounds[5], bounds[-1], bounds[9], bounds[6]) == (1, 3 * toxicity.STEPS, -toxicity.STEPS, 0)


def test_ids_of_words_in_parts(monkeypatch):
    rows = pa.array([["a", "bb", "a"], None, [], ["ccc"] * 5, ["bb", ""]], pa.list_(pa.string()))
    for part in (1, 2, 3, 100):
        monkeypatch.setattr(word_table, "PART_WORDS", part)
        ids, counts = word_table.joined_ids(rows, lambda w: [len(w)] * len(w))
        assert (ids.tolist(), counts.tolist()) == ([1, 2, 2, 1, *[3] * 15, 2, 2], [4, 0, 0, 15, 2])


def test_each_distinct_word_is_encoded_once(monkeypatch):
    monkeypatch.setattr(word_table, "PART_WORDS", 2)
    encoded = []
    word_table.joined_ids(pa.array([["a", "b", "c"], ["a", "c", "b", "a"]]), lambda w: encoded.append(w) or [1])
    assert sorted(encoded) == ["a", "b", "c"]


def test_rule_ensemble_on_unseen_texts(spark, odd_documents):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(BASE, 60) if i % 3 else ["spam!!"] * 60), int(i % 3 > 0)) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int").withColumn("s", rule_ensemble.text_statistics(F.col("text")))
    ensemble = rule_ensemble.fit_rule_ensemble(table.filter("doc_id < 100"), "s", "label")
    assert all((r["p"] >= 0.5) == (r["label"] == 1) for r in table.filter("doc_id >= 100").select("label", ensemble.score(F.col("s")).alias("p")).collect())
    odd = odd_documents.select(rule_ensemble.text_statistics(F.col("text")).alias("s")).select(ensemble.score(F.col("s")).alias("p")).collect()
    assert all(0 <= r["p"] <= 1 for r in odd)
    assert rule_ensemble.fit_rule_ensemble(table.filter("label = 1"), "s", "label").weights == {}


def test_shards_are_even_and_stable(spark, odd_documents):
    names = [f"s{i}" for i in range(7)]
    table = sharding.fill_slots(names, 1009)
    assert max(np.bincount(table)) - min(np.bincount(table)) <= 1
    moved = np.mean([names[a] != names[b] for a, b in zip(table, sharding.fill_slots(names[:-1], 1009), strict=True)])
    assert moved < 0.35
    placed = sharding.assign_shards(odd_documents, ["doc_id", "text"], names).collect()
    assert len(placed) == odd_documents.count() and {r["shard"] for r in placed} <= set(names)
    assert len({r["shard"] for r in placed if r["doc_id"] == 3}) == 1


def test_license_notices_are_found_in_any_spelling(spark, odd_documents):
    rows = [(1, "Copyright 2020 Someone\nLICENSED under the MIT Licence"), (2, "text\nReleased under the MIT License!\nmore"), (3, "the MIT License"), (4, None),
            (5, "(c) 2021 Someone\n")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text").collect()
    assert {tuple(r) for r in found} == {(1, 0, "MIT"), (1, 2, "MIT"), (2, 2, "MIT")}
    assert licenses.scan_licenses(odd_documents, "doc_id", "text").count() == 0


def test_long_text_of_nothing_but_notices(spark):
    notices = "\n".join(["Licensed under the MIT License."] * 100_000)
    found = licenses.scan_licenses(spark.createDataFrame([(1, notices)], "doc_id bigint, text string"), "doc_id", "text")
    assert found.select(F.count("*"), F.min("line"), F.max("line"), F.count_distinct("line")).first() == (100_000, 1, 100_000, 100_000)


def test_complete_licenses_and_headers_are_found_however_wrapped(spark):
    full = {p.stem: p.read_text() for p in licenses.TEXTS.glob("full/*.txt")}
    rows = [(f"{k} {width}", "\n\n".join(p if "copyright (c)" in p.lower() else textwrap.fill(p, width) for p in text.split("\n\n")))
            for k, text in full.items() for width in (50, 77)] + [(k, text) for k, text in full.items()]
    header = (licenses.TEXTS / "headers/Apache-2.0.txt").read_text()
    source = "#!/bin/sh\n# Copyright 2020 Someone\n#\n" + "".join(f"# {line}\n" for line in header.splitlines()) + "echo made up\n"
    cut = full["MIT"].rsplit("\n", 3)[0]
    found = licenses.scan_licenses(spark.createDataFrame([*rows, ("source", source), ("cut", cut)], "doc_id string, text string"), "doc_id", "text")
    got = {tuple(r) for r in found.collect()}
    assert {(i, k) for i, line, k in got if line == 0} == {(i, i.split()[0]) for i, _ in rows}
    assert {r for r in got if r[0] in ("source", "cut")} == {("source", 4, "Apache-2.0")}


def test_empty_tables_give_empty_results(no_documents, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    none = spark.createDataFrame([], "item_id bigint, text string")
    for result in (quality_rules.score_documents(no_documents, "text", quality_rules.count_grams(no_documents, "text", F.lit(True))), decontamination.find_benchmark_passages(no_documents, "text", none),
                   near_duplicates.near_duplicate_groups(no_documents, "doc_id", "text"), bpe.encode_texts(no_documents, "text", path),
                   sharding.assign_shards(no_documents, ["doc_id"], ["a"]), licenses.scan_licenses(no_documents, "doc_id", "text")):
        assert result.count() == 0
