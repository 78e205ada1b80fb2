"""Filter-order audit, source divergence and the frequency filter against brute force.

All documents are made up for the tests; the odd ones have NULLs in every
column, empty and long texts, repeated rows and columns named like results.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyspark.sql.functions as F
import pytest

from lakeshore.llm import filter_audit, frequency_filter, source_terms

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, part string, failed string, term string"


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "né", "straßen", "internationalis", "x") for b in ("", "ren", "ación", "ierungen")]
    made = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 40, 150]))), rng.choice(["en", "de"]), rng.choice(["a", "b", "c"])) for i in range(80)]
    made += [(80 + i, made[i][1], "en", "copies") for i in range(10)]
    made += [(100, None, None, None), (101, "", "en", ""), (102, " \t\n", "fr", "a"), (None, "no KEY #1", "en", "a"), (None, made[0][1], "de", "b"),
             (103, "1 2 | 3", "de", "digits"), (104, " ".join(f"long{i % 700}x" for i in range(60_000)), "de", "a"), (105, "ONLY CAPITALS HERE", "en", None)]
    return made + made[-1:]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, "other", "clash", "clash") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_failures_match_their_rules(documents, rows):
    first: dict[str, int] = {}
    for key, text, _, _ in rows:
        if key is not None:
            first[text or ""] = min(first.get(text or "", key), key)
    expected = Counter()
    for key, text, lang, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        copy = text in first and (key is None or key > first[text])
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 re.search(r"[#$%&*|]", text) is not None, copy]
        expected[key, lang or "", sum(f << i for i, f in enumerate(fails))] += 1
    assert Counter(map(tuple, filter_audit.text_failures(documents, "doc_id", "text", "lang").collect())) == expected


def test_every_filter_order_matches_a_run_of_it(spark):
    rng = random.Random(3)
    rows = [(p, rng.randrange(16), rng.random() < 0.5) for p in ("", "x") for _ in range(60)] + [("clean", None, None)]
    table = spark.createDataFrame(rows, "part string, failed int, good boolean")
    got = filter_audit.audit_filter_orders(table, "part", "failed", "ABCD", ["good"]).collect()
    expected = []
    for part in ("", "x", "clean"):
        mine = [(m or 0, g) for p, m, g in rows if p == part]
        removed_by, steps = Counter(), []
        for order in permutations(range(4)):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[0] >> f & 1]
                left = [r for r in left if not r[0] >> f & 1]
                removed_by[f] += len(gone)
                steps.append((part, "".join("ABCD"[i] for i in order), step, len(left), len(gone), sum(m >> f & 1 for m, _ in mine) - len(gone),
                              sum(m == 1 << f for m, _ in mine), sum(bool(g) for _, g in gone), f))
        expected += [(*s[:-1], removed_by[s[-1]]) for s in steps]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_source_divergence_matches_brute_force(documents, rows):
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text or ""))
        counts[lang or "", source or ""].update(terms)
        found_in[lang or ""].update(set(terms))
    expected = set()
    for lang, documents_with in found_in.items():
        kept = [t for t, n in documents_with.items() if n >= 10]
        own = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(c, kept=kept):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}

        share, usual = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s, p in share.items():
            pairs = sorted((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o.encode()) for o, q in share.items() if o != s)
            terms = sorted((-((p[t] - usual[t]) ** 2 // (p[t] + usual[t])), t.encode()) for t in kept if own[s][t] and p[t] > usual[t])
            for part, ranked in (("pair", pairs), ("term", terms[:10])):
                expected |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    got = list(map(tuple, source_terms.source_divergence(documents, "text", "lang", "source").collect()))
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("pass_bytes", [1 << 26, 2000])
def test_filter_scores_match_exact_counts(documents, rows, monkeypatch, pass_bytes):
    monkeypatch.setattr(frequency_filter, "BLOCK_TEXT", 1 << 16)
    model = frequency_filter.train_frequency_filter(documents.filter("doc_id % 3 != 1"), "text", pass_bytes)
    assert model.n_passes == 1 or pass_bytes == 2000
    single, pairs = Counter(), Counter()
    for key, text, _, _ in rows:
        if key is not None and key % 3 != 1:
            words = [*WORD.findall(lower_ascii(text or "")), None]
            single.update(words)
            pairs.update(zip([None, *words], words, strict=False))
    total, strength = sum(single.values()) + len(single) + 1, frequency_filter.STRENGTH
    assert (model.n_tokens, model.n_words) == (sum(single.values()), len(single))
    expected = Counter()
    likelihood = {}
    for key, text, _, _ in rows:
        words = [*WORD.findall(lower_ascii(text or "")), None]
        base = sum(math.log10((single[w] + 1) / total) for w in words)
        expected[key, len(words), sum(single[w] > 0 for w in words), round(base, 4)] += 1
        likelihood[key, len(words)] = sum(math.log10((pairs[b, w] + strength * (single[w] + 1) / total) / (single[b] + strength))
                                          for b, w in zip([None, *words], words, strict=False))
    got = frequency_filter.score_texts(documents, "doc_id", "text", model).collect()
    assert Counter((r["id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in got) == expected
    for r in got:
        assert abs(r["score"] - likelihood[r["id"], r["n_tokens"]]) < 0.15 * r["n_tokens"]


def test_filter_returns_quantised_counts():
    grams = frequency_filter.mix(np.arange(20_000, dtype=np.uint64))
    counts = 1 + np.arange(10_000) ** 2 // 1000
    bits = frequency_filter.filled_filter(grams[:10_000], counts)
    got = frequency_filter.probed_counts(grams, bits, np.zeros(20_000, np.int64), np.full(20_000, len(bits)))
    assert (got[:10_000] >= counts / 1.5).all() and np.mean(got[:10_000] <= counts * 1.5) > 0.98
    assert np.mean(got[10_000:] == 0) > 0.98


def test_empty_tables_give_empty_results(no_documents, documents):
    assert filter_audit.text_failures(no_documents, "doc_id", "text", "lang").count() == 0
    assert filter_audit.audit_filter_orders(no_documents.select("part", F.lit(0).alias("failed")), "part", "failed", "AB").count() == 0
    assert source_terms.source_divergence(no_documents, "text", "lang", "source").count() == 0
    model = frequency_filter.train_frequency_filter(no_documents, "text")
    assert frequency_filter.score_texts(no_documents, "doc_id", "text", model).count() == 0
    assert {r["base_score"] for r in frequency_filter.score_texts(documents, "doc_id", "text", model).collect()} == {0.0}
