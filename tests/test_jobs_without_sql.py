"""Jobs whose result SQL cannot state exactly: error bounds, hash laws and brute force in Python."""

from __future__ import annotations

import math
import re

import duckdb
import pyarrow.parquet as pq

from lakeshore.plans import landed, party, transactions


def _current(root):
    con = duckdb.connect()
    return con.execute(f"""SELECT * FROM read_parquet('{root}/card_txns.parquet')
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1""").fetch_df()


def test_category_quantiles_within_rank_error(spark, sf001):
    cur = _current(sf001)
    cur = cur[cur.amount.notna()]
    got = {r.category: r for r in transactions.approx_category_quantiles(spark, sf001).collect()}
    cur = cur.assign(cat=cur.category.where(cur.category.notna(), None))
    for cat in set(cur.cat):
        grp = cur[cur.cat.isna()] if cat is None else cur[cur.cat == cat]
        r = got[cat]
        vals = sorted(grp.amount)
        n = len(vals)
        assert r.n_amounts == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            ranks = [i + 1 for i, x in enumerate(vals) if float(x) == float(v)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
        exact = grp.account_id.nunique()
        assert abs(r.approx_accounts - exact) <= 0.05 * exact + 1


def test_income_median_within_rank_error(spark, sf001):
    inc = sorted(x for x in pq.read_table(f"{sf001}/party_records.parquet").column("income").to_pylist() if x is not None)
    r = party.income_median_check(spark, sf001).first()
    n = len(inc)
    assert r.n_values == n
    ranks = [i + 1 for i, x in enumerate(inc) if x == r.median_income]
    assert ranks and min(abs(k - 0.5 * n) for k in ranks) <= 0.01 * n + 1
    assert r.passed == (r.median_income >= 30000)


def test_fingerprint_law(spark, sf001):
    fp = party.party_row_fingerprint(spark, sf001).collect()
    src = pq.read_table(f"{sf001}/party_records.parquet").to_pandas()
    by_values = {}
    for row, f in zip(src[["name", "email", "phone", "address"]].itertuples(index=False), fp):
        key = tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in row)
        by_values.setdefault(key, set()).add(f.fingerprint)
    assert all(len(s) == 1 for s in by_values.values())
    distinct_prints = {next(iter(s)) for s in by_values.values()}
    assert len(distinct_prints) == len(by_values)
    # a NULL moving between columns changes the fingerprint
    a = spark.createDataFrame([("x", None), (None, "x")], "name string, email string")
    from lakeshore.functions.columns import row_fingerprint

    prints = [r[0] for r in a.select(row_fingerprint(["name", "email"])).collect()]
    assert prints[0] != prints[1]


def _notes(root):
    t = pq.read_table(f"{root}/landed_lines.parquet").to_pandas()
    return t[t.file_name.str.match(r"^notes_.*\.txt$")]


def test_words_per_note_file_brute_force(spark, sf001):
    notes = _notes(sf001)
    expect = {f: (len(g), sum(len(re.findall(r"[^\s\u0085   -     　]+", x))
                               for x in g.line)) for f, g in notes.groupby("file_name")}
    got = {r.file_name: (r.n_lines, r.n_words) for r in landed.words_per_note_file(spark, sf001).collect()}
    assert got == expect


def test_note_line_tokens_brute_force(spark, sf001):
    notes = _notes(sf001)
    expect = sorted((r.file_name, r.line_no, i, tok) for r in notes.itertuples() for i, tok in enumerate(r.line.split()))
    got = sorted(tuple(r) for r in landed.note_line_tokens(spark, sf001).collect())
    assert got == expect


def test_surrogate_keys_dense_on_odd_rows(spark, odd):
    out = party.party_surrogate_keys(spark, odd)
    n = out.count()
    assert sorted(r.sk for r in out.select("sk").collect()) == list(range(1, n + 1))
