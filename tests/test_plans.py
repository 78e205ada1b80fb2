"""Plan shape, read from ``explain``: pruned scans, partial top-k before the shuffle, no Python."""

from __future__ import annotations

import pytest

from lakeshore.plans import party, transactions


@pytest.fixture
def plan_of(capsys):
    def text(df) -> str:
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    return text


def test_latest_version_dedupe_limits_before_shuffle(spark, sf001, plan_of):
    p = plan_of(transactions.category_month_totals(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p
    scan = [line for line in p.splitlines() if "ReadSchema" in line]
    assert scan and all("merchant" not in line and "tags" not in line for line in scan)


def test_scan_reads_only_needed_columns(spark, sf001, plan_of):
    p = plan_of(transactions.txn_table_bounds(spark, sf001))
    scan = [line for line in p.splitlines() if "ReadSchema" in line]
    assert scan and all("merchant" not in line and "tags" not in line for line in scan)


def test_no_python_in_native_jobs(spark, sf001, plan_of):
    for job in [transactions.account_month_to_date, transactions.account_txn_ranks, party.dq_rule_report,
                transactions.matching_payment_pairs]:
        p = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_hot_account_series_is_segmented(spark, sf001, plan_of):
    p = plan_of(transactions.account_month_to_date(spark, sf001))
    exchanges = [line for line in p.splitlines() if "hashpartitioning(account_id" in line]
    assert any("__seg" in line for line in exchanges)


def test_currency_fill_shuffles_its_series_once(spark, sf001):
    filled = transactions.currency_forward_fill(spark, sf001)
    filled.collect()
    final = filled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert any("ReusedExchange" in line and "__seg" in line for line in final.splitlines())


def test_merchant_pairs_shuffle_each_basket_once(spark, sf001, plan_of):
    p = plan_of(transactions.merchant_pairs(spark, sf001))
    exchanges = [line for line in p.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert [line.split("(")[1].split("#")[0] for line in exchanges] == ["txn_id", "account_id", "merchant_a"]
    assert "Join" not in p


def test_positions_broadcast_only_the_offsets(spark, sf001, capsys):
    capsys.readouterr()
    transactions.sorted_txns_by_amount(spark, sf001).explain(mode="extended")
    text = capsys.readouterr().out
    logical = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    hinted = [line for line in logical.splitlines() if "broadcast" in line.lower()]
    # the only broadcast hint sits on the offsets: one aggregated row per range partition
    assert hinted and all("__pid" in line or "__off" in line for line in hinted)
