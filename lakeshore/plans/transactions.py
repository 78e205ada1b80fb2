"""Jobs over the card transaction feed.

Most jobs start from the current version of each transaction (latest
``ingested_at`` per ``txn_id``); the few that describe the feed as landed read
every row.  One account may hold a large share of all rows, so per-account
series use segmented windows and per-account aggregates are grouped before
they are joined back.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import columns as C
from lakeshore.functions.user import map_partitions
from lakeshore.operators import aggregates as A
from lakeshore.operators import joins as J
from lakeshore.operators import projections as P
from lakeshore.operators import reshape as R
from lakeshore.operators import sets as S
from lakeshore.operators import sorting as O
from lakeshore.operators import windows as W
from lakeshore.operators.quality import check_foreign_key, null_profile
from lakeshore.plans.common import current_txns, party, series_segment, txn_month, txns
from lakeshore.plans.party import CONTACT_FIELDS, contact_history
from lakeshore.sources.files import lookup_table

SERIES_ORDER = ["txn_ts", "txn_id"]


def category_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transaction count and exact amount per category, over current versions."""
    cur = current_txns(spark, root, "category", "txn_ts", "amount")
    return cur.groupBy("category", txn_month().alias("txn_month")).agg(
        F.count("*").alias("txn_count"), F.sum("amount").alias("total_amount"))


def txn_table_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Row count and min/max of dates, ingest times and amounts of the whole feed, one pass."""
    t = txns(spark, root)
    return t.agg(F.count("*").alias("n_rows"), F.min("eff_dt").alias("min_eff_dt"), F.max("eff_dt").alias("max_eff_dt"),
                 F.min("ingested_at").alias("min_ingested_at"), F.max("ingested_at").alias("max_ingested_at"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))


def distinct_merchant_categories(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (merchant, category) pairs as landed; NULL is a value of its own."""
    return A.distinct_rows(txns(spark, root), ["merchant", "category"])


def account_merchant_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per account, sorted merchants with repeats and the sorted distinct merchants."""
    cur = current_txns(spark, root, "account_id", "merchant")
    return A.collect_values(cur, ["account_id"], "merchant", "merchant_list", "merchant_set")


def daily_merchant_trail(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day, the merchants joined by ', ' in time order, and the day's row count."""
    cur = current_txns(spark, root, "account_id", "eff_dt", "txn_ts", "txn_id", "merchant")
    out = A.string_agg(cur, ["account_id", "eff_dt"], "merchant", ", ", SERIES_ORDER, "trail")
    return out.withColumnRenamed("__n", "n_txns")


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each tag over the current transactions' tag lists."""
    return A.item_frequency(current_txns(spark, root, "tags"), "tags", item="tag", out="n")


def account_amount_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per account: rows, non-NULL amounts, exact total, average, min and max, in one aggregation."""
    cur = current_txns(spark, root, "account_id", "amount")
    g = cur.groupBy("account_id").agg(F.count("*").alias("n_txns"), F.count("amount").alias("n_amounts"),
                                       F.sum("amount").alias("total_amount"), F.min("amount").alias("min_amount"),
                                       F.max("amount").alias("max_amount"))
    avg = F.try_divide(F.col("total_amount").cast("double"), F.col("n_amounts").cast("double"))
    return g.select("account_id", "n_txns", "n_amounts", "total_amount", avg.alias("avg_amount"),
                    "min_amount", "max_amount")


def account_modal_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent merchant per account (ties kept) with the account's row count."""
    cur = current_txns(spark, root, "account_id", "merchant")
    return A.modal_value(cur, ["account_id"], "merchant", "n_merchant", "n_account").select(
        "account_id", "merchant", "n_merchant", "n_account")


def category_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Per category and year totals (0 for absent years) and a grade of the category total against 100000.00."""
    cur = current_txns(spark, root, "category", "txn_ts", "amount").filter(F.col("category").isNotNull())
    return A.threshold_report(cur, "category", F.year("txn_ts"), "amount", Decimal("100000.00"))


def unpaired_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per account, absolute amounts seen an odd number of times."""
    cur = current_txns(spark, root, "account_id", "amount").filter(F.col("amount").isNotNull())
    return A.unpaired_values(cur, ["account_id"], F.abs("amount"), "abs_amount")


def approx_category_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount quartiles and approximate distinct accounts per category."""
    cur = current_txns(spark, root, "category", "amount", "account_id").filter(F.col("amount").isNotNull())
    out = A.approx_summary(cur, ["category"], "amount", distinct_col="account_id")
    return out.select("category", F.col("n_values").alias("n_amounts"), "p25", "p50", "p75",
                      F.col("approx_distinct").alias("approx_accounts"))


def merchant_anagram_groups(spark: SparkSession, root: str) -> DataFrame:
    """Distinct merchant names made of the same code points, grouped by that signature."""
    return A.anagram_groups(txns(spark, root).select("merchant"), "merchant")


def mask_card_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every row's card number with all but the first and last four characters masked."""
    t = txns(spark, root)
    return t.select("txn_id", "ingested_at", C.mask_column(F.col("card_no")).alias("card_masked"))


def merchant_text_basics(spark: SparkSession, root: str) -> DataFrame:
    """Length, upper case, trimmed, reversed and display label of each distinct merchant."""
    names = txns(spark, root).select("merchant").filter(F.col("merchant").isNotNull()).distinct()
    parts = C.text_basics(F.col("merchant"))
    return names.select("merchant", *[e.alias(n) for n, e in parts.items()])


def tag_array_parts(spark: SparkSession, root: str) -> DataFrame:
    """First, last, count, first two and reversed tags of every row."""
    parts = C.array_parts(F.col("tags"))
    return txns(spark, root).select(
        "txn_id", "ingested_at", parts["first"].alias("first_tag"), parts["last"].alias("last_tag"),
        parts["size"].alias("n_tags"), parts["head"].alias("first_two"), parts["reversed"].alias("reversed_tags"))


def txn_size_band(spark: SparkSession, root: str) -> DataFrame:
    """Amount band of every row: refund, small, medium, large, or unknown without an amount."""
    t = txns(spark, root).select("txn_id", "ingested_at", "amount")
    a = F.col("amount")
    return P.label_rows(t, "band", [(a < 0, "refund"), (a < 50, "small"), (a < 500, "medium")], "large",
                        when_null=(a.isNull(), "unknown"))


def merchant_search(spark: SparkSession, root: str, term: str = "cafe") -> DataFrame:
    """Rows whose merchant contains ``term`` ignoring case (no accent folding)."""
    return P.search_text(txns(spark, root).select("txn_id", "ingested_at", "merchant"), "merchant", term)


def txn_orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows whose account has no party record (NULL accounts included)."""
    t = txns(spark, root).select("txn_id", "account_id", "source_file", "ingested_at")
    return check_foreign_key(t, party(spark, root), ["account_id"], ["id"])


MONTHS = list(range(1, 13))


def category_month_pivot(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """One row per category with the exact spend of each month of ``year`` in m01..m12 (0.00 if none)."""
    cur = current_txns(spark, root, "category", "txn_ts", "amount").filter(F.year("txn_ts") == year)
    return R.pivot_sum(cur, ["category"], F.month("txn_ts"), "amount", MONTHS, [f"m{m:02d}" for m in MONTHS])


CHANNELS = ["pos", "online", "atm", "transfer"]


def channel_latest_amount(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the amount of its latest transaction in each channel."""
    cur = current_txns(spark, root, "account_id", "channel", "amount", "txn_ts", "txn_id")
    return R.pivot_agg(cur, ["account_id"], "channel", "amount", CHANNELS, agg="latest", order=SERIES_ORDER)


STATUSES = ["posted", "pending", "reversed"]


def status_amount_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per account, exact spend per status as columns (0.00 when none)."""
    cur = current_txns(spark, root, "account_id", "status", "amount")
    out = R.pivot_sum(cur, ["account_id"], "status", "amount", STATUSES, [f"{s}_amount" for s in STATUSES])
    return out


def tag_positions(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag of each current transaction with its 0-based position."""
    return R.explode_positions(current_txns(spark, root, "txn_id", "tags"), ["txn_id"], "tags", "pos", "tag")


def merchant_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Merchant pairs visited by one account on one day, with the number of such account-days."""
    cur = current_txns(spark, root, "account_id", "eff_dt", "merchant")
    return J.item_pairs(cur, ["account_id", "eff_dt"], "merchant", "merchant_a", "merchant_b", "baskets")


def matching_payment_pairs(spark: SparkSession, root: str, target: str = "100.00") -> DataFrame:
    """Per account, the first pair of transactions whose amounts add up to ``target``."""
    cur = current_txns(spark, root, "account_id", "txn_ts", "txn_id", "amount")
    return J.complement_pairs(cur, ["account_id"], SERIES_ORDER, "amount", Decimal(target), "txn_id",
                              "first_txn_id", "second_txn_id")


def _channel_partials(batch: pd.DataFrame) -> pd.DataFrame:
    """User code: per channel, row count and exact sum of non-NULL amounts of one batch."""
    rows = []
    for channel, grp in batch.groupby("channel", dropna=False, sort=False):
        amounts = [a for a in grp["amount"] if a is not None and not (isinstance(a, float) and pd.isna(a))]
        rows.append((None if pd.isna(channel) else channel, len(grp),
                     sum(amounts, Decimal(0)) if amounts else None))
    return pd.DataFrame(rows, columns=["channel", "n_rows", "partial"])


def partition_partial_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per-partition partial sums from user code, combined into a total per channel."""
    cur = current_txns(spark, root, "channel", "amount")
    partials = map_partitions(cur, _channel_partials, "channel string, n_rows bigint, partial decimal(28,2)")
    return partials.groupBy("channel").agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                                           F.sum("partial").cast("decimal(28,2)").alias("total_amount"))


def txn_with_account_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every current transaction with its account's total, largest amount and row count."""
    cur = current_txns(spark, root, "txn_id", "account_id", "amount")
    return W.with_group_totals(cur, ["account_id"], {
        "account_total": F.sum("amount"), "account_max": F.max("amount"), "account_txns": F.count("*")}).select(
        "txn_id", "account_id", "amount", "account_total", "account_max", "account_txns")


def top_merchant_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The merchant(s) with the highest total spend in each month."""
    cur = current_txns(spark, root, "txn_ts", "merchant", "amount").filter(
        F.col("merchant").isNotNull() & F.col("amount").isNotNull()).withColumn("txn_month", txn_month())
    return W.top_by_total(cur, ["txn_month"], ["merchant"], "amount")


def account_txn_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Row number, rank and dense rank by amount (descending, NULLs last) within each account.

    A hot account, or a price that it pays very often, is spread over several tasks.
    """
    cur = current_txns(spark, root, "txn_id", "account_id", "amount")
    return W.ranks_by_value_desc(cur, ["account_id"], "amount", "txn_id", row_no="row_no", rank="amount_rank", dense="dense_rank")


def currency_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's currency, or the account's last known one before it."""
    cur = current_txns(spark, root, "txn_id", "account_id", "txn_ts", "currency")
    out = W.forward_fill(cur, ["account_id"], SERIES_ORDER, "currency", "currency_filled", segment=series_segment())
    return out.select("txn_id", "account_id", "currency", "currency_filled")


def currency_fill_groups(spark: SparkSession, root: str) -> DataFrame:
    """Run number and run currency of each transaction, runs starting at each known currency."""
    cur = current_txns(spark, root, "txn_id", "account_id", "txn_ts", "currency")
    out = W.fill_groups(cur, ["account_id"], SERIES_ORDER, "currency", "run_no", "run_currency",
                        segment=series_segment())
    return out.select("txn_id", "account_id", "run_no", "run_currency")


def txn_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next amount in each account's time-ordered series."""
    cur = current_txns(spark, root, "txn_id", "account_id", "txn_ts", "amount")
    out = W.with_neighbours(cur, ["account_id"], SERIES_ORDER, "amount", "prev_amount", "next_amount",
                            segment=series_segment())
    return out.select("txn_id", "account_id", "amount", "prev_amount", "next_amount")


def account_month_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Running month-to-date spend per account, restarting each calendar month."""
    cur = current_txns(spark, root, "txn_id", "account_id", "txn_ts", "amount")
    out = W.month_to_date(cur, ["account_id"], "txn_ts", SERIES_ORDER, "amount", "mtd_amount",
                          segment=series_segment())
    return out.select("txn_id", "account_id", "txn_ts", "amount", "mtd_amount")


def account_best_run(spark: SparkSession, root: str) -> DataFrame:
    """Largest sum of a contiguous run of each account's amounts in time order."""
    cur = current_txns(spark, root, "account_id", "txn_ts", "txn_id", "amount")
    return W.best_run(cur, ["account_id"], SERIES_ORDER, "amount", "best_run", segment=series_segment())


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact spend per account and day; days without a non-NULL amount are left out."""
    cur = current_txns(spark, root, "account_id", "eff_dt", "amount").filter(F.col("amount").isNotNull())
    return cur.groupBy("account_id", "eff_dt").agg(F.sum("amount").alias("day_total"))


def daily_local_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Days whose spend is above both neighbouring days of the account's series."""
    return W.local_peaks(daily_totals(spark, root), ["account_id"], ["eff_dt"], "day_total")


def daily_series_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Days whose spend is above every later day of the account's series."""
    return W.series_leaders(daily_totals(spark, root), ["account_id"], ["eff_dt"], "day_total")


def sorted_txns_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """Global position of every current transaction by amount (descending, NULLs last), then id."""
    cur = current_txns(spark, root, "txn_id", "amount")
    return O.with_position(cur, [F.col("amount").desc_nulls_last(), F.col("txn_id").asc()], "position")


def top_txns(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` largest current transactions with positions 1..n."""
    cur = current_txns(spark, root, "txn_id", "account_id", "amount").filter(F.col("amount").isNotNull())
    out = O.top_rows(cur, [F.col("amount").desc(), F.col("txn_id").asc()], n, "position")
    return out.select("position", "txn_id", "account_id", "amount")


def third_largest_per_account(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k-th largest amount per account, duplicates counted."""
    cur = current_txns(spark, root, "account_id", "amount").filter(F.col("amount").isNotNull())
    out = O.kth_value(cur, ["account_id"], [F.col("amount").desc()], k)
    return out.select("account_id", F.col("amount").alias("kth_amount"))


def _cards_in_month(cur: DataFrame, month: str) -> DataFrame:
    return cur.filter(F.col("card_no").isNotNull() & (txn_month() == month)).select("card_no")


def card_multiset_union(spark: SparkSession, root: str) -> DataFrame:
    """Card numbers of January and February 2024, each as often as in the busier month."""
    cur = current_txns(spark, root, "card_no", "txn_ts")
    return S.union_multiset(_cards_in_month(cur, "2024-01"), _cards_in_month(cur, "2024-02"))


def common_cards(spark: SparkSession, root: str) -> DataFrame:
    """Distinct card numbers used in both January and February 2024."""
    cur = current_txns(spark, root, "card_no", "txn_ts")
    return S.common_rows(_cards_in_month(cur, "2024-01"), _cards_in_month(cur, "2024-02"))


def reversal_matches(spark: SparkSession, root: str) -> DataFrame:
    """Match each current reversal to the current version of the transaction it undoes.

    outcome is 'matched' (same account, exactly the negated amount), 'amount_mismatch'
    (same account, other or missing amount), 'account_mismatch' or 'orphan' (the
    original is not in the feed).  The originals side is the current table, which the
    latest-version dedupe has already partitioned by txn_id, so only the reversal rows
    are shuffled for the join.
    """
    cur = current_txns(spark, root, "txn_id", "account_id", "amount", "reversal_of")
    reversals = cur.filter(F.col("reversal_of").isNotNull())
    originals = cur.select(F.col("txn_id").alias("reversal_of"), F.col("account_id").alias("original_account_id"),
                           F.col("amount").alias("original_amount"))
    j = reversals.join(originals, "reversal_of", "left")
    outcome = (F.when(F.col("original_account_id").isNull(), "orphan")
               .when(F.col("original_account_id") != F.col("account_id"), "account_mismatch")
               .when(F.coalesce(F.col("original_amount") == -F.col("amount"), F.lit(False)), "matched")
               .otherwise("amount_mismatch"))
    return j.select("txn_id", "reversal_of", "account_id", "amount", "original_account_id", "original_amount",
                    outcome.alias("outcome"))


def account_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Running balance per account and day of posted amounts, reversals netted against what they undo.

    A reversal and the transaction it undoes share one aggregation key, so
    netting needs no join.  The running sum sees one row per account and day.
    """
    cur = current_txns(spark, root, "txn_id", "account_id", "eff_dt", "amount", "status", "reversal_of")
    posted = F.col("reversal_of").isNull()
    entries = cur.filter(~posted | (F.col("status") == "posted"))
    netted = entries.groupBy(F.coalesce("reversal_of", "txn_id").alias("target")).agg(
        F.max(F.when(posted, F.struct("account_id", "eff_dt"))).alias("entry"), F.sum(F.coalesce("amount", F.lit(0))).alias("net"))
    daily = netted.filter(F.col("entry").isNotNull()).groupBy("entry.account_id", "entry.eff_dt").agg(
        F.sum("net").cast("decimal(28,2)").alias("net_amount"))
    return W.running_sum(daily, ["account_id"], ["eff_dt"], "net_amount", "balance").withColumn(
        "balance", F.col("balance").cast("decimal(28,2)"))


CURRENCIES = [("USD", "US dollar"), ("EUR", "Euro"), ("GBP", "Pound sterling"), ("INR", "Indian rupee")]


def currency_normalised_spend(spark: SparkSession, root: str, currencies: list[tuple[str, str]] | None = None) -> DataFrame:
    """Spend per known currency; codes as landed vary in case and surrounding spaces.

    Missing and unknown codes form one row without a code.  ``currencies`` is a
    small table of (code, name).
    """
    known = lookup_table(spark, currencies or CURRENCIES, "currency_code string, currency_name string")
    code = F.upper(F.trim("currency")).alias("currency_code")
    per_code = current_txns(spark, root, "currency", "amount").groupBy(code).agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    named = per_code.join(known.withColumn("known_code", F.col("currency_code")), "currency_code", "left")
    return named.groupBy(F.col("known_code").alias("currency_code"), "currency_name").agg(
        F.sum("n").alias("n_txns"), F.sum("total").cast("decimal(28,2)").alias("total_amount"))


def txn_party_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every current transaction with its customer's contact fields as they were when it happened.

    A party's validity intervals don't overlap, so each transaction meets at
    most one; the join is by account, and adaptive execution splits a hot one.
    """
    cur = current_txns(spark, root, "txn_id", "account_id", "txn_ts", "amount")
    history = contact_history(party(spark, root)).drop("active_status")
    then = (F.col("account_id") == F.col("id")) & (F.col("valid_from") <= F.col("txn_ts")) & (F.col("txn_ts") < F.col("valid_to"))
    return cur.join(history, then, "left").select(*cur.columns, *CONTACT_FIELDS, "valid_from")


def txn_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the landed transaction feed have no, some or only NULLs, in one pass."""
    return null_profile(txns(spark, root))


def txn_daily_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day (eff_dt) and column of the feed: the day's rows and the NULL count.

    One grouped pass counts every column's NULLs per day (partial aggregation,
    one row per day and task before the shuffle); the counts are then turned
    into rows.
    """
    t = txns(spark, root)
    cols = [c for c in t.columns if c != "eff_dt"]
    per_day = t.groupBy("eff_dt").agg(F.count("*").alias("n_rows"),
                                      *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return per_day.unpivot(["eff_dt", "n_rows"], cols, "column_name", "null_count")


def month_close_restatement(spark: SparkSession, root: str, days_open: int = 3) -> DataFrame:
    """Each month's figures when it was closed, ``days_open`` days after its end, against those of today.

    A version of a transaction stands for its month at close if it had arrived by
    then and the next one had not, and stands for it now if there is no next one.
    """
    versions = txns(spark, root).select("txn_id", "ingested_at", "eff_dt", "amount")
    following = F.lead("ingested_at").over(Window.partitionBy("txn_id").orderBy("ingested_at"))
    # copies share their time of arrival, so only the last of them has a later successor
    versions = versions.withColumn("next_at", following).filter("next_at is null or next_at > ingested_at")
    closing = F.date_add(F.last_day("eff_dt"), days_open + 1).cast("timestamp_ntz")
    known = (F.col("ingested_at") < closing) & (F.col("next_at").isNull() | (F.col("next_at") >= closing))
    rows = versions.select("txn_id", F.date_format("eff_dt", "yyyy-MM").alias("txn_month"), "amount", known.alias("closed"), F.col("next_at").isNull().alias("current"))
    per_txn = rows.filter("closed or current").groupBy("txn_id", "txn_month").agg(
        F.max("closed").alias("closed"), F.max("current").alias("current"), F.max(F.when(F.col("closed"), F.col("amount"))).alias("closed_amount"),
        F.max(F.when(F.col("current"), F.col("amount"))).alias("current_amount"))
    return per_txn.groupBy("txn_month").agg(
        F.count_if("closed").alias("closed_txns"), F.count_if("current").alias("current_txns"),
        F.sum("closed_amount").cast("decimal(28,2)").alias("closed_amount"), F.sum("current_amount").cast("decimal(28,2)").alias("current_amount"),
        F.count_if(F.col("current") & ~F.col("closed")).alias("late_txns"), F.count_if(F.col("closed") & ~F.col("current")).alias("withdrawn_txns"),
        F.count_if(F.col("closed") & F.col("current") & ~F.col("closed_amount").eqNullSafe(F.col("current_amount"))).alias("changed_txns"))
