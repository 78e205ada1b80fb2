"""Data-quality rules, quarantine, profiling and protection.

A row rule is a name and a predicate that is true for passing rows.  Unless a
rule is a completeness rule, a NULL predicate (the checked value is NULL)
counts as a pass.  Row rules share one projection: each row gets the sorted
names of the rules it fails, and a report over many rules is one aggregation.
Table rules (a quantile, a completeness ratio) judge the whole batch and never
filter rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    name: str
    predicate: Column  # true for passing rows
    null_fails: bool = False  # completeness rules fail on NULL

    def failed(self) -> Column:
        if self.null_fails:
            return ~F.coalesce(self.predicate, F.lit(False))
        return ~F.coalesce(self.predicate, F.lit(True))


def check_complete(col: str, name: str | None = None) -> RowRule:
    return RowRule(name or f"{col}_complete", F.col(col).isNotNull(), null_fails=True)


def check_satisfies(name: str, expr: Column | str) -> RowRule:
    return RowRule(name, F.expr(expr) if isinstance(expr, str) else expr)


def check_non_negative(col: str, name: str | None = None) -> RowRule:
    return RowRule(name or f"{col}_non_negative", F.col(col) >= 0)


def check_range(col: str, lo, hi, name: str | None = None) -> RowRule:
    return RowRule(name or f"{col}_range", F.col(col).between(lo, hi))


def check_pattern(col: str, regex: str, name: str | None = None) -> RowRule:
    """Whole-value regex match (use ``\\A`` and ``\\z`` anchors for a full match)."""
    return RowRule(name or f"{col}_pattern", F.col(col).rlike(regex))


def check_allowed(col: str, values: Sequence, name: str | None = None) -> RowRule:
    return RowRule(name or f"{col}_allowed", F.col(col).isin(*values))


def check_length(col: str, n: int, name: str | None = None) -> RowRule:
    return RowRule(name or f"{col}_length", F.length(col) == n)


def with_unique_flag(df: DataFrame, cols: Sequence[str], out: str = "__is_unique") -> DataFrame:
    """Flag rows whose key occurs once; every copy of a repeated key is flagged false.

    Keys with a NULL part are not compared and count as unique.  The repeated
    keys come from a grouped count (partial aggregation), joined back; adaptive
    execution broadcasts that set when it is small and splits a skewed key
    otherwise, instead of gathering a hot key into one window task.
    """
    keyed = df.dropna(subset=list(cols))
    repeated = keyed.groupBy(*cols).agg(F.count("*").alias("__n")).filter("__n > 1").select(
        *[F.col(c).alias(f"__k{i}") for i, c in enumerate(cols)], F.lit(True).alias("__dup"))
    cond = None
    for i, c in enumerate(cols):
        e = F.col(c) == F.col(f"__k{i}")
        cond = e if cond is None else cond & e
    j = df.join(repeated, cond, "left")
    return j.select(*df.columns, F.col("__dup").isNull().alias(out))


def check_unique(cols: Sequence[str], flag: str = "__is_unique", name: str | None = None) -> RowRule:
    """Rule over the flag added by :func:`with_unique_flag`."""
    return RowRule(name or f"{'_'.join(cols)}_unique", F.col(flag))


def failed_rules(rules: Sequence[RowRule]) -> Column:
    """Sorted names of the rules a row fails."""
    return F.array_sort(F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules])))


def apply_rules(df: DataFrame, rules: Sequence[RowRule], failed: str = "failed_rules",
                passed: str = "passed") -> DataFrame:
    """Every row with the names of its failed rules and a pass flag."""
    d = df.withColumn(failed, failed_rules(rules))
    return d.withColumn(passed, F.size(failed) == 0)


def quarantine(df: DataFrame, rules: Sequence[RowRule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(passed, rejected)``; rejected rows carry ``failed_rules``."""
    checked = apply_rules(df, rules)
    return checked.filter("passed"), checked.filter("NOT passed")


def rule_report(df: DataFrame, rules: Sequence[RowRule],
                ratio_rules: Sequence[tuple[str, Column, float]] = ()) -> DataFrame:
    """One row per rule: ``(rule, metric, passed)`` from a single aggregation.

    For a row rule, the metric is the share of rows passing it and it passes at
    1.0.  A ratio rule ``(name, numerator, minimum)`` reports
    ``numerator / count(*)`` and passes at ``minimum`` or above.  On an empty
    input every metric is NULL and every rule passes.
    """
    total = F.count("*")
    aggs = [F.try_divide(F.count_if(~r.failed()), total).cast("double").alias(f"m{i}") for i, r in enumerate(rules)]
    aggs += [F.try_divide(num, total).cast("double").alias(f"r{i}") for i, (_, num, _) in enumerate(ratio_rules)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(r.name).alias("rule"), F.col(f"m{i}").alias("metric"),
                     F.coalesce(F.col(f"m{i}") == 1.0, F.lit(True)).alias("passed")) for i, r in enumerate(rules)]
    rows += [F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("metric"),
                      F.coalesce(F.col(f"r{i}") >= F.lit(m), F.lit(True)).alias("passed"))
             for i, (n, _, m) in enumerate(ratio_rules)]
    return one.select(F.inline(F.array(*rows)))


def check_quantile(df: DataFrame, col: str, q: float, minimum, accuracy: int = 10000,
                   value: str = "value", count: str = "n_values", passed: str = "passed") -> DataFrame:
    """Table rule: the approximate ``q`` quantile of non-NULL values reaches ``minimum``.

    ``percentile_approx`` returns a value from the data whose rank is within
    ``n / accuracy`` of the exact rank, using bounded memory per task.
    """
    one = df.agg(F.percentile_approx(col, q, accuracy).alias(value), F.count(col).alias(count))
    return one.select(F.col(value).cast("double").alias(value), count,
                      (F.col(value) >= F.lit(minimum)).alias(passed))


def check_completeness(df: DataFrame, col: str, ratio: float) -> DataFrame:
    """Table rule: the share of non-NULL values reaches ``ratio``."""
    m = F.try_divide(F.count(col), F.count("*")).cast("double")
    return df.agg(m.alias("metric")).select("metric", F.coalesce(F.col("metric") >= ratio, F.lit(True)).alias("passed"))


def null_profile(df: DataFrame, name: str = "column_name", count: str = "null_count",
                 status: str = "status") -> DataFrame:
    """Per column: NULL count and 'none', 'some' or 'all' (an empty table is 'none'), in one pass."""
    aggs = [F.count("*").alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"__n{i}").alias(count)) for i, c in enumerate(df.columns)])
    long = one.select("__rows", F.inline(rows))
    st = F.when(F.col(count) == 0, "none").when(F.col(count) == F.col("__rows"), "all").otherwise("some")
    return long.select(name, count, st.alias(status))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_keys: Sequence[str],
                      parent_keys: Sequence[str]) -> DataFrame:
    """Child rows whose key has no parent row; NULL child keys are reported too.

    Parent keys are reduced to distinct non-NULL values first, then one left
    anti join; adaptive execution broadcasts the key set or splits a skewed key.
    """
    keys = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(parent_keys)]).dropna().distinct()
    cond = None
    for i, c in enumerate(child_keys):
        e = child[c] == keys[f"__p{i}"]
        cond = e if cond is None else cond & e
    return child.join(keys, cond, "left_anti")


INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_integer(col: Column, dtype: str) -> Column:
    """Text that is an optional sign and ASCII digits, cast to ``dtype``; NULL if not or out of range."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast(dtype))


def strict_date(col: Column) -> Column:
    """Text exactly ``yyyy-MM-dd`` forming a valid date, else NULL."""
    return F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def conform_schema(df: DataFrame, conversions: dict[str, tuple[str, Column]], keep: Sequence[str],
                   defaults: dict[str, tuple[Column, Column]], bad: str = "bad_fields") -> DataFrame:
    """Conform records to a typed schema.

    ``conversions`` maps an output name to ``(source column, converted value)``;
    ``defaults`` maps an output name to ``(present flag, value)`` where the flag
    says whether the record's source had that column at all.  ``bad`` lists,
    sorted, the outputs whose source text was non-NULL but did not convert.
    """
    exprs = [F.col(c) for c in keep]
    flags = []
    for out, (src, conv) in conversions.items():
        exprs.append(conv.alias(out))
        flags.append(F.when(F.col(src).isNotNull() & conv.isNull(), F.lit(out)))
    for out, (present, value) in defaults.items():
        exprs.append(value.alias(out))
    exprs.append(F.array_sort(F.array_compact(F.array(*flags))).alias(bad))
    return df.select(*exprs)


def protect_columns(df: DataFrame, cols: Sequence[str], salt: str) -> DataFrame:
    """Replace values with the lower-case hex SHA-256 of ``salt + value``; NULL stays NULL.

    Equal inputs give equal outputs, so protected columns still join.
    """
    return df.withColumns({c: F.sha2(F.concat(F.lit(salt), F.col(c)), 256) for c in cols})


def encrypt_columns(df: DataFrame, cols: Sequence[str], key: str, mode: str = "GCM") -> DataFrame:
    """Encrypt values with AES (a 16, 24 or 32 byte key), base64-encoded; NULL stays NULL.

    Unlike :func:`protect_columns` this is reversible with the key, see
    :func:`decrypt_columns`.
    """
    k = F.lit(key)
    return df.withColumns({c: F.base64(F.aes_encrypt(F.col(c).cast("string"), k, F.lit(mode))) for c in cols})


def decrypt_columns(df: DataFrame, cols: Sequence[str], key: str, mode: str = "GCM") -> DataFrame:
    """Reverse :func:`encrypt_columns`; values come back as strings."""
    k = F.lit(key)
    return df.withColumns({c: F.aes_decrypt(F.unbase64(F.col(c)), k, F.lit(mode)).cast("string") for c in cols})


def guarded_delete(df: DataFrame, cond: Column, forbidden: Column) -> tuple[DataFrame, bool]:
    """Delete rows where ``cond`` is true unless one of them is ``forbidden``.

    Returns ``(result, refused)``.  The check is a limited existence query (one
    row at most reaches the driver); a refused delete returns the input.
    """
    hit = F.coalesce(cond, F.lit(False)) & F.coalesce(forbidden, F.lit(False))
    refused = df.filter(hit).limit(1).count() > 0
    if refused:
        return df, True
    return df.filter(~F.coalesce(cond, F.lit(False))), False


def reconcile(bronze: DataFrame, silver: DataFrame, by: Sequence[str], id_col: str, amount: str) -> DataFrame:
    """Compare two layers per group: row and distinct-id counts against silver rows and amounts."""
    b = bronze.groupBy(*by).agg(F.count("*").alias("bronze_rows"), F.count_distinct(id_col).alias("bronze_txns"))
    s = silver.groupBy(*by).agg(F.count("*").alias("silver_rows"), F.sum(amount).alias("silver_amount"))
    j = b.join(s, list(by), "left")
    return j.select(*by, "bronze_rows", "bronze_txns",
                    F.coalesce(F.col("silver_rows"), F.lit(0)).alias("silver_rows"), "silver_amount",
                    (F.col("bronze_txns") == F.coalesce(F.col("silver_rows"), F.lit(0))).alias("counts_match"))
