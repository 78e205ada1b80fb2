"""Grouped and whole-table aggregates.

All aggregates are expressed with ``groupBy().agg()`` so Spark aggregates
partially before the shuffle.  Where a result is a per-group collection, the
group is first reduced to (value, count) rows so a hot group ships one row per
distinct value rather than one per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import work_dir

CODE_POINTS = r"(?s)."  # one match per Unicode code point (surrogate pairs stay whole)


def code_points(col: Column) -> Column:
    """The code points of a string as an array of one-character strings."""
    return F.regexp_extract_all(col, F.lit(CODE_POINTS), 0)


def group_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Row count plus the sum of each measure per group."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *[F.sum(m).alias(f"sum_{m}") for m in measures])


def column_bounds(df: DataFrame, cols: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Whole-table count plus min and max of each column in one pass."""
    aggs = [F.count("*").alias(count_name)]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove duplicate rows (NULL equals NULL)."""
    return (df.select(*cols) if cols else df).distinct()


def collect_values(df: DataFrame, keys: Sequence[str], col: str, list_name: str, set_name: str) -> DataFrame:
    """Per group, the sorted non-NULL values with repeats, and the sorted distinct values.

    Values are counted per (group, value) before grouping, so the collected
    array per group has one entry per distinct value; the list with repeats is
    rebuilt from the counts.  A group whose values are all NULL gets two empty
    arrays (``collect_list`` skips the NULL entries).
    """
    counted = df.groupBy(*keys, col).agg(F.count("*").alias("__n"))
    entry = F.when(F.col(col).isNotNull(), F.struct(F.col(col).alias("v"), "__n"))
    grouped = counted.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("__vc"))
    vc = F.col("__vc")
    lst = F.flatten(F.transform(vc, lambda x: F.array_repeat(x["v"], x["__n"].cast("int"))))
    st = F.transform(vc, lambda x: x["v"])
    return grouped.select(*keys, lst.alias(list_name), st.alias(set_name))


def string_agg(df: DataFrame, keys: Sequence[str], col: str, sep: str, order: Sequence[str],
               out: str, descending: bool = False) -> DataFrame:
    """Join a group's non-NULL values with ``sep`` in ``order``; '' when all are NULL."""
    item = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], F.col(col).alias("v"))
    g = df.groupBy(*keys).agg(F.collect_list(F.when(F.col(col).isNotNull(), item)).alias("__items"),
                              F.count("*").alias("__n"))
    items = F.array_sort(F.col("__items"))
    if descending:
        items = F.reverse(items)
    return g.select(*keys, F.array_join(F.transform(items, lambda x: x["v"]), sep).alias(out), F.col("__n"))


def item_frequency(df: DataFrame, array_col: str, item: str = "item", out: str = "n") -> DataFrame:
    """How often each array element occurs over all arrays (repeats counted)."""
    return df.select(F.explode(array_col).alias(item)).groupBy(item).agg(F.count("*").alias(out))


def tokens_single_space(col: Column) -> Column:
    """Split at every U+0020; adjacent, leading and trailing spaces give empty tokens."""
    return F.split(col, " ", -1)


def tokens_whitespace(col: Column) -> Column:
    """Maximal runs of non-whitespace characters (Unicode white space)."""
    return F.regexp_extract_all(col, F.lit(r"(?U)\S+"), 0)


def word_count(df: DataFrame, col: str, tokenizer=tokens_single_space, word: str = "word",
               out: str = "count") -> DataFrame:
    """Word frequencies with partial aggregation; sort with ``orderBy`` when writing."""
    return df.select(F.explode(tokenizer(F.col(col))).alias(word)).groupBy(word).agg(F.count("*").alias(out))


def total_words(df: DataFrame, col: str, keys: Sequence[str] = (), out: str = "n_words") -> DataFrame:
    """Number of whitespace-separated words per group (or overall)."""
    n = F.size(tokens_whitespace(F.col(col)))
    return df.groupBy(*keys).agg(F.sum(n).cast("bigint").alias(out))


def approx_summary(df: DataFrame, keys: Sequence[str], col: str, distinct_col: str | None = None,
                   quantiles: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000,
                   rsd: float = 0.02) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) and distinct counts per group."""
    aggs = [F.count(col).alias("n_values"),
            F.percentile_approx(col, list(quantiles), accuracy).alias("__q")]
    if distinct_col:
        aggs.append(F.approx_count_distinct(distinct_col, rsd).alias("approx_distinct"))
    g = df.groupBy(*keys).agg(*aggs)
    dtype = df.schema[col].dataType
    qs = [F.col("__q")[i].cast(dtype).alias(f"p{int(round(q * 100)):02d}") for i, q in enumerate(quantiles)]
    rest = ["approx_distinct"] if distinct_col else []
    return g.select(*keys, "n_values", *qs, *rest)


def group_metrics(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Count, non-NULL count, sum, average, min and max in one pass."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), F.count(col).alias("n_values"),
                                 F.sum(col).alias("total"), F.avg(col).alias("average"),
                                 F.min(col).alias("minimum"), F.max(col).alias("maximum"))


def modal_value(df: DataFrame, keys: Sequence[str], col: str, n_value: str = "n_value",
                n_key: str = "n_key") -> DataFrame:
    """Most frequent non-NULL value per key, ties kept, with the key's total row count.

    One grouped count per (key, value), NULL values included; the key's total
    and the ranking are windows over those counted rows (one row per distinct
    value), which share one exchange.
    """
    counts = df.groupBy(*keys, col).agg(F.count("*").alias(n_value))
    by_key = Window.partitionBy(*keys)
    ranked = counts.withColumns({
        n_key: F.sum(n_value).over(by_key).cast("bigint"),
        "__top": F.max(F.when(F.col(col).isNotNull(), F.col(n_value))).over(by_key)})
    return ranked.filter(F.col(col).isNotNull() & (F.col(n_value) == F.col("__top"))).drop("__top")


def threshold_report(df: DataFrame, category: str, year: Column, value: str, threshold,
                     out_total: str = "total_amount", out_grand: str = "category_total",
                     grade: str = "grade") -> DataFrame:
    """Per category and year totals, zero for absent years, and a grade of the grand total.

    Totals are aggregated per (category, year).  The set of years is a short,
    calendar-bounded list taken from the data; the category totals are pivoted
    over it (one row per category, absent years filled with 0) and unpivoted
    back, so no cross join is planned.  The grade compares the category's
    total over all years with ``threshold``: 'above', 'equal' or 'below'.
    """
    d = df.withColumn("__year", year)
    work_dir(df.sparkSession)
    # stored once, so that listing the years doesn't run the input a second time
    totals = d.groupBy(category, "__year").agg(F.sum(value).alias("__t")).checkpoint()
    years = sorted(r[0] for r in totals.select("__year").distinct().collect())
    dtype = totals.schema["__t"].dataType
    if not years:
        return totals.select(F.col(category), F.col("__year").cast("int").alias("year"),
                             F.col("__t").alias(out_total), F.col("__t").alias(out_grand), F.lit("").alias(grade)).limit(0)
    wide = totals.groupBy(category).pivot("__year", years).agg(F.first("__t"))
    names = [str(y) for y in years]
    wide = wide.withColumns({n: F.coalesce(F.col(f"`{n}`"), F.lit(0).cast(dtype)) for n in names})
    grand = sum((F.col(f"`{n}`") for n in names[1:]), F.col(f"`{names[0]}`"))
    wide = wide.withColumn(out_grand, grand.cast(dtype))
    long = wide.unpivot([category, out_grand], names, "__y", out_total)
    th = F.lit(threshold).cast(dtype)
    g = F.when(F.col(out_grand) > th, "above").when(F.col(out_grand) == th, "equal").otherwise("below")
    return long.select(category, F.col("__y").cast("int").alias("year"), F.col(out_total).cast(dtype).alias(out_total),
                       out_grand, g.alias(grade))


def char_frequency(df: DataFrame, col: str, keys: Sequence[str], ch: str = "ch", out: str = "n") -> DataFrame:
    """Occurrences of each code point per group (case-sensitive, spaces included)."""
    chars = df.filter(F.col(col).isNotNull()).select(*keys, F.explode(code_points(F.col(col))).alias(ch))
    return chars.groupBy(*keys, ch).agg(F.count("*").alias(out))


def anagram_signature(col: Column) -> Column:
    """The code points of a string sorted ascending and joined."""
    return F.array_join(F.array_sort(code_points(col)), "")


def anagram_groups(df: DataFrame, col: str, signature: str = "signature", members: str = "members") -> DataFrame:
    """Groups of at least two distinct values made of the same characters."""
    names = df.filter(F.col(col).isNotNull()).select(col).distinct()
    g = names.groupBy(anagram_signature(F.col(col)).alias(signature)).agg(
        F.array_sort(F.collect_list(col)).alias(members))
    return g.filter(F.size(members) >= 2)


def unpaired_values(df: DataFrame, keys: Sequence[str], value: Column, name: str, out: str = "occurrences") -> DataFrame:
    """Values seen an odd number of times per group."""
    return (df.groupBy(*keys, value.alias(name)).agg(F.count("*").alias(out)).filter(F.col(out) % 2 == 1))
