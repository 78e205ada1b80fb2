"""Window analytics over keyed, ordered series, built to survive hot keys.

A plain ``Window.partitionBy(key)`` puts a whole key's rows into one task.
When one account may hold a large share of all rows, that task becomes the
job.  The series operators here therefore accept a ``segment`` expression: a
column that never decreases along the order (for example the hour of an event
time).  Each operator then

1. runs its window inside ``(key, segment)`` only,
2. summarises every segment in one small row (totals, first/last values,
   minima, counts),
3. computes a carry-in per segment with a window over those summaries, and
4. joins the carry-in back on ``(key, segment)``; that side is already
   partitioned on those columns by step 1, so only the summary moves.

Without ``segment`` the operators fall back to a single window per key, which
is the right plan for keys of bounded size (for example daily totals).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import work_dir

UNB = Window.unboundedPreceding
UNF = Window.unboundedFollowing


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in order]


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_group_totals(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Attach group aggregates (sum, max, count, ...) to every row of the group.

    Computed as a grouped aggregate (partial aggregation before the shuffle)
    joined back on the keys, not as ``agg().over(partitionBy(keys))``: adaptive
    execution can broadcast the small side or split a skewed key in the join,
    while a window would put a hot key into one task.
    """
    totals = df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])
    return df.join(totals, list(keys), "left")


def top_by_total(df: DataFrame, group: Sequence[str], entity: Sequence[str], value: str,
                 out: str = "total_amount") -> DataFrame:
    """Entities with the highest total of ``value`` per group, ties kept.

    Totals are aggregated first, so the ranking window only sees one row per
    (group, entity); ``rank() == 1`` plans as a partial ``WindowGroupLimit``.
    """
    totals = df.groupBy(*group, *entity).agg(F.sum(value).alias(out))
    w = Window.partitionBy(*group).orderBy(F.col(out).desc())
    return totals.withColumn("__rk", F.rank().over(w)).filter("__rk = 1").drop("__rk")


def with_ranks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tiebreak: Sequence[Column] = (),
               row_no: str = "row_no", rank: str = "rank", dense: str = "dense_rank") -> DataFrame:
    """Row number, rank and dense rank per key; ``tiebreak`` only orders row numbers."""
    w_rows = Window.partitionBy(*keys).orderBy(*order, *tiebreak)
    w_vals = Window.partitionBy(*keys).orderBy(*order)
    return df.select("*", F.row_number().over(w_rows).alias(row_no), F.rank().over(w_vals).alias(rank),
                     F.dense_rank().over(w_vals).alias(dense))


def ranks_by_value_desc(df: DataFrame, keys: Sequence[str], value: str, tiebreak: str,
                        row_no: str = "row_no", rank: str = "rank", dense: str = "dense_rank") -> DataFrame:
    """Row number, rank and dense rank by ``value`` descending (NULLs last) per key, however many rows a key or a value has.

    Rows are cut into ranges of (keys, value, ``tiebreak``), so a large key, and
    even one frequent value of it, spans several tasks.  Each range ranks its own
    rows; one summary row per key and range then tells how many rows and distinct
    values lie before it, and where a value began that continues from the range
    before.  The ranges are checkpointed, as their borders come from a sample.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_dir(df.sparkSession)
    falling = F.col(value).desc_nulls_last()
    ranged = df.repartitionByRange(n, *keys, falling, F.col(tiebreak).asc())
    # a struct compares equal where its fields are NULL, so rows without a key join too
    ranged = ranged.select("*", F.struct(*keys).alias("__key"), F.spark_partition_id().alias("__range")).checkpoint()
    part = ["__key", "__range"]
    d = with_ranks(ranged, part, [falling], [F.col(tiebreak).asc()], "__rn", "__rk", "__dr")

    held = F.struct(value)
    summary = d.groupBy(*part).agg(F.max("__rn").alias("n"), F.max("__dr").alias("distinct"), F.max("__rk").alias("last_rank"),
                                   F.min_by(held, "__rn").alias("first"), F.max_by(held, "__rn").alias("last"))
    ranges = Window.partitionBy("__key").orderBy("__range")
    before = ranges.rowsBetween(UNB, -1)
    summary = summary.withColumns({"continues": F.coalesce(F.lag("last").over(ranges) == F.col("first"), F.lit(False)),
                                   "rows": F.coalesce(F.sum("n").over(before), F.lit(0))})
    begun = F.when(~F.col("continues") | (F.col("distinct") > 1), F.col("rows") + F.col("last_rank"))
    summary = summary.withColumn("last_begun", F.last(begun, ignorenulls=True).over(ranges.rowsBetween(UNB, 0)))
    carry = summary.select(*part, "rows", F.when(F.col("continues"), F.lag("last_begun").over(ranges)).alias("first_rank"),
                           (F.coalesce(F.sum("distinct").over(before), F.lit(0))
                            - F.sum(F.col("continues").cast("int")).over(ranges.rowsBetween(UNB, 0))).alias("values"))
    carry = carry.select(*part, *[F.col(c).alias(f"__{c}") for c in ("rows", "first_rank", "values")])
    ranked = F.when(F.col("__dr") == 1, F.col("__first_rank"))
    return d.join(carry, part).select(*df.columns, (F.col("__rows") + F.col("__rn")).cast("int").alias(row_no),
                                      F.coalesce(ranked, F.col("__rows") + F.col("__rk")).cast("int").alias(rank),
                                      (F.col("__values") + F.col("__dr")).cast("int").alias(dense))


def _segmented(df: DataFrame, keys: Sequence[str], segment: Column):
    d = df.withColumn("__seg", segment)
    return d, [*keys, "__seg"]


def _join_carry(d: DataFrame, carry: DataFrame, part: Sequence[str]) -> DataFrame:
    return d.join(carry, list(part), "left")


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                segment: Column | None = None) -> DataFrame:
    """Running sum of non-NULL ``value`` per key in ``order``; NULL while all are NULL."""
    if segment is None:
        w = Window.partitionBy(*keys).orderBy(*_order_cols(order)).rowsBetween(UNB, 0)
        return df.withColumn(out, F.sum(value).over(w))
    dtype = df.withColumn("__t", F.sum(value).over(Window.partitionBy(*keys))).schema["__t"].dataType
    d, part = _segmented(df, keys, segment)
    inner = Window.partitionBy(*part).orderBy(*_order_cols(order)).rowsBetween(UNB, 0)
    d = d.withColumn("__local", F.sum(value).over(inner))
    summary = d.groupBy(*part).agg(F.sum(value).alias("__tot"))
    before = Window.partitionBy(*keys).orderBy("__seg").rowsBetween(UNB, -1)
    carry = summary.select(*part, F.sum("__tot").over(before).alias("__carry"))
    j = _join_carry(d, carry, part)
    total = F.when(F.col("__local").isNull() & F.col("__carry").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0)))
    return j.select(*df.columns, total.cast(dtype).alias(out))


def month_to_date(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], value: str,
                  out: str = "mtd_amount", segment: Column | None = None) -> DataFrame:
    """Running total per key that restarts each calendar month (year and month)."""
    d = df.withColumn("__month", F.year(F.col(ts)) * 12 + F.month(F.col(ts)))
    return running_sum(d, [*keys, "__month"], order, value, out, segment).drop("__month")


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, out: str,
                 segment: Column | None = None) -> DataFrame:
    """Carry the last non-NULL ``col`` forward per key; leading NULLs stay NULL."""
    return fill_groups(df, keys, order, col, run_no=None, run_value=out, segment=segment)


def fill_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                run_no: str | None = "run_no", run_value: str = "run_value",
                segment: Column | None = None) -> DataFrame:
    """Number the runs that start at each non-NULL ``col`` and attach the run's value.

    ``run_no`` counts the non-NULL values up to and including the row (0 before
    the first); ``run_value`` is the value that started the run, which is the
    forward-filled value.
    """
    if segment is None:
        w = Window.partitionBy(*keys).orderBy(*_order_cols(order)).rowsBetween(UNB, 0)
        cols = {run_value: F.last(col, ignorenulls=True).over(w)}
        if run_no:
            cols = {run_no: F.count(col).over(w), **cols}
        return df.withColumns(cols)
    d, part = _segmented(df, keys, segment)
    inner = Window.partitionBy(*part).orderBy(*_order_cols(order)).rowsBetween(UNB, 0)
    d = d.withColumns({"__lcnt": F.count(col).over(inner), "__llast": F.last(col, ignorenulls=True).over(inner)})
    # rows without a key see only their own segment; without them, rows and summary read the same shuffle
    keyless = F.lit(False)
    for k in keys:
        keyless = keyless | F.col(k).isNull()
    series = d.filter(~keyless)
    summary = series.groupBy(*part).agg(F.min("__lcnt").alias("__sfirst"), F.max("__lcnt").alias("__scnt"),
                                        F.max_by("__llast", "__lcnt").alias("__slast"))
    before = Window.partitionBy(*keys).orderBy("__seg").rowsBetween(UNB, -1)
    carry = summary.select(*part, "__sfirst", F.coalesce(F.sum("__scnt").over(before), F.lit(0)).alias("__ccnt"),
                           F.last("__slast", ignorenulls=True).over(before).alias("__clast"))
    if not run_no:
        carry = carry.filter("__sfirst = 0")  # a segment that begins with a value needs none from before
    j = _join_carry(series, carry.drop("__sfirst"), part).unionByName(d.filter(keyless), allowMissingColumns=True)
    out = [*df.columns]
    exprs = []
    if run_no:
        exprs.append((F.col("__lcnt") + F.coalesce(F.col("__ccnt"), F.lit(0))).cast("bigint").alias(run_no))
    exprs.append(F.coalesce(F.col("__llast"), F.col("__clast")).alias(run_value))
    return j.select(*out, *exprs)


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                    prev: str = "prev_value", nxt: str = "next_value",
                    segment: Column | None = None) -> DataFrame:
    """Previous and next ``col`` in each key's series (NULL at the ends)."""
    if segment is None:
        w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
        return df.withColumns({prev: F.lag(col).over(w), nxt: F.lead(col).over(w)})
    d, part = _segmented(df, keys, segment)
    inner = Window.partitionBy(*part).orderBy(*_order_cols(order))
    d = d.withColumns({"__lag": F.lag(col).over(inner), "__lead": F.lead(col).over(inner),
                       "__rn": F.row_number().over(inner),
                       "__cnt": F.count("*").over(Window.partitionBy(*part))})
    summary = d.groupBy(*part).agg(F.min_by(col, _order_struct(order)).alias("__first"),
                                   F.max_by(col, _order_struct(order)).alias("__last"))
    w = Window.partitionBy(*keys).orderBy("__seg")
    carry = summary.select(*part, F.lag("__last").over(w).alias("__pl"), F.lead("__first").over(w).alias("__nf"))
    j = _join_carry(d, carry, part)
    return j.select(*df.columns, F.when(F.col("__rn") == 1, F.col("__pl")).otherwise(F.col("__lag")).alias(prev),
                    F.when(F.col("__rn") == F.col("__cnt"), F.col("__nf")).otherwise(F.col("__lead")).alias(nxt))


def best_run(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str = "best_run",
             segment: Column | None = None) -> DataFrame:
    """Largest sum of a non-empty contiguous run per key (rows with NULL value excluded).

    With prefix sums ``P`` (``P_0 = 0``) the answer is ``max_j (P_j - min(0,
    min_{i<j} P_i))``.  Per segment, local prefix sums give the in-segment best
    and the segment's total, minimum and maximum prefix; the carry-in is the
    running total and running minimum prefix of earlier segments.
    """
    rows = df.filter(F.col(value).isNotNull())
    dtype = rows.select(F.sum(value).alias("s")).schema["s"].dataType
    if segment is None:
        segment = F.lit(0)
    d, part = _segmented(rows, keys, segment)
    inner = Window.partitionBy(*part).orderBy(*_order_cols(order))
    d = d.withColumn("__p", F.sum(value).over(inner.rowsBetween(UNB, 0)))
    d = d.withColumn("__pm", F.min("__p").over(inner.rowsBetween(UNB, -1)))
    d = d.withColumn("__g", F.col("__p") - F.least(F.lit(0), F.coalesce(F.col("__pm"), F.lit(0))))
    summary = d.groupBy(*part).agg(F.sum(value).alias("__tot"), F.min("__p").alias("__minp"),
                                   F.max("__p").alias("__maxp"), F.max("__g").alias("__lbest"))
    before = Window.partitionBy(*keys).orderBy("__seg").rowsBetween(UNB, -1)
    s = summary.withColumn("__c", F.coalesce(F.sum("__tot").over(before), F.lit(0)))
    s = s.withColumn("__m", F.least(F.lit(0), F.coalesce(F.min(F.col("__c") + F.col("__minp")).over(before), F.lit(0))))
    s = s.withColumn("__cand", F.greatest(F.col("__lbest"), F.col("__c") + F.col("__maxp") - F.col("__m")))
    return s.groupBy(*keys).agg(F.max("__cand").cast(dtype).alias(out))


def max_gain(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str = "max_gain",
             segment: Column | None = None) -> DataFrame:
    """Largest rise ``x_j - x_i`` with ``i`` before ``j`` per key, at least 0 (NULLs skipped)."""
    rows = df.filter(F.col(value).isNotNull())
    if segment is None:
        segment = F.lit(0)
    d, part = _segmented(rows, keys, segment)
    inner = Window.partitionBy(*part).orderBy(*_order_cols(order))
    d = d.withColumn("__g", F.col(value) - F.min(value).over(inner.rowsBetween(UNB, -1)))
    summary = d.groupBy(*part).agg(F.min(value).alias("__min"), F.max(value).alias("__max"),
                                   F.max("__g").alias("__lg"))
    before = Window.partitionBy(*keys).orderBy("__seg").rowsBetween(UNB, -1)
    s = summary.withColumn("__cm", F.min("__min").over(before))
    s = s.withColumn("__cand", F.greatest(F.col("__lg"), F.col("__max") - F.col("__cm")))
    dtype = rows.schema[value].dataType
    return s.groupBy(*keys).agg(F.greatest(F.lit(0), F.coalesce(F.max("__cand"), F.lit(0))).cast(dtype).alias(out))


def local_peaks(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Rows strictly above both neighbours in their key's series; a missing neighbour counts as lower.

    Intended for pre-aggregated series (for example one row per account and
    day), whose length per key is bounded.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    prev, nxt = F.lag(value).over(w), F.lead(value).over(w)
    d = df.withColumns({"__prev": prev, "__next": nxt})
    peak = (F.col("__prev").isNull() | (F.col(value) > F.col("__prev"))) & (
        F.col("__next").isNull() | (F.col(value) > F.col("__next")))
    return d.filter(peak).drop("__prev", "__next")


def series_leaders(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Rows strictly above every later row of their key's series; the last row always qualifies."""
    # latest row first: a frame that only grows keeps one running maximum
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    d = df.withColumn("__later", F.max(value).over(w))
    return d.filter(F.col("__later").isNull() | (F.col(value) > F.col("__later"))).drop("__later")


def swap_adjacent(df: DataFrame, keys: Sequence[str], pos: str, col: str, out: str) -> DataFrame:
    """Odd positions take the next row's value, even positions the previous one.

    Rows are partitioned by ``(keys, (pos + 1) div 2)``, so every window holds
    one pair and no key is ever gathered whole.  An odd last row keeps its own
    value.  Positions must run 1..n without gaps.
    """
    pair = F.floor((F.col(pos) + 1) / 2)
    w = Window.partitionBy(*keys, pair).orderBy(pos)
    odd = F.col(pos) % 2 == 1
    return df.withColumn(out, F.when(odd, F.coalesce(F.lead(col).over(w), F.col(col))).otherwise(F.lag(col).over(w)))
