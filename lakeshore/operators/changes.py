"""Merges, slowly changing dimensions and change data, without a table format.

Each operation takes the current table contents and a batch as DataFrames and
returns the new table contents as one plan; writing the result is the caller's
step.  Keys are matched column by column (never as concatenated text), and a
NULL key part never matches anything.

Change feeds use the columns ``_change_type`` (``insert``, ``update_preimage``,
``update_postimage``, ``delete``; NULL means insert), ``_commit_version`` and,
optionally, ``_commit_timestamp``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
COMMIT_TS = "_commit_timestamp"

OPEN_END = "9999-12-31"


def _fail_if(condition: Column, message: str) -> Column:
    """A filter predicate that is always true but raises when ``condition`` holds.

    Used to make a job fail lazily inside the plan instead of collecting data to
    the driver for a check.
    """
    return F.coalesce(F.when(condition, F.raise_error(F.lit(message))).cast("boolean"), F.lit(True))


def dedupe_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    fail_on_conflict: bool = False,
) -> DataFrame:
    """Keep one row per key: the first under ``order`` (e.g. latest timestamp first).

    The filter on ``row_number() == 1`` lets Spark add a partial
    ``WindowGroupLimit`` before the shuffle, so a heavily repeated key is cut
    down to one row per map task before it is exchanged.

    With ``fail_on_conflict`` the job raises when several rows tie on the order
    for one key but differ in some column; exact copies are merged silently.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    if not fail_on_conflict:
        return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
    cols = df.columns
    whole = F.struct(*[F.col(c) for c in cols])
    by_key = Window.partitionBy(*keys)
    top = df.withColumn("__rk", F.rank().over(w)).filter("__rk = 1").drop("__rk")
    checked = top.withColumn("__lo", F.min(whole).over(by_key)).withColumn("__hi", F.max(whole).over(by_key))
    msg = f"rows tied on the latest version differ for key ({', '.join(keys)})"
    checked = checked.filter(_fail_if(~F.col("__lo").eqNullSafe(F.col("__hi")), msg)).drop("__lo", "__hi")
    return checked.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def conflicting_keys(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Keys with several different rows at their latest ``ts``; exact copies don't count."""
    latest = df.withColumn("__rk", F.rank().over(Window.partitionBy(*keys).orderBy(F.col(ts).desc()))).filter("__rk = 1").drop("__rk")
    whole = F.struct(*df.columns)
    return latest.groupBy(*keys).agg(F.min(whole).alias("__lo"), F.max(whole).alias("__hi")).filter("NOT __lo <=> __hi").select(*keys)


def _key_match(t: str, s: str, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{t}.{k}") == F.col(f"{s}.{k}")
        cond = c if cond is None else cond & c
    return cond


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
    match_condition: Column | None = None,
    insert_values: dict[str, Column] | None = None,
    update_values: dict[str, Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``: update matches, insert the rest.

    * matched rows take ``update_cols`` from the source (all non-key source
      columns by default) when ``match_condition`` (over aliases ``t`` and
      ``s``) holds; ``update_values`` adds computed assignments;
    * unmatched source rows are inserted; target columns they lack are NULL,
      or come from ``insert_values``;
    * target rows without a source row stay unchanged.

    ``source`` must hold at most one row per key (see :func:`dedupe_latest`).
    One full outer join over the keys; presence markers decide each side.
    """
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.withColumn("__s", F.lit(True)).alias("s")
    joined = t.join(s, _key_match("t", "s", keys), "full_outer")
    matched = F.col("t.__t").isNotNull() & F.col("s.__s").isNotNull()
    if match_condition is not None:
        matched = matched & F.coalesce(match_condition, F.lit(False))
    only_s = F.col("t.__t").isNull()
    src_cols = set(source.columns)
    if update_cols is None:
        update_cols = [c for c in source.columns if c not in keys and c in target.columns]
    update_values = update_values or {}
    insert_values = insert_values or {}
    out = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        if c in keys:
            expr = F.when(only_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            if c in insert_values:
                ins = insert_values[c]
            elif c in src_cols:
                ins = F.col(f"s.{c}")
            else:
                ins = F.lit(None)
            if c in update_values:
                upd = update_values[c]
            elif c in update_cols:
                upd = F.col(f"s.{c}")
            else:
                upd = F.col(f"t.{c}")
            expr = F.when(only_s, ins).when(matched, upd).otherwise(F.col(f"t.{c}"))
        out.append(expr.cast(dtype).alias(c))
    return joined.select(*out)


def upsert_if_newer(target: DataFrame, source: DataFrame, keys: Sequence[str], ts: str,
                    update_cols: Sequence[str]) -> DataFrame:
    """Upsert where a match only updates if the source ``ts`` is strictly later."""
    return upsert(target, source, keys, update_cols=list(update_cols) + [ts],
                  match_condition=F.col(f"s.{ts}") > F.col(f"t.{ts}"))


def scd1(target: DataFrame, source: DataFrame, keys: Sequence[str], cols: Sequence[str], now,
         created: str = "created_at", updated: str = "updated_at") -> DataFrame:
    """Type 1: overwrite ``cols``; every match sets ``updated`` to ``now``; inserts set both stamps."""
    now_col = F.lit(now).cast(target.schema[updated].dataType)
    ins = {created: now_col, updated: now_col}
    for c in target.columns:
        if c not in keys and c not in cols and c not in ins:
            ins[c] = F.lit(None)
    return upsert(target, source, keys, update_cols=cols, update_values={updated: now_col}, insert_values=ins)


def _current_match(target: DataFrame, source: DataFrame, keys: Sequence[str], status: str, current: str):
    """Left-join source rows to the target's current rows (extra predicate in ON)."""
    cur = target.filter(F.col(status) == current)
    s = source.withColumn("__s", F.lit(True)).alias("s")
    c = cur.withColumn("__t", F.lit(True)).alias("t")
    return s.join(c, _key_match("t", "s", keys), "left")


def _close_current(target: DataFrame, closing: DataFrame, keys: Sequence[str], status: str, end: str,
                   current: str, closed: str, end_value: Column) -> DataFrame:
    """The target with the current rows of the keys in ``closing`` marked closed at ``end_value``."""
    hits = closing.select(*[F.col(k).alias(f"__c_{k}") for k in keys]).withColumn("__close", F.lit(True))
    cond = [target[k] == hits[f"__c_{k}"] for k in keys] + [target[status] == current]
    flagged = target.join(hits, cond, "left")
    hit = F.col("__close").isNotNull()
    updates = {status: F.when(hit, F.lit(closed)).otherwise(F.col(status)),
               end: F.when(hit, end_value).otherwise(F.col(end))}
    return flagged.select(*[updates.get(c, F.col(c)).alias(c) for c in target.columns])


def _open_versions(rows: DataFrame, target: DataFrame, status: str, start: str, end: str, current: str,
                   start_value: Column, end_value: Column) -> DataFrame:
    """New current rows in the target's schema: source attributes plus status and interval."""
    fixed = {status: F.lit(current), start: start_value, end: end_value}
    cols = []
    for f in target.schema.fields:
        value = fixed.get(f.name, F.col(f.name) if f.name in rows.columns else F.lit(None))
        cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def scd2(target: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str], as_of,
         status: str = "active_status", start: str = "start_date", end: str = "end_date",
         current: str = "Y", closed: str = "N", open_end=OPEN_END) -> DataFrame:
    """Type 2 history with half-open intervals.

    A source key whose tracked values differ NULL-safely from its current row
    closes that row at ``as_of`` and opens a new one from ``as_of`` to
    ``open_end``; unmatched source keys (NULL key parts included) open a row;
    everything else is kept.  ``source`` holds one row per key.
    """
    as_of_c = F.lit(as_of).cast("date")
    end_c = F.lit(open_end).cast("date")
    m = _current_match(target, source, keys, status, current)
    matched = F.col("t.__t").isNotNull()
    same = F.struct(*[F.col(f"s.{c}") for c in tracked]).eqNullSafe(F.struct(*[F.col(f"t.{c}") for c in tracked]))
    changed = matched & ~same
    closing = m.filter(changed).select(*[F.col(f"t.{k}").alias(k) for k in keys])
    new_rows = m.filter(changed | ~matched).select(*[F.col(f"s.{c}").alias(c) for c in source.columns])
    kept = _close_current(target, closing, keys, status, end, current, closed, as_of_c)
    return kept.unionByName(_open_versions(new_rows, target, status, start, end, current, as_of_c, end_c))


def scd2_by_timestamp(target: DataFrame, source: DataFrame, keys: Sequence[str], ts: str, as_of,
                      status: str = "active_status", start: str = "start_date", end: str = "end_date",
                      current: str = "Y", closed: str = "N") -> DataFrame:
    """Type 2 history driven by source timestamps, with inclusive intervals.

    A matched key whose source ``ts`` is later than its current ``start`` at
    midnight gets a new version whatever the values: the current row ends the
    day before ``as_of`` and a new row opens at ``as_of`` with an open (NULL)
    end.  A current row already starting on ``as_of`` is left alone, so one key
    never gets two versions on one day.  Unmatched source keys open a row.
    """
    as_of_c = F.lit(as_of).cast("date")
    m = _current_match(target, source, keys, status, current)
    matched = F.col("t.__t").isNotNull()
    newer = matched & (F.col(f"s.{ts}") > F.col(f"t.{start}").cast("timestamp_ntz")) & (F.col(f"t.{start}") != as_of_c)
    closing = m.filter(newer).select(*[F.col(f"t.{k}").alias(k) for k in keys])
    new_rows = m.filter(newer | ~matched).select(*[F.col(f"s.{c}").alias(c) for c in source.columns])
    kept = _close_current(target, closing, keys, status, end, current, closed, F.date_sub(as_of_c, 1))
    opened = _open_versions(new_rows, target, status, start, end, current, as_of_c, F.lit(None).cast("date"))
    return kept.unionByName(opened)


def scd3(target: DataFrame, source: DataFrame, keys: Sequence[str], col: str, prev_col: str) -> DataFrame:
    """Type 3: one row per key holding the current and the previous value of ``col``.

    ``target`` has ``keys``, ``col`` and ``prev_col``; ``source`` one row per key.
    A NULL-safe change shifts the current value into ``prev_col``; new source
    keys get a row with a NULL previous value.
    """
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.select(*keys, col).withColumn("__s", F.lit(True)).alias("s")
    j = t.join(s, _key_match("t", "s", keys), "full_outer")
    only_s = F.col("t.__t").isNull()
    matched = F.col("t.__t").isNotNull() & F.col("s.__s").isNotNull()
    changed = matched & ~F.col(f"s.{col}").eqNullSafe(F.col(f"t.{col}"))
    out = [F.when(only_s, F.col(f"s.{k}")).otherwise(F.col(f"t.{k}")).alias(k) for k in keys]
    out.append(F.when(only_s | changed, F.col(f"s.{col}")).otherwise(F.col(f"t.{col}")).alias(col))
    out.append(F.when(only_s, F.lit(None)).when(changed, F.col(f"t.{col}"))
               .otherwise(F.col(f"t.{prev_col}")).cast(target.schema[prev_col].dataType).alias(prev_col))
    return j.select(*out)


def newer_rows(source: DataFrame, ts: str, mark=None):
    """``(rows, new_mark)``: the rows of ``source`` later than the high-water ``mark``, all of them when it is None.

    The new mark is their largest ``ts``, or the old mark if there are none.  It
    is one scalar aggregate, and an upper bound of the rows, so what lands while
    they are being used waits for the next run.
    """
    ts_type = source.schema[ts].dataType
    if isinstance(mark, str):
        mark = datetime.fromisoformat(mark)

    def literal(value):
        # wall-clock text, so no session or machine time zone shifts the bound
        return F.lit(value.isoformat(sep=" ") if isinstance(value, datetime) else value).cast(ts_type)

    rows = source if mark is None else source.filter(F.col(ts) > literal(mark))
    new_mark = rows.agg(F.max(ts)).first()[0]
    return (rows, mark) if new_mark is None else (rows.filter(F.col(ts) <= literal(new_mark)), new_mark)


def incremental_load(target: DataFrame | None, source: DataFrame, keys: Sequence[str], ts: str, mark=None):
    """Upsert the rows of ``source`` later than the high-water ``mark``.

    Returns ``(new_table, new_mark)``.  The batch is what :func:`newer_rows`
    finds, reduced to the latest ``ts`` per key; batch rows replace their key's
    row in every column.
    """
    batch, new_mark = newer_rows(source, ts, mark)
    batch = dedupe_latest(batch, keys, [F.col(ts).desc()])
    return (batch if target is None else upsert(target, batch, keys)), new_mark


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true, computed from the old values."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c, v in assignments.items()})


def normalized_feed(feed: DataFrame) -> DataFrame:
    """Drop before-images; a NULL change type becomes ``insert``."""
    f = feed.withColumn(CHANGE_TYPE, F.coalesce(F.col(CHANGE_TYPE), F.lit("insert")))
    return f.filter(F.col(CHANGE_TYPE) != "update_preimage")


def change_rank(type_col: str = CHANGE_TYPE) -> list[Column]:
    """Order of changes committed in one version, latest first.

    A non-delete outranks a delete; an update's after-image outranks an insert
    of the same version (the update applies to the inserted row); remaining
    ties are broken by the values so the choice never depends on row order.
    """
    t = F.col(type_col)
    return [F.when(t == "delete", 2).when(t == "insert", 1).otherwise(0).asc()]


def latest_changes(feed: DataFrame, keys: Sequence[str], from_version=None, to_version=None,
                   value_cols: Sequence[str] = ()) -> DataFrame:
    """Each key's latest change within the version range.

    Before-images are ignored and a NULL change type counts as an insert;
    changes of one version are ordered by :func:`change_rank`.
    """
    f = feed
    if from_version is not None:
        f = f.filter(F.col(VERSION) >= from_version)
    if to_version is not None:
        f = f.filter(F.col(VERSION) <= to_version)
    f = normalized_feed(f)
    values = value_cols or [c for c in f.columns if c not in (*keys, CHANGE_TYPE, VERSION, COMMIT_TS)]
    order = [F.col(VERSION).desc(), *change_rank(), *[F.col(c).desc() for c in values]]
    return dedupe_latest(f, keys, order)


def snapshot_as_of(history: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                   version=None, ts=None) -> DataFrame:
    """Table contents at a version, or at the last version committed by ``ts``.

    Exactly one of ``version`` and ``ts`` may be given; neither means latest.
    """
    if version is not None and ts is not None:
        raise ValueError("give a version or a timestamp, not both")
    h = history
    if ts is not None:
        h = h.filter(F.col(COMMIT_TS) <= F.lit(ts).cast(history.schema[COMMIT_TS].dataType))
    last = latest_changes(h, keys, to_version=version, value_cols=value_cols)
    return last.filter(F.col(CHANGE_TYPE) != "delete").select(*keys, *value_cols)


def change_feed(old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                version) -> DataFrame:
    """Rows that turn snapshot ``old`` into ``new``: inserts, deletes, before/after images.

    One full outer join by key; each side's presence marker decides the change,
    and updated keys emit their two images through one ``explode``.
    """
    o = old.select(*keys, *value_cols).withColumn("__o", F.lit(True)).alias("o")
    n = new.select(*keys, *value_cols).withColumn("__n", F.lit(True)).alias("n")
    j = o.join(n, _key_match("o", "n", keys), "full_outer")
    in_o, in_n = F.col("o.__o").isNotNull(), F.col("n.__n").isNotNull()
    same = F.struct(*[F.col(f"o.{c}") for c in value_cols]).eqNullSafe(F.struct(*[F.col(f"n.{c}") for c in value_cols]))
    key_exprs = [F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k) for k in keys]
    old_img = F.struct(F.lit("update_preimage").alias("t"), *[F.col(f"o.{c}").alias(c) for c in value_cols])
    new_img = F.struct(F.lit("update_postimage").alias("t"), *[F.col(f"n.{c}").alias(c) for c in value_cols])
    ins = F.struct(F.lit("insert").alias("t"), *[F.col(f"n.{c}").alias(c) for c in value_cols])
    dele = F.struct(F.lit("delete").alias("t"), *[F.col(f"o.{c}").alias(c) for c in value_cols])
    images = (F.when(in_o & in_n & ~same, F.array(old_img, new_img))
              .when(in_n & ~in_o, F.array(ins))
              .when(in_o & ~in_n, F.array(dele)))
    out = j.filter(~(in_o & in_n & same)).select(*key_exprs, F.explode(images).alias("__img"))
    return out.select(*keys, *[F.col(f"__img.{c}").alias(c) for c in value_cols],
                      F.col("__img.t").alias(CHANGE_TYPE), F.lit(version).cast("bigint").alias(VERSION))


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  derive: dict[str, Column] | None = None) -> DataFrame:
    """Carry a key's latest change into a derived table.

    ``changes`` holds one latest change per key (see :func:`latest_changes`).
    Target rows of every changed key are removed (left anti join) and the
    derived form of each non-delete change is added back, so a delete removes
    the key and any other change upserts it.
    """
    derive = derive or {}
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    upserts = changes.filter(F.col(CHANGE_TYPE) != "delete")
    cols = [F.col(k) for k in keys] + [e.alias(n) for n, e in derive.items()]
    upserts = upserts.select(*cols) if derive else upserts.select(*target.columns)
    return kept.unionByName(upserts.select(*target.columns))


def restore_to(history: DataFrame, keys: Sequence[str], value_cols: Sequence[str], version=None, ts=None):
    """Compensating changes that bring the latest snapshot back to an earlier one.

    The rows are stamped with the next version after the history's highest, so
    appending them keeps the history intact.
    """
    latest_version = history.agg(F.max(VERSION)).first()[0]
    current = snapshot_as_of(history, keys, value_cols)
    goal = snapshot_as_of(history, keys, value_cols, version=version, ts=ts)
    return change_feed(current, goal, keys, value_cols, (latest_version or 0) + 1)


def prune_history(history: DataFrame, keys: Sequence[str], cutoff) -> DataFrame:
    """Drop history rows no snapshot at or after ``cutoff`` needs.

    Rows committed after the cutoff stay unchanged.  Of the rest, each key keeps
    only its latest change at the cutoff (before-images ignored, a non-delete
    outranking a delete within a version, and a stated type an otherwise equal
    NULL), and only if it is not a delete.
    """
    cut = F.lit(cutoff).cast(history.schema[COMMIT_TS].dataType)
    later = history.filter(F.col(COMMIT_TS) > cut)
    early = history.filter(F.col(COMMIT_TS) <= cut).withColumn(
        "__type", F.coalesce(F.col(CHANGE_TYPE), F.lit("insert")))
    early = early.filter(F.col("__type") != "update_preimage")
    values = [c for c in history.columns if c not in (*keys, CHANGE_TYPE, VERSION, COMMIT_TS)]
    order = [F.col(VERSION).desc(), *change_rank("__type"), *[F.col(c).desc() for c in values], F.col(CHANGE_TYPE).desc_nulls_last()]
    last = dedupe_latest(early, keys, order).filter(F.col("__type") != "delete").drop("__type")
    return later.unionByName(last)


def with_surrogate_key(df: DataFrame, order: Sequence[Column], name: str = "sk", start: int = 1) -> DataFrame:
    """Dense unique ids from ``start`` in the given total order, computed at scale.

    Uses :func:`lakeshore.operators.sorting.with_position`, which range-partitions
    on the order instead of numbering rows in a single task.
    """
    from lakeshore.operators.sorting import with_position

    return with_position(df, order, name=name, start=start)


def version_history(versions: DataFrame, keys: Sequence[str], ts: str, tracked: Sequence[str], ties: Sequence[str] = (),
                    start: str = "valid_from", end: str = "valid_to", status: str = "active_status") -> DataFrame:
    """Type 2 history with half-open intervals, built from all landed versions of each key.

    Versions follow ``ts``; of several at one time the greatest in ``ties``
    counts.  A version whose ``tracked`` values all equal those before it opens
    no row.  Rows without a key or time are left out.  All windows share one
    shuffle by key.
    """
    series = Window.partitionBy(*keys).orderBy(F.col(ts).asc(), *[F.col(c).desc() for c in ties])
    by_time = Window.partitionBy(*keys).orderBy(F.col(ts).asc())
    values = F.struct(*tracked)
    rows = versions.dropna(subset=[*keys, ts]).withColumn("__before", F.lag(ts).over(series))
    rows = rows.filter(F.col("__before").isNull() | (F.col("__before") != F.col(ts)))
    rows = rows.withColumn("__last", F.lag(values).over(by_time)).filter(~values.eqNullSafe(F.col("__last")))
    following = F.lead(ts).over(by_time)
    open_end = F.lit(f"{OPEN_END} 00:00:00").cast(versions.schema[ts].dataType)
    return rows.select(*keys, *tracked, F.col(ts).alias(start), F.coalesce(following, open_end).alias(end),
                       F.when(following.isNull(), "Y").otherwise("N").alias(status))


def unsound_histories(dim: DataFrame, keys: Sequence[str], status: str = "active_status", start: str = "start_date",
                      end: str = "end_date", current: str = "Y") -> DataFrame:
    """Keys of a half-open type 2 history without exactly one current row, or with two rows sharing a day.

    A row that ends on or before its start covers no day.  Every row is compared
    with the latest end of all rows before it, so a long row that spans several
    later ones is found too.  Rows with a NULL key part are left out.
    """
    covers = F.col(end) > F.col(start)
    earlier = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    shared = covers & (F.max(F.when(covers, F.col(end))).over(earlier) > F.col(start))
    flagged = dim.dropna(subset=list(keys)).withColumn("__shared", F.coalesce(shared, F.lit(False)))
    per_key = flagged.groupBy(*keys).agg(F.count_if(F.col(status) == current).alias("current_rows"),
                                         F.bool_or("__shared").alias("has_overlap"))
    return per_key.filter((F.col("current_rows") != 1) | F.col("has_overlap"))


def history_violations(dim: DataFrame, keys: Sequence[str], status: str = "active_status", start: str = "start_date",
                       end: str = "end_date", current: str = "Y", inclusive: bool = False) -> DataFrame:
    """Keys of a type 2 history without exactly one current row, or with overlapping intervals.

    Rows of a key are taken in start order and each is compared with the one
    before it; an open (NULL) end counts as never ending.  ``inclusive`` says
    whether an interval contains its end date.  Returns per offending key its
    rows, current rows and overlaps.
    """
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.lag(F.coalesce(F.col(end), F.lit(OPEN_END).cast("date"))).over(w)
    overlap = (prev_end >= F.col(start)) if inclusive else (prev_end > F.col(start))
    flagged = dim.withColumn("__overlap", F.coalesce(overlap, F.lit(False)))
    per_key = flagged.groupBy(*keys).agg(F.count("*").alias("n_rows"),
                                        F.count_if(F.col(status) == current).alias("n_current"),
                                        F.count_if("__overlap").alias("n_overlaps"))
    return per_key.filter((F.col("n_current") != 1) | (F.col("n_overlaps") > 0))
