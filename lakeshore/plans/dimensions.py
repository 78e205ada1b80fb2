"""Jobs over the staff table and the unit dimension: deletes, updates, merges and SCDs.

Each job that changes a table writes the new contents to a fresh location and
returns them read back; nothing is rewritten in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.user import map_column
from lakeshore.operators import changes as CH
from lakeshore.operators import layout as L
from lakeshore.operators import quality as Q
from lakeshore.operators.joins import semi_join_newer
from lakeshore.operators.reshape import unpivot
from lakeshore.plans.common import ts_ntz
from lakeshore.session import fresh_path, read_named

log = logging.getLogger(__name__)

UNIT_KEYS = ["pk1", "pk2"]
UNIT_DIMS = ["dim1", "dim2", "dim3", "dim4"]


def staff(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "staff")


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def latest_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows reduced to the latest ``updated_at`` per key; differing ties fail the job."""
    return CH.dedupe_latest(updates, keys, [F.col("updated_at").desc()], fail_on_conflict=True)


def latest_staff_updates(spark: SparkSession, root: str) -> DataFrame:
    """Staff changes reduced to the latest per id; among ties the greatest department, then age, then first name counts.

    Ids whose latest changes differ are stored as a report, and their number is logged.
    """
    updates = read_named(spark, root, "staff_updates")
    disputed = _store(spark, CH.conflicting_keys(updates, ["employee_id"], "updated_at"), "staff_conflicts")
    log.info("%d employee ids have latest changes that differ", disputed.count())
    return CH.dedupe_latest(updates, ["employee_id"], [F.col(c).desc_nulls_last() for c in ("updated_at", "department", "age", "first_name")])


def staff_delete_where(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite staff without rows where department = 'Audit' and age > 60 (unknown keeps the row)."""
    s = staff(spark, root)
    return _store(spark, CH.delete_where(s, (F.col("department") == "Audit") & (F.col("age") > 60)), "staff")


def staff_update_where(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite staff moving young Finance staff to 'New_Finance', stamping the update time."""
    s = staff(spark, root)
    cond = (F.col("department") == "Finance") & (F.col("age") < 30)
    out = CH.update_where(s, cond, {"department": F.lit("New_Finance"), "updated_at": ts_ntz("2025-01-01 00:00:00")})
    return _store(spark, out, "staff")


def guarded_staff_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete staff over 60 unless one of them is in Compliance; a refused delete writes nothing."""
    s = staff(spark, root)
    result, refused = Q.guarded_delete(s, F.col("age") > 60, F.col("department") == "Compliance")
    log.info("guarded_staff_delete: %s", "refused, a protected row matches" if refused else "applied")
    if refused:
        return result
    return _store(spark, result, "staff")


def upsert_staff_if_newer(spark: SparkSession, root: str) -> DataFrame:
    """Merge staff changes by id, updating department only for strictly newer changes; insert new ids."""
    src = latest_staff_updates(spark, root)
    out = CH.upsert_if_newer(staff(spark, root), src, ["employee_id"], "updated_at", ["department"])
    return _store(spark, out, "staff")


def scd1_staff_department(spark: SparkSession, root: str, now: str = "2025-01-01 00:00:00") -> DataFrame:
    """Type 1 on department: every match takes the source value and ``updated_at = now``."""
    src = latest_staff_updates(spark, root).select("employee_id", "department")
    out = CH.scd1(staff(spark, root), src, ["employee_id"], ["department"], ts_ntz(now))
    return _store(spark, out, "staff")


def scd2_units(spark: SparkSession, root: str, as_of: str = "2024-09-01") -> DataFrame:
    """Type 2 on the unit dimension: close changed rows at ``as_of``, open new versions, insert new keys."""
    target = read_named(spark, root, "unit_dim")
    src = latest_updates(read_named(spark, root, "unit_updates"), UNIT_KEYS)
    out = CH.scd2(target, src, UNIT_KEYS, UNIT_DIMS, as_of)
    return _store(spark, out, "unit_dim")


def scd2_units_by_timestamp(spark: SparkSession, root: str, as_of: str = "2024-09-01") -> DataFrame:
    """Type 2 driven by source timestamps: any later source row opens a new version."""
    target = read_named(spark, root, "unit_dim")
    src = latest_updates(read_named(spark, root, "unit_updates"), UNIT_KEYS)
    out = CH.scd2_by_timestamp(target, src, UNIT_KEYS, "updated_at", as_of)
    return _store(spark, out, "unit_dim")


def unit_scd3_target(unit_dim: DataFrame) -> DataFrame:
    """Current dim1 per key with the previous value from the key's latest closed row."""
    cur = unit_dim.filter(F.col("active_status") == "Y").select(*UNIT_KEYS, "dim1")
    closed = unit_dim.filter(F.col("active_status") == "N")
    prev = CH.dedupe_latest(closed, UNIT_KEYS, [F.col("end_date").desc(), F.col("start_date").desc()])
    prev = prev.select(*UNIT_KEYS, F.col("dim1").alias("prev_dim1"))
    return cur.join(prev, UNIT_KEYS, "left")


def unit_scd3(spark: SparkSession, root: str) -> DataFrame:
    """Type 3 on dim1: one row per key with the current and the previous value."""
    target = unit_scd3_target(read_named(spark, root, "unit_dim"))
    src = latest_updates(read_named(spark, root, "unit_updates"), UNIT_KEYS)
    return CH.scd3(target, src, UNIT_KEYS, "dim1", "prev_dim1")


def unit_dims_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Current unit rows as one row per attribute, NULL values kept."""
    cur = read_named(spark, root, "unit_dim").filter(F.col("active_status") == "Y").select(*UNIT_KEYS, *UNIT_DIMS)
    return unpivot(cur, UNIT_KEYS, UNIT_DIMS, "dim_name", "dim_value")


def create_staff_table(spark: SparkSession, root: str, name: str = "hr.staff") -> DataFrame:
    """Create database ``hr`` and replace table ``hr.staff`` with the staff rows that have a department."""
    rows = staff(spark, root).filter(F.col("department").isNotNull())
    return L.create_table(spark, name, rows, location=fresh_path(spark, "hr_staff"))


def migrate_staff_table(spark: SparkSession, root: str, database: str = "hr_migration") -> DataFrame:
    """Evolve the staff table into ``staff_v2``: add ``grade``, rename last_name to surname, reorder.

    The old name is dropped and the new table records ``schema_version = 2``.
    """
    name, new_name = f"{database}.staff", f"{database}.staff_v2"
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`staff`")
    L.create_table(spark, name, staff(spark, root), location=fresh_path(spark, "staff_v1"))
    columns = [("employee_id", None), ("surname", "last_name"), ("first_name", None), ("department", None),
               ("age", None), ("grade", None), ("created_at", None), ("updated_at", None)]
    return L.migrate_table(spark, name, new_name, columns, {"grade": "string"}, fresh_path(spark, "staff_v2"),
                           properties={"schema_version": "2"})


def _is_even(age: int) -> bool:
    """User code: whether an age is divisible by 2."""
    return age % 2 == 0


def even_age_flag(spark: SparkSession, root: str) -> DataFrame:
    """Flag even ages with a user-written function; a missing age gives NULL."""
    s = staff(spark, root).select("employee_id", "age")
    return map_column(s, _is_even, "age", "is_even", "boolean")


def staff_with_newer_change(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows for which a strictly later change is waiting in the updates."""
    updates = read_named(spark, root, "staff_updates").select("employee_id", "updated_at")
    return semi_join_newer(staff(spark, root), updates, ["employee_id"], "updated_at", "updated_at")


def unit_history_violations_after_merge(spark: SparkSession, root: str, published: str = "units_published") -> DataFrame:
    """Keys whose history the type 2 merge leaves inconsistent.

    The merged table is stored and checked whole, keys without an update
    included.  Only when no key is reported does it become readable under the
    name ``published``.
    """
    merged = scd2_units(spark, root)
    violations = _store(spark, CH.unsound_histories(merged, UNIT_KEYS), "unit_violations")
    if violations.isEmpty():
        merged.createOrReplaceTempView(published)
    else:
        log.warning("merged unit history not published: some keys are inconsistent")
    return violations


def unit_history_violations(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the unit dimension whose history is inconsistent.

    A key needs exactly one current ('Y') row and validity intervals
    ``[start_date, end_date)`` that do not overlap.  Reported per key: its rows,
    current rows and overlapping neighbour pairs (in start order), for keys
    breaking either rule.  The overlap test compares each row with the previous
    one of its key, and a key's history is a bounded number of versions.
    """
    return CH.history_violations(read_named(spark, root, "unit_dim"), UNIT_KEYS)
