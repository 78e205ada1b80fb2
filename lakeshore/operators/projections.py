"""Projections, renames, filters and NULL handling.

Every operator here is a single ``select``/``filter``/``withColumns`` over
native expressions, so it stays inside whole-stage code generation and lets
Catalyst push predicates and column pruning into the scan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

# Word boundaries for camel case: before a capital that follows a lower-case
# letter or digit, and before a capital that starts a lower-case run after
# other capitals (so "EmployeeID" -> "Employee_ID", "HTTPServer" -> "HTTP_Server").
CAMEL_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def derive_columns(df: DataFrame, exprs: dict[str, Column], drop: Sequence[str] = ()) -> DataFrame:
    """Add or replace computed columns in one projection, then drop columns."""
    return df.withColumns(exprs).drop(*drop)


def rename_columns(df: DataFrame, names: dict[str, str] | Sequence[str]) -> DataFrame:
    """Rename by mapping (old -> new) or positionally by a full list of names."""
    if isinstance(names, dict):
        return df.withColumnsRenamed(names)
    return df.toDF(*names)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name, in one projection."""
    return df.toDF(*[f"{prefix}{c}" for c in df.columns])


def snake_case(name: str) -> str:
    """``FirstName`` -> ``first_name``; runs of capitals stay one word (``EmployeeID`` -> ``employee_id``)."""
    return re.sub(CAMEL_BOUNDARY, "_", name).lower()


def snake_case_expr(col: Column) -> Column:
    """The same conversion as :func:`snake_case`, as a Spark expression over a name column."""
    return F.lower(F.regexp_replace(col, CAMEL_BOUNDARY, "_"))


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case; two names mapping to one form is an error."""
    new = [snake_case(c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"snake-case names collide: {new}")
    return df.toDF(*new)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate is true (NULL drops the row)."""
    return df.filter(predicate)


def contains_ignore_case(col: Column, term: str) -> Column:
    """Substring test under simple Unicode case folding; no trimming or accent folding."""
    quoted = "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return col.rlike("(?iu)" + quoted)


def search_text(df: DataFrame, col: str, pattern: str, regex: bool = False) -> DataFrame:
    """Rows whose ``col`` contains ``pattern`` ignoring case (a regex with ``regex=True``)."""
    cond = F.col(col).rlike("(?iu)" + pattern) if regex else contains_ignore_case(F.col(col), pattern)
    return df.filter(cond)


def non_numeric_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-NULL text holds a character other than ASCII 0-9 ('' counts as numeric)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).rlike(r"\A[0-9]*\z"))


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def nullify_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """In string columns, values exactly equal to a token become NULL; others stay."""
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens) | F.col(c).isNull(), F.col(c))
                           for c in _string_columns(df)})


def has_token(df: DataFrame, tokens: Sequence[str]) -> Column:
    """True when any string column equals a token exactly; never NULL."""
    cols = _string_columns(df)
    if not cols:
        return F.lit(False)
    arr = F.array(*[F.col(c) for c in cols])
    return F.coalesce(F.exists(arr, lambda x: x.isin(*tokens)), F.lit(False))


def flag_token_rows(df: DataFrame, tokens: Sequence[str], out: str = "has_token") -> DataFrame:
    """Mark rows where any string column holds a stand-in token."""
    return df.withColumn(out, has_token(df, tokens))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any (or any listed) column."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def fill_by_type(df: DataFrame, integer_default: int = -9999, string_default: str = "unknown",
                 overrides: dict[str, object] | None = None) -> DataFrame:
    """Fill NULLs per type in one projection: int and bigint columns, string columns.

    Other types (double, timestamp, ...) keep their NULLs unless listed in
    ``overrides``.
    """
    values: dict[str, object] = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (IntegerType, LongType)):
            values[f.name] = integer_default
        elif isinstance(f.dataType, StringType):
            values[f.name] = string_default
    values.update(overrides or {})
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})


def label_rows(df: DataFrame, out: str, cases: Sequence[tuple[Column, object]], default: object,
               when_null: tuple[Column, object] | None = None) -> DataFrame:
    """CASE expression: the first true condition's label, else ``default``."""
    expr = None
    branches = ([when_null] if when_null else []) + list(cases)
    for cond, label in branches:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(out, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))
