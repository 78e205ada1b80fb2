"""Column expressions for text, dates, numbers, arrays, fingerprints and JSON.

Everything here is a native Spark expression (no Python UDFs), so it runs
inside whole-stage code generation.  Index and division helpers are safe: a
missing part or a zero divisor gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_basics(col: Column) -> dict[str, Column]:
    """Length in code points, Unicode upper case, space-trimmed, reversed, and a display label."""
    trimmed = F.btrim(col, F.lit(" "))
    n = F.length(col)
    return {
        "n_chars": n,
        "upper_name": F.upper(col),
        "trimmed": trimmed,
        "reversed": F.reverse(col),
        "label": F.concat(trimmed, F.lit(" ("), n.cast("string"), F.lit(")")),
    }


def split_digits(col: Column) -> tuple[Column, Column]:
    """(ASCII digits in order, every other character in order)."""
    return F.regexp_replace(col, "[^0-9]", ""), F.regexp_replace(col, "[0-9]", "")


def split_code(col: Column, sep: str = "-") -> tuple[Column, Column]:
    """(text before the first ``sep`` or the whole value, text after it or NULL)."""
    pos = F.locate(sep, col)
    code = F.when(pos > 0, F.substring_index(col, sep, 1)).otherwise(col)
    rest = F.when(pos > 0, F.substr(col, pos + F.lit(len(sep))))
    return code, rest


def split_full_name(col: Column) -> tuple[Column, Column, Column]:
    """(first, middle, last) of a name trimmed of spaces and split at runs of spaces.

    Last needs two words and middle three; a NULL or blank name gives NULLs.
    """
    trimmed = F.btrim(col, F.lit(" "))
    words = F.when(trimmed != "", F.split(trimmed, " +"))
    n = F.size(words)
    first = F.get(words, 0)
    last = F.when(n >= 2, F.get(words, n - 1))
    middle = F.when(n >= 3, F.array_join(F.slice(words, 2, n - 2), " "))
    return first, middle, last


def mask_column(col: Column, head: int = 4, tail: int = 4, mask: str = "*") -> Column:
    """Keep the first ``head`` and last ``tail`` characters and mask the rest, keeping the length.

    Values of ``head + tail`` characters or fewer are masked completely.
    """
    n = F.length(col)
    keep = head + tail
    middle = F.repeat(F.lit(mask), n - keep)
    partial = F.concat(F.substring(col, 1, head), middle, F.substr(col, n - F.lit(tail - 1)))
    return F.when(n > keep, partial).otherwise(F.repeat(F.lit(mask), n))


def date_parts(date: Column) -> dict[str, Column]:
    """Month end (leap years included), month number and previous day."""
    return {"month_end": F.last_day(date), "month": F.month(date), "day_before": F.date_sub(date, 1)}


def numeric_measures(num: Column, den: Column) -> dict[str, Column]:
    """Ratio as double, remainder with the sign of ``num``, floor quotient; NULL for a zero divisor."""
    ok = den.isNotNull() & num.isNotNull() & (den != 0)
    # whole-number division truncates, so a negative quotient with a remainder is one too high
    below = ((num % den != 0) & ((num < 0) != (den < 0))).cast("bigint")
    return {
        "ratio": F.when(ok, F.try_divide(num.cast("double"), den.cast("double"))),
        "remainder": F.when(ok, num % den),
        "quotient": F.when(ok, F.call_function("div", num, den) - below),
    }


def array_parts(arr: Column, lead: int = 2) -> dict[str, Column]:
    """First and last element, size, leading slice and reversed array.

    An empty array gives NULL elements, 0, [] and []; a NULL array gives NULLs.
    """
    n = F.size(arr)
    present = arr.isNotNull()
    return {
        "first": F.get(arr, 0),
        "last": F.when(n > 0, F.get(arr, n - 1)),
        "size": F.when(present, n),
        "head": F.slice(arr, 1, lead),
        "reversed": F.reverse(arr),
    }


def row_fingerprint(cols: Sequence[str]) -> Column:
    """64-bit fingerprint of chosen columns that distinguishes NULLs by position.

    The values are encoded as JSON with field names (a NULL field is omitted),
    so moving a NULL between columns changes the text, and then hashed with
    ``xxhash64``; the value depends only on the row.
    """
    return F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in cols])))


def parse_json_records(body: Column, schema: str) -> Column:
    """A JSON array of objects to an array of typed structs.

    A field that is absent, of another JSON type (a quoted number for an int
    field) or out of range becomes NULL on its own; the rest of the record is
    kept and unknown keys are ignored.
    """
    return F.from_json(body, f"array<{schema}>")


def parse_dates(col: Column, fmt: str | None = None, strict: bool = False) -> Column:
    """Text or timestamp to date; ``fmt`` is a Spark datetime pattern.

    Dirty text gives NULL instead of failing the job; ``strict`` raises on
    text that does not parse.
    """
    if strict:
        return F.to_date(col, fmt) if fmt else F.to_date(col)
    return F.try_to_date(col, fmt) if fmt else F.try_to_date(col)
