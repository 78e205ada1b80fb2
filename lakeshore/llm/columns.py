"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

WHITESPACE = r"[\x20\x09-\x0D]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it.

    Inside a higher-order function Spark evaluates a referenced expression
    again for every element; a lambda variable holds its value instead.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def whitespace_words(text: Column) -> Column:
    """Words between runs of ASCII white space; NULL and blank texts have none."""
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), f"{WHITESPACE}+")).otherwise(
        F.array().cast("array<string>"))


def id_bucket(key: Column, modulus: int) -> Column:
    """crc32 of the key's decimal text, modulo ``modulus``: a stable split into folds."""
    return F.crc32(key.cast("string").cast("binary")) % modulus


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"_{name}"
    return name
