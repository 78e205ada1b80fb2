"""Find documents that are, or carry, a known licence text or notice, by digests of canonical text.

Canonical text is lower case, without copyright lines and punctuation, with one
spelling for words that are written in two ways and single spaces.  Known are
complete licence texts, the usual file headers and one-line notices.  Any run of
consecutive lines can be one of them, however it is wrapped: where a line begins
like a known notice, the digest of as much text as that notice has is taken, and
a hash join with the known digests decides.  All of it is DataFrame functions.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from pathlib import Path

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from lakeshore.llm.columns import bind

#: Complete texts (``full``) and file headers (``headers``), one file per licence id.
TEXTS = Path(__file__).with_name("license_texts")
#: Licence ids and their usual one-line notices.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: Spellings that mean the same in a licence, and the one that stands for both.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "noncommercial": "non commercial", "organisation": "organization",
             "organisations": "organizations", "authorised": "authorized", "favour": "favor", "honour": "honor", "v": "version", "http": "https"}

#: What follows "copyright" or "(c)" where a line of a licence's own text begins with it, and no owner is named.
NOT_OWNERS = ("and|are|disclaimer|doctrines|holders?|if|interest|laws?|license|notices?|on|owners?|ownership|permission|statement|the|treaty"
              "|under|you")
COPYRIGHT_LINE = rf"(?m)^[^\w\n]*((copyright|\(c\)|©)\s(?!\s*({NOT_OWNERS})\b).*|all rights reserved[^\w\n]*)$"


def known_notices() -> dict[str, list[str]]:
    """Licence ids and all texts that stand for them.

    Complete texts are also known without their title and without the advice
    after their terms, headers also by their first paragraph alone.
    """
    found = defaultdict(list, {k: list(v) for k, v in NOTICES.items()})
    for path in sorted(TEXTS.glob("full/*.txt")):
        text = path.read_text(encoding="utf-8")
        terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)\n", text)[0]
        found[path.stem] += [part for whole in (text, terms) for part in (whole, whole.split("\n\n", 1)[1])]
    for path in sorted(TEXTS.glob("headers/*.txt")):
        text = path.read_text(encoding="utf-8")
        found[path.stem] += [text, text.split("\n\n", 1)[0]]
    return dict(found)


def canonical_lines(text: Column) -> Column:
    """Each line of the text as it is compared; empty where nothing but a copyright notice or punctuation is left."""
    lines = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, " ")
    plain = F.concat(F.lit(" "), F.replace(F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", "  "), F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for other, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.split(F.regexp_replace(F.btrim(F.regexp_replace(plain, " +", " "), F.lit(" ")), " ?\n ?", "\n"), "\n")


def filled_lines(text: Column) -> Column:
    """(line, text) of the lines with canonical text, numbered from 1."""
    numbered = F.transform(canonical_lines(text), lambda t, i: F.struct((i + 1).alias("line"), t.alias("text")))
    return F.filter(numbered, lambda x: x["text"] != "")


def canonical_notices(spark: SparkSession, notices: dict[str, list[str]]) -> list[tuple[str, str]]:
    """(canonical text, licence id) of every notice with any text."""
    rows = [(n, license_) for license_, texts in notices.items() for n in texts]
    text = F.array_join(filled_lines(F.col("notice"))["text"], " ")
    found = spark.createDataFrame(rows, "notice string, license string").select(text.alias("text"), "license").distinct()
    return [(r["text"], r["license"]) for r in found.filter("text != ''").collect()]


def scan_licenses(documents: DataFrame, key: str, text: str, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per known notice found: (``key``, ``line``, ``license``).

    ``line`` is the number of the line, from 1, where a run of one or more lines
    begins that is the notice.  Where the entire text is the notice there is a row
    with line 0, the only one for a text of one line.  A notice inside a longer
    one has its own row, unless both begin on the same line and mean the same
    licence.  NULL and empty texts have no rows, nor have texts of copyright
    lines and punctuation alone.  Rows repeated in full are reported as often as
    they occur.  ``notices`` maps licence ids to notice texts, by default all
    that ``known_notices`` has.
    """
    spark = documents.sparkSession
    texts = canonical_notices(spark, known_notices() if notices is None else notices)
    width = min((len(t) for t, _ in texts), default=1)
    sizes, by_license = defaultdict(set), defaultdict(list)
    for notice, license_ in sorted(texts, key=lambda t: len(t[0])):
        sizes[notice[:width]].add(len(notice))
        by_license[license_].append(hashlib.sha256(notice.encode()).hexdigest())
    known = spark.createDataFrame([(digest, license_, digests[:i]) for license_, digests in by_license.items() for i, digest in enumerate(digests)],
                                  "digest string, license string, shorter array<string>")
    # a line shorter than that can begin a notice too, if it ends where a word of the notice does
    openings = sorted({start[:end] for start in sizes for end in [*(m.start() for m in re.finditer(" ", start)), width]})
    sizes_by_start = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, sorted(x))).cast("array<int>")
                                    for entry in (sizes or {"": ()}).items() for x in entry])

    def digests(lines: Column) -> Column:
        """For each line that begins like a notice: the digests of the text from there on, as long as such notices are."""
        def runs(text: Column, at: Column) -> Column:
            # a line has a character at least, so as many lines as a notice has characters hold it
            start = F.left(F.array_join(F.slice(text, at, F.lit(width)), " "), F.lit(width))

            def run(size: Column) -> Column:
                def ended(found: Column) -> Column:
                    digest = F.sha2(F.translate(F.left(found, size), "\n", " "), 256)
                    return F.when(F.substring(found, size + 1, F.lit(1)).isin("", "\n"), F.struct(digest.alias("digest"), (F.length(found) == size).alias("last")))

                return bind(F.array_join(F.slice(text, at, size + 1), "\n"), ended)

            return F.filter(F.transform(F.try_element_at(sizes_by_start, start), run), lambda r: r.isNotNull())

        def places(text: Column) -> Column:
            begun = F.transform(lines, lambda x, i: F.when(F.left(x["text"], F.lit(width)).isin(openings), F.struct(
                x["line"].alias("line"), (i == 0).alias("first"), runs(text, i + 1).alias("runs"))))
            return F.filter(begun, lambda p: F.size(p["runs"]) > 0)

        return bind(lines["text"], places)

    several = F.contains(F.col(text), F.lit("\n")).alias("several")
    begun = documents.select(F.col(key).alias("key"), several, F.explode(bind(filled_lines(F.col(text)), digests)).alias("place"))
    runs = begun.select("key", "several", "place.line", "place.first", F.col("place.runs.digest").alias("digests"), F.explode("place.runs").alias("run"))
    found = runs.withColumn("digest", F.col("run.digest")).join(F.broadcast(known), "digest")
    # of notices that mean the same licence and begin on one line, the shortest counts
    own = F.when(F.col("several") & ~F.arrays_overlap("digests", "shorter"), F.col("line"))
    entire = F.when(F.col("first") & F.col("run.last"), F.lit(0))
    return found.select("key", F.explode(F.array_compact(F.array(own, entire))).alias("line"), "license").withColumnRenamed("key", key)
