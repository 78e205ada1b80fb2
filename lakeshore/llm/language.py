"""Language of whole texts, by a bidirectional recurrent network over their bytes.

The network labels every byte of every text, in windows of 64 bytes, and a
document's probabilities are the mean over its positions.  It is trained on the
Spark driver on a bounded sample: at most ``per_language`` excerpts of each
language, picked by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from lakeshore.llm.arrow_memory import releasing
from lakeshore.llm.byte_gru import ByteGru, windows
from lakeshore.llm.columns import unused_name

WINDOW = 64
EXCERPT = 256
PER_LANGUAGE = 600
SAMPLE_GROUPS = 32
UNDETERMINED = "und"
CHUNK_BYTES = 1 << 18


@dataclass
class LanguageModel:
    languages: list[str]
    network: ByteGru | None

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean label probabilities over all positions of each text; zeros for an empty one."""
        rows, used = windows(texts, WINDOW)
        out = np.zeros((len(texts), len(self.languages)))
        if len(rows):
            labelled = self.network.label(rows)
            labelled *= np.arange(WINDOW)[:, None] < used
            owner = np.repeat(np.arange(len(texts)), [-(-len(t) // WINDOW) for t in texts])
            sums = labelled.sum(1)
            for k in range(len(self.languages)):
                out[:, k] = np.bincount(owner, sums[k], len(texts))
        return out / np.maximum([len(t) for t in texts], 1)[:, None]


def training_sample(labelled: DataFrame, text: str, language: str, per_language: int = PER_LANGUAGE) -> DataFrame:
    """(language, excerpt, n): at most ``per_language`` distinct excerpts of each language, numbered from 1.

    An excerpt has 256 characters, at a place set by the hash of its text, which also sets the order.
    """
    size = F.greatest(F.length(text) - EXCERPT, F.lit(0)) + 1
    excerpts = labelled.filter(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(language).alias("language"), F.xxhash64(text).alias("place"),
        F.substring(F.col(text), (F.pmod(F.xxhash64(text), size) + 1).cast("int"), F.lit(EXCERPT)).alias("excerpt"),
        (F.spark_partition_id() % SAMPLE_GROUPS).alias("part"))
    # the first of all are among the first of each group of input partitions, so no task reads a language whole
    for keys in (["language", "part"], ["language"]):
        order = Window.partitionBy(*keys).orderBy("place", "excerpt")
        distinct = excerpts.groupBy(*keys, "excerpt").agg(F.min("place").alias("place"))
        excerpts = distinct.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language)
    return excerpts.select("language", "excerpt", "n")


def train_language_model(labelled: DataFrame, text: str, language: str, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learns from rows of ``labelled`` with a language and a letter in their text.

    Takes at most ``per_language`` distinct excerpts of each language.  Without any
    such row the model knows no language.
    """
    excerpts = training_sample(labelled, text, language, per_language)
    rows = excerpts.orderBy("language", "n").collect()
    languages = sorted({r["language"] for r in rows})
    if not languages:
        return LanguageModel([], None)
    texts = [r["excerpt"].encode("utf-8", "replace") for r in rows]
    data, used = windows(texts, WINDOW)
    labels = np.repeat([languages.index(r["language"]) for r in rows], [-(-len(t) // WINDOW) for t in texts])
    network = ByteGru(len(languages))
    network.train(data, used, labels)
    return LanguageModel(languages, network)


def identify_languages(documents: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """``documents`` with a struct column ``language``: ``predicted`` and its ``score`` from 0 to 1.

    Texts that are NULL, empty or without a letter are ``und`` with score 0, as
    is everything if the model knows no language.  A column already named
    ``language`` is replaced.
    """
    body, found = unused_name(documents, "body"), "language"
    source = documents.drop(found).withColumn(body, F.when(F.col(text).rlike(r"\p{L}"), F.col(text)))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("predicted", pa.string()), ("score", pa.float64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in batch.column(body).to_pylist()] if known.languages else [b""] * batch.num_rows
            choice, score = np.full(len(texts), len(known.languages)), np.zeros(len(texts))
            filled = np.array([i for i, t in enumerate(texts) if t], np.int64)
            ends = np.cumsum([len(texts[i]) for i in filled])
            for part in np.split(filled, np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1) if len(filled) else []:
                mean = known.probabilities([texts[i] for i in part])
                choice[part], score[part] = mean.argmax(1), np.clip(mean.max(1), 0, 1)
            at = batch.schema.get_field_index(body)
            value = pa.StructArray.from_arrays([pa.array(names[choice], pa.string()), pa.array(score)], fields=list(kind))
            yield batch.set_column(at, pa.field(found, kind), value)

    schema = documents.drop(found).withColumn(found, F.struct(F.lit("").alias("predicted"), F.lit(0.0).alias("score"))).schema
    return source.mapInArrow(releasing(label), schema)
