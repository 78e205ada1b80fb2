r"""Byte-level BPE: encode whole texts to token ids and decode ids to text.

Spark splits each text into words; a word runs from white space to the next
white space after it, so no token crosses its borders.  Each Arrow batch turns
its words into a table of distinct words, encodes each once and joins the ids
back by position.  Decoding joins ids to a table of pieces.  Word rows never
cross the network and no batch holds more than Spark's Arrow byte limit.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
import tiktoken
from pyspark.sql import Column, DataFrame

from lakeshore.llm.arrow_memory import releasing
from lakeshore.llm.columns import unused_name
from lakeshore.llm.word_table import binary_rows, joined_ids

#: Split pattern of the vocabulary: contractions, letters, numbers, other characters, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Between any character that is surely not white space and ASCII white space.
WORD_BORDER = r"(?<=[^\s\p{Z}\x1C-\x1F\x85\x0B])(?=[ \t\n\r])"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Bytes of visible Latin-1 characters stand for themselves, the others take
    the characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def load_vocabulary(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder and the piece of each id, from a byte-level BPE vocabulary file."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    to_byte = byte_characters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
    pieces = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
        pieces[i] = piece
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), pieces


def text_words(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), WORD_BORDER)


def encode_texts(documents: DataFrame, text: str, vocabulary: str, ids: str = "ids") -> DataFrame:
    """``documents`` with ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can
    read.  NULL and empty texts have no ids.  Special tokens written out in a
    text become their ids.  A column already named ``ids`` is replaced.
    """
    words = unused_name(documents, "words")
    source = documents.drop(ids).withColumn(words, text_words(F.col(text)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = load_vocabulary(vocabulary)
        special = tuple(encoder.special_tokens_set)

        def encode_word(word: str) -> list[int]:
            if any(s in word for s in special):
                return encoder.encode(word, allowed_special="all")
            return encoder.encode_ordinary(word)

        for batch in batches:
            at = batch.schema.get_field_index(words)
            values, lengths = joined_ids(batch.column(at), encode_word)
            yield batch.set_column(at, pa.field(ids, pa.binary()), binary_rows(values, lengths))

    schema = documents.drop(ids).withColumn(ids, F.lit(b"")).schema
    return source.mapInArrow(releasing(encode), schema)


def decode_ids(tokens: DataFrame, ids: str, vocabulary: str, text: str = "decoded") -> DataFrame:
    """``tokens`` with ``text``: the pieces of its ids joined, special tokens included.

    Bytes that don't form UTF-8, as when ids were cut, become U+FFFD.  NULL and
    empty ids give an empty text.  A column already named ``text`` is replaced.
    """
    source = tokens.drop(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(load_vocabulary(vocabulary)[1], pa.binary())
        for batch in batches:
            rows = batch.column(ids).fill_null(b"")
            counts = np.asarray(pc.binary_length(rows), np.int64) // 4
            pieces = table.take(pa.array(np.frombuffer(b"".join(rows.to_pylist()), "<u4")))
            ends = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)[np.append(0, np.cumsum(counts))]
            data = memoryview(pieces.buffers()[2] or b"")
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield batch.append_column(text, pa.array(texts, pa.string()))

    return source.mapInArrow(releasing(decode), source.withColumn(text, F.lit("")).schema)
