r"""Token-id files: all documents' ids in one long array, with Elias-Fano coded document borders.

A token table is a folder of Parquet files whose rows are blocks of
consecutive documents.  A block holds its documents' keys, their ids as one
array of 16-bit (or, for larger vocabularies, 32-bit) integers, and the
documents' borders in that array as an Elias-Fano code, so no 64-bit offset
table is stored.  Blocks follow the order of the keys.

Spark splits the texts at white space, each batch encodes its distinct words
once with the tokenizer and joins the ids back by position.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from tokenizers import Tokenizer

from lakeshore.llm import elias_fano
from lakeshore.llm.bpe import byte_characters
from lakeshore.llm.word_table import binary_rows, joined_ids

END_ID = 2
BLOCK_IDS = 1_000_000
#: Longest piece of text, in characters, whose ids are remembered.
REMEMBERED = 32
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII punctuation but for the apostrophe, which can start a contraction.
MARKS = r"!-&(-/:-@\[-`{-~"
#: Where no token can cross, besides white space.
MARK_BORDER = rf"(?<=[{LETTERS}])(?=[{MARKS}])|(?<=[{MARKS}])(?=[{LETTERS}])"
BORDERS = "n:int,low_bits:int,low:binary,high:binary,samples:binary"


def special_tokens(tokenizer: Tokenizer) -> list[str]:
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


@cache
def word_encoder(path: str) -> Callable[[str], list[int]]:
    """Token ids of a word, or of a text with special tokens, by the tokenizer file at ``path``.

    Words are cut between letters and marks.  Plain Latin pieces, which
    normalising can only lower, go straight to the tokenizer's model.  Recent
    pieces are remembered unless they are long.
    """
    tokenizer = Tokenizer.from_file(path)
    special = special_tokens(tokenizer)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    as_character = {b: c for c, b in byte_characters().items()}
    plain, cut = re.compile(f"[{LETTERS}]+").fullmatch, re.compile(MARK_BORDER).split

    @lru_cache(maxsize=1 << 18)
    def encode_plain(word: str) -> list[int]:
        return [t.id for t in tokenizer.model.tokenize("".join(map(as_character.__getitem__, word.encode())))]

    def encode_any(piece: str) -> list[int]:
        return tokenizer.encode(piece, add_special_tokens=False).ids

    encode_short = lru_cache(maxsize=1 << 17)(encode_any)

    def encode_piece(piece: str) -> list[int]:
        if plain(piece):
            return encode_plain(piece.lower())
        return (encode_short if len(piece) <= REMEMBERED else encode_any)(piece)

    def encode(word: str) -> list[int]:
        if plain(word):
            return encode_plain(word.lower())
        if any(token in word for token in special):
            return encode_any(word)
        return [i for piece in cut(word) for i in encode_piece(piece)]

    return encode


def text_pieces(text: Column, whole_if: list[str]) -> Column:
    """The text cut at white space, which no token crosses; texts with one of the strings ``whole_if`` stay whole."""
    special = F.lit(False)
    for token in whole_if:
        special = special | F.contains(text, F.lit(token))
    return F.when(special, F.array(text)).otherwise(F.split(text, r"[ \t\n\r]+"))


def write_token_files(documents: DataFrame, key: str, text: str, tokenizer: str, path: str, end_id: int = END_ID,
                      block_ids: int = BLOCK_IDS) -> None:
    """Encodes every text, appends ``end_id`` to each and writes a token table to ``path``.

    ``tokenizer`` is the path of a tokenizer file with a lower-casing,
    white-space dropping word BPE that every executor can read.  Documents lie
    in ascending order of ``key``, those without one first; rows with one key
    lie in order of their text.  NULL and empty texts have the end id alone.
    """
    loaded = Tokenizer.from_file(tokenizer)
    special = special_tokens(loaded)
    width = np.dtype("<u2" if max(loaded.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    ordered = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).repartitionByRange("key")
    pieces = ordered.sortWithinPartitions("key", "text").select("key", text_pieces(F.col("text"), special).alias("pieces"))
    key_type = pieces.schema["key"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, counts = joined_ids(batch.column("pieces"), encode)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            ends = np.cumsum(counts + 1)
            first = 0
            while first < len(ends):
                begin = int(ends[first - 1]) if first else 0
                end = max(first + 1, int(np.searchsorted(ends, begin + block_ids, "right")))
                borders = np.append(0, ends[first:end] - begin)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "before": before, "keys": batch.column("key").slice(first, end - first).to_pylist(), "width": width.itemsize,
                    "ids": ids[begin:ends[end - 1]].astype(width).tobytes(), "borders": elias_fano.encode(borders)}], schema=kind)
                before += int(borders[-1])
                first = end

    kind = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(pa.int64() if key_type == "bigint" else pa.int32() if key_type == "int" else pa.string())),
                      ("width", pa.int32()), ("ids", pa.binary()), ("borders", pa.struct([
                          ("n", pa.int32()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())]))])
    pieces.mapInArrow(blocks, f"part int, before bigint, keys array<{key_type}>, width int, ids binary, borders struct<{BORDERS}>").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) of each document in the token table at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / F.col("width")).cast("bigint").alias("size"))
    # one row per written partition, so the running total is small whatever the corpus
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    key = stored.schema["keys"].dataType.elementType
    out = spark.createDataFrame([], f"part int, key {key.simpleString()}, start bigint, ids binary").schema

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1)
                borders = elias_fano.decode(block.column("borders")[0].as_py())
                ids = np.frombuffer(block.column("ids")[0].as_buffer(), f"<u{block.column('width')[0].as_py()}").astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(borders) - 1, block.column("part")[0].as_py(), np.int32)), block.column("keys")[0].values,
                     pa.array(borders[:-1] + block.column("before")[0].as_py()), binary_rows(ids, np.diff(borders))], ["part", "key", "start", "ids"])

    return stored.mapInArrow(documents, out).join(F.broadcast(offsets), "part").select(
        "key", (F.col("start") + F.col("offset")).alias("start"), "ids")
