"""Even, stable placement of documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns to claim the next free slot they prefer.  A
row's key is hashed to a slot, and the slot names the shard.  Shards get equal
shares within one slot, and when one is added or removed most rows stay.

The table has a fixed number of rows, so it is broadcast and every row is
placed by one hash lookup, without a shuffle.
"""

from __future__ import annotations

import zlib

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from lakeshore.llm.columns import unused_name

#: A prime well over a hundred times the usual number of shards.
TABLE_SIZE = 65_537


def fill_slots(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The position in ``shards`` of the owner of each slot; ``size`` must be prime."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, at least one")
    starts = [zlib.crc32(f"start {s}".encode()) % size for s in shards]
    strides = [zlib.crc32(f"stride {s}".encode()) % (size - 1) + 1 for s in shards]
    owner, free, turn = [-1] * size, size, 0
    while free:
        slot = starts[turn]
        while owner[slot] >= 0:
            slot = (slot + strides[turn]) % size
        owner[slot] = turn
        starts[turn] = (slot + strides[turn]) % size
        turn, free = (turn + 1) % len(shards), free - 1
    return owner


def assign_shards(documents: DataFrame, keys: list[str], shards: list[str], shard: str = "shard", size: int = TABLE_SIZE) -> DataFrame:
    """``documents`` with a string column ``shard``.

    A row is placed by its first key column that isn't NULL, so rows without an
    id can be spread by their text instead of sharing a shard; rows with only
    NULLs share one.  Equal keys always share a shard.  A column already named
    ``shard`` is replaced, and an empty table gives an empty result.
    """
    slot, owner = unused_name(documents, "slot"), unused_name(documents, "owner")
    table = documents.sparkSession.createDataFrame(list(enumerate(fill_slots(shards, size))), f"`{slot}` int, `{owner}` int")
    key = F.coalesce(*[F.col(k).cast("string") for k in keys], F.lit(""))
    placed = documents.drop(shard).withColumn(slot, F.pmod(F.xxhash64(key), F.lit(size)).cast("int")).join(F.broadcast(table), slot)
    names = F.array(*[F.lit(s) for s in shards])
    return placed.withColumn(shard, F.get(names, F.col(owner))).drop(slot, owner)
