"""Distinct-word tables: look each distinct word of a batch up once, then join the results back by position."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Words that are looked up at a time, however long the texts are: bounds the Python objects in memory.
PART_WORDS = 1 << 18


def joined_ids(words: pa.ListArray, encode: Callable[[str], list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows in order, and the number of ids in each row.

    ``words`` has each row's words; NULL rows have none.  ``encode`` is called
    once for each distinct word, for ``PART_WORDS`` of them at a time.
    """
    lengths = np.asarray(words.value_lengths().fill_null(0), np.int64)
    table = words.flatten().dictionary_encode()
    parts = [pa.array([encode(w) for w in table.dictionary.slice(begin, PART_WORDS).to_pylist()], pa.list_(pa.uint32()))
             for begin in range(0, len(table.dictionary), PART_WORDS)]
    known = pa.concat_arrays([pa.array([], pa.list_(pa.uint32())), *parts])
    ids, sizes = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
    for begin in range(0, len(table), PART_WORDS):
        found = known.take(table.indices.slice(begin, PART_WORDS))
        ids.append(np.asarray(found.flatten(), np.uint32))
        sizes.append(np.asarray(found.value_lengths(), np.int64))
    row_ends = np.cumsum(np.concatenate(sizes))[np.cumsum(lengths)]
    return np.concatenate(ids), np.diff(row_ends, prepend=0)


def binary_rows(values: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray | pa.BinaryArray:
    """Consecutive stretches of ``values`` as one binary value per row, without copying each."""
    offsets = np.concatenate([[0], np.cumsum(lengths * values.itemsize)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
