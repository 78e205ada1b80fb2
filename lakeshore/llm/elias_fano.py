"""Elias-Fano code of a non-decreasing sequence: near-minimal space, any element found by a select."""

from __future__ import annotations

import numpy as np

SAMPLE = 64


def encode(values: np.ndarray) -> dict[str, int | bytes]:
    """The parts that hold ``values`` (non-decreasing, from 0 up).

    The lower ``low_bits`` bits of each value are packed one after another; the
    upper parts are a bit vector in which the i-th one stands at (upper part +
    i).  ``samples`` has the place of every 64th one, as 32-bit integers.
    """
    values = np.asarray(values, np.int64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
    ones = (values >> low_bits) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    low = (values[:, None] >> np.arange(low_bits)) & 1
    return {"n": n, "low_bits": low_bits, "low": np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            "high": np.packbits(high, bitorder="little").tobytes(), "samples": ones[::SAMPLE].astype("<u4").tobytes()}


def decode(code: dict[str, int | bytes]) -> np.ndarray:
    """All values, in order."""
    n, low_bits = code["n"], code["low_bits"]
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(code["high"], np.uint8), bitorder="little"))
    low = np.unpackbits(np.frombuffer(code["low"], np.uint8), count=n * low_bits, bitorder="little").reshape(n, low_bits)
    return ((ones - np.arange(n)) << low_bits) + (low.astype(np.int64) << np.arange(low_bits)).sum(1)


def select(code: dict[str, int | bytes], i: int) -> int:
    """The i-th value alone: reads from the nearest sample on, not the whole code."""
    low_bits, high = code["low_bits"], code["high"]
    at = int(np.frombuffer(code["samples"], "<u4")[i // SAMPLE])
    missing = i % SAMPLE
    while missing:
        at += 1
        missing -= high[at >> 3] >> (at & 7) & 1
    first = i * low_bits
    low = int.from_bytes(code["low"][first >> 3:(first + low_bits + 7) >> 3], "little") >> (first & 7)
    return (at - i << low_bits) | (low & ((1 << low_bits) - 1))
