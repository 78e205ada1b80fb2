"""Hashed word shingles and MinHash sketches of whole texts, computed in numpy for many texts at once."""

from __future__ import annotations

import hashlib

import numpy as np

LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHINGLE = 5
ROWS, BANDS = 6, 32
_RNG = np.random.default_rng(20240229)
_BASE = np.uint64(_RNG.integers(1 << 62, 1 << 63, dtype=np.uint64) | np.uint64(1))
_PLACES = _RNG.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_FACTORS = _RNG.integers(1, 1 << 32, ROWS * BANDS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, ROWS * BANDS, dtype=np.uint32)
_BAND_FACTORS = _RNG.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts in order, and each text's word count."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    data = np.frombuffer(b" ".join(texts).translate(LOWER_ASCII) + b" ", np.uint8)
    letter = (data != 32) & ((data < 9) | (data > 13))
    edge = np.diff(np.concatenate([[False], letter]).view(np.int8))
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(begins):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = ends - begins
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE, np.uint64))
    terms = (data[letter].astype(np.uint64) + np.uint64(1)) * powers[place]
    hashes = mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths))
    owner = np.searchsorted(np.cumsum(sizes), begins, "right")
    return hashes, np.bincount(owner, minlength=len(texts))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles; a text of fewer words has one, of none has none."""
    hashes, counts = word_hashes(texts)
    n = max(len(hashes) - SHINGLE + 1, 0)
    runs = sum((hashes[k:k + n] * _PLACES[k] for k in range(SHINGLE)), np.zeros(n, np.uint64))
    runs = mix(runs)
    sets, at = [], 0
    for count in counts.tolist():
        if count >= SHINGLE:
            sets.append(np.unique(runs[at:at + count - SHINGLE + 1]))
        else:
            sets.append(mix((hashes[at:at + count] * _PLACES[:count]).sum(keepdims=True) + np.uint64(count)) if count else hashes[:0])
        at += count
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, the minimum of every universal hash function over its members."""
    values = np.concatenate(sets)
    values = (values >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), ROWS * BANDS), np.uint32)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        out[:, k] = np.minimum.reduceat(values * factor + shift, starts)
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal minima in a band give equal keys."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    return mix((rows * _BAND_FACTORS).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit digest of the whole set: copies, and texts that differ only in case or spacing, share it."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
