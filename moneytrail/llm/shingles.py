"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

_PIECE = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _byte_codes() -> np.ndarray:
    """A random number for each byte; A-Z share those of a-z."""
    codes = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


@cache
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(_INVERSE, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's information over all of its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word's bytes, from running sums over pieces of the buffer."""
    found = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        low = starts[word]
        last = max(word + 1, int(np.searchsorted(ends, low + _PIECE, "right")))
        size = int(ends[last - 1] - low)
        powers, inverses = _power_tables(_PIECE) if size <= _PIECE else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_codes()[raw[low : low + size]] * powers[:size], out=sums[1:])
        first, end = starts[word:last] - low, ends[word:last] - low
        found[word:last] = (sums[end] - sums[first]) * inverses[first]
        word = last
    return mix(found + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """For each text its distinct shingles of ``k`` words, sorted.

    Words are runs of bytes other than ASCII white space, A-Z in lower case. A text with fewer
    than ``k`` words has its whole sequence as one shingle; one without words, or null, none.
    """
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if not len(texts):
        return []
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    limits = offsets - offsets[0]
    if texts.null_count:  # bytes behind a null don't count
        known = texts.is_valid().to_numpy(zero_copy_only=False)
    else:
        known = np.ones(len(texts), bool)
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = limits[(limits > 0) & (limits < len(raw))]
    begins[borders] = inside[borders]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    words = _word_hashes(raw, starts, ends)
    of_text = np.searchsorted(starts, limits)
    joined = np.zeros(max(0, len(words) - k + 1), np.uint64)
    for i in range(k):
        joined = mix(joined + words[i : i + len(joined)])
    found = []
    for low, high, valid in zip(of_text[:-1], of_text[1:], known, strict=True):
        if high - low >= k and valid:
            ordered = np.sort(joined[low : high - k + 1])
            found.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
        elif high > low and valid:
            whole = np.full(1, high - low, np.uint64)  # shorter sequences can't equal longer ones
            for word in words[low:high]:
                whole = mix(whole + word)
            found.append(whole)
        else:
            found.append(np.empty(0, np.uint64))
    return found
