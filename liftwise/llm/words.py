"""Words and word shingles of many texts at once, as arrays of 64-bit hashes.

A word is a longest run of characters other than the space and the control
characters tab to carriage return; A-Z count as a-z. The functions work on the
bytes of a whole Arrow column with NumPy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_IS_SPACE] = 0
    return values


_VALUE = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; kept for the next call."""
    if len(_powers.get(int(base), ())) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base)
        steps[0] = 1
        _powers[int(base)] = np.multiply.accumulate(steps)
    return _powers[int(base)][:n]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(edges[:-1], edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null counts as empty) and where each text starts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which a word starts; a text's start always separates."""
    solid = ~_IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = solid[inner]
    return np.flatnonzero(first)


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions just after each word."""
    solid = ~_IS_SPACE[data]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = offsets[1:][offsets[1:] > 0] - 1
    last[inner] = solid[inner]
    return np.flatnonzero(last) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and the index of each text's first word (one more at the end)."""
    data, offsets = text_bytes(texts)
    starts = word_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    out = []
    cuts = [*np.searchsorted(starts, np.arange(0, len(data), SLICE_BYTES)), len(starts)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            at = starts[a:b] - starts[a]
            part = data[starts[a]:starts[b] if b < len(starts) else len(data)]
            sums = np.add.reduceat(_VALUE[part] * _power(_BASE, len(part)), at)
            out.append(mix(sums * _power(_INVERSE, len(part))[at]))
    return np.concatenate(out), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; shorter input counts as one run, no word gives none."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    total = np.full(n, np.uint64(size))
    for k in range(size):
        total = total * _BASE + words[k:k + n]
    return mix(total)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each stretch of ``values``, given where they start and end."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _power(_BASE, len(values)))))
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(values))[starts] + (ends - starts).astype(np.uint64))


def shared_run(same: np.ndarray, least: int, gain: int, loss: int) -> tuple[int, int]:
    """Start and end of the run with most places in ``same``; 0, 0 if there is none.

    A run has ``least`` places or more, starts and ends with one in ``same``,
    and those in it count for at least as much (``gain`` each) as the others
    (``loss`` each).
    """
    total = np.concatenate(([0], np.cumsum(np.where(same, gain, -loss))))
    ends = np.flatnonzero(same) + 1
    if not len(ends):
        return 0, 0
    lowest = np.minimum.accumulate(total[ends - 1])
    first = np.searchsorted(-lowest, -total[ends])  # the furthest start that an end can afford
    count = np.where(ends - ends[first] + 1 >= least, np.arange(len(ends)) - first + 1, 0)
    best = int(count.argmax())
    return (int(ends[first[best]] - 1), int(ends[best])) if count[best] else (0, 0)
