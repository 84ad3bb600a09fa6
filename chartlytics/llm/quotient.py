"""Counting quotient filters: lossless counters of word runs, sorted and packed.

A run of n word numbers has two halves. A key is made of both by an invertible
mix, so keys are spread evenly and runs can be read back. The upper bits of the
first half, the quotient, are not stored: they follow from the range that a
filter covers and from how many keys each quotient has. The remainder is stored
in full.
"""

from __future__ import annotations

import numpy as np

#: Quotients within the range of one filter, in bits.
RUN_BITS = 8


def mixed(x: np.ndarray, bits: int) -> np.ndarray:
    """A hash of ``x`` with the given number of bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x >> np.uint64(64 - bits)


def keys(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of the key for every row of word numbers below 2^``bits`` (up to 32)."""
    width = words.shape[1]
    halves = []
    for part in (words[:, : (width + 1) // 2], words[:, (width + 1) // 2 :]):
        half = np.zeros(len(words), np.uint64)
        for column in part.T:
            half = (half << np.uint64(bits)) | column.astype(np.uint64)
        halves.append(half)
    first, second = halves
    second = second ^ mixed(first, bits * (width // 2))
    return first ^ mixed(second, bits * ((width + 1) // 2)), second


def runs(first: np.ndarray, second: np.ndarray, bits: int, width: int) -> np.ndarray:
    """The rows of word numbers that have these keys."""
    first = first ^ mixed(second, bits * ((width + 1) // 2))
    second = second ^ mixed(first, bits * (width // 2))
    columns = []
    for half, size in ((second, width // 2), (first, (width + 1) // 2)):
        for _ in range(size):
            columns.append(half & np.uint64((1 << bits) - 1))
            half = half >> np.uint64(bits)
    return np.stack(columns[::-1], axis=1)


def counted(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not len(first):
        return first, second, counts
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
    starts = np.flatnonzero(new)
    return first[starts], second[starts], np.add.reduceat(counts[order], starts)


def stored(x: np.ndarray, bits: int) -> bytes:
    """The lower bytes of 64-bit numbers that hold ``bits`` bits."""
    return x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (bits + 7) // 8].tobytes()


def restored(data: memoryview, bits: int, n: int) -> np.ndarray:
    """The numbers that ``stored`` packed."""
    out = np.zeros((n, 8), np.uint8)
    size = (bits + 7) // 8
    out[:, :size] = np.frombuffer(data, np.uint8, n * size).reshape(n, size)
    return out.view("<u8").ravel()


def packed(first: np.ndarray, second: np.ndarray, counts: np.ndarray, bits: int, width: int, ranges: int) -> bytes:
    """One range of ordered keys as a filter. ``ranges`` is the number of range bits."""
    rest = bits * ((width + 1) // 2) - ranges - RUN_BITS
    quotient = (first >> np.uint64(rest)) & np.uint64((1 << RUN_BITS) - 1)
    sizes = np.bincount(quotient.astype(np.int64), minlength=1 << RUN_BITS).astype("<u4")
    remainder = first & np.uint64((1 << rest) - 1)
    parts = (sizes.tobytes(), stored(remainder, rest), stored(second, bits * (width // 2)), counts.astype("<u8").tobytes())
    return b"".join(parts)


def unpacked(data: bytes, at: int, bits: int, width: int, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys and counts of the filter of range ``at``."""
    view, half = memoryview(data), bits * ((width + 1) // 2)
    rest, run = half - ranges - RUN_BITS, 4 << RUN_BITS
    sizes = np.frombuffer(view[:run], "<u4")
    n = int(sizes.sum())
    quotient = np.repeat(np.arange(1 << RUN_BITS, dtype=np.uint64), sizes) | np.uint64(at << RUN_BITS)
    middle = run + n * ((rest + 7) // 8)
    second = restored(view[middle:], bits * (width // 2), n)
    first = (quotient << np.uint64(rest)) | restored(view[run:middle], rest, n)
    return first, second, np.frombuffer(view[len(view) - 8 * n :], "<u8").astype(np.int64)


def filters(words: np.ndarray, bits: int, ranges: int) -> list[tuple[int, bytes]]:
    """The runs of words in the rows of ``words``, counted, as one filter for every range that has any."""
    width = words.shape[1]
    first, second, counts = counted(*keys(words, bits), np.ones(len(words), np.int64))
    where = first >> np.uint64(bits * ((width + 1) // 2) - ranges)
    ends = np.append(np.flatnonzero(np.append(True, where[1:] != where[:-1])), len(where)) if len(where) else [0]
    return [
        (int(where[a]), packed(first[a:b], second[a:b], counts[a:b], bits, width, ranges))
        for a, b in zip(ends[:-1], ends[1:], strict=True)
    ]


def merged(parts: list[bytes], at: int, bits: int, width: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The word runs of all filters of range ``at``, and how often each occurs."""
    first, second, counts = (np.concatenate(x) for x in zip(*(unpacked(p, at, bits, width, ranges) for p in parts), strict=True))
    first, second, counts = counted(first, second, counts)
    return runs(first, second, bits, width), counts
