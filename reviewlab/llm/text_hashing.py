"""Hashes of the words of many texts at once, with numpy on Arrow buffers.

Texts are taken as UTF-8 bytes straight from the Arrow batch. The letters A-Z
count as a-z; other characters are compared as they are. A word's hash is a
polynomial over its bytes modulo 2**64, read off a running sum, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + np.uint64(salt)) | np.uint64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is True for the bytes within ``ranges``, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but white space; letters, digits and all characters beyond ASCII.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
WORD_CHARS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

BYTE_CODES = seeds(256, salt=1)
BYTE_CODES[0x41:0x5B] = BYTE_CODES[0x61:0x7B]
RADIX = int(seeds(1, salt=2)[0])


def _radix_powers(n: int) -> np.ndarray:
    """Powers of the radix (row 0) and of its inverse modulo 2**64 (row 1)."""
    table = np.empty((2, n), np.uint64)
    for row, base in enumerate((RADIX, pow(RADIX, -1, 1 << 64))):
        table[row] = np.uint64(base)
        table[row, 0] = 1
        np.multiply.accumulate(table[row], out=table[row])
    return table


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    where = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), where


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        _, where = text_buffers(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(where, where[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def word_hashes(data: np.ndarray, where: np.ndarray,
                chars: np.ndarray = NON_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word, and the index of each text's first word.

    Text ``i`` has the words ``hashes[first[i]:first[i + 1]]``.
    """
    low, high = int(where[0]), int(where[-1])
    if high == low:
        return np.empty(0, np.uint64), np.zeros(len(where), np.int64)
    inside = chars[data[low:high]]
    breaks = np.unique(where[:-1] - low)
    breaks = breaks[breaks < high - low]
    before = np.concatenate(([False], inside[:-1]))
    before[breaks] = False
    after = np.concatenate((inside[1:], [False]))
    after[breaks[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, where - low)
    hashes = np.empty(len(starts), np.uint64)
    longest = int((ends - starts).max(initial=0))
    powers = _radix_powers(min(high - low, max(longest, BLOCK_BYTES)) + 1)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        codes = BYTE_CODES[data[low + base:low + int(ends[j - 1])]]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[0, :len(codes)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        hashes[i:j] = (sums[b] - sums[a]) * powers[1, a]
        i = j
    return mix(hashes), first


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has its whole sequence as one shingle, a text without
    words an empty set.
    """
    weights = seeds(size, salt=3)
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += words[k:k + n] * weights[k]
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            short = (words[a:b] * weights[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short]))
        else:
            yield np.empty(0, np.uint64)
