"""Keys that words of 23 bits share when they differ in at most two bits.

In the binary Golay code every word of 23 bits lies within three bits of exactly one codeword.
A word's keys are the numbers of all codewords within four bits: one to six of them. Two
words that differ in two bits have a word between them, one bit from each; the codeword
within three bits of that one is within four of both, so they have its number in common.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
MOST_KEYS = 6


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders modulo the generator, which are zero for codewords only."""
    rest = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return rest


def _errors_by_remainder() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder all patterns of up to four bits that leave it, and how many there are."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5)
                         for bits in combinations(range(LENGTH), n)])
    table, used = np.zeros((1 << CHECK_BITS, MOST_KEYS), np.int64), np.zeros(1 << CHECK_BITS, np.int64)
    for pattern, rest in zip(patterns.tolist(), _remainders(patterns).tolist()):
        table[rest, used[rest]] = pattern
        used[rest] += 1
    return table, used


_ERRORS, _KEYS = _errors_by_remainder()


def golay_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of up to six keys of 12 bits for each word, and how many of them count."""
    rest = _remainders(words)
    return (words[:, None] ^ _ERRORS[rest]) >> CHECK_BITS, _KEYS[rest]
