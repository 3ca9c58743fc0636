"""Seeded, partition-independent pseudo-randomness.

A row's random draw is the md5 of ``"<seed>:<key>"``. It depends only on the
seed and the row's key, never on partitioning, row order or executor
count, and any SQL engine with md5 reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column | str, seed: int, salt: str = "") -> Column:
    """Hex md5 of ``"<seed>:<key>"`` (``"<seed>:<salt>:<key>"`` with a salt);
    sorts as a uniform random order. Different salts give independent draws
    from one seed, so a sample and a later split of it do not correlate."""
    k = F.col(key) if isinstance(key, str) else key
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    return F.md5(F.concat(F.lit(prefix), k.cast("string")))


def hash_threshold(fraction: float) -> str:
    """Eight-hex-digit cut: a draw below it happens with ``fraction`` odds."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return format(min(int(fraction * 2 ** 32), 2 ** 32 - 1), "08x") if fraction < 1 else "~"


def seeded_draw_below(key: Column | str, seed: int, fraction: float) -> Column:
    """True for about ``fraction`` of keys, chosen by the seeded hash."""
    return F.substring(seeded_hash(key, seed), 1, 8) < F.lit(hash_threshold(fraction))
