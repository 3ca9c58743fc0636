"""Runs of repeated words equal a scan of every period, on made-up sequences and texts."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlab.llm.periodic_runs import CommonExtensions, find_runs, periodic_runs

SCHEMA = "doc_id long, text string, start string, period string"


def scan_runs(words):
    """Start, length and smallest period of each run, period by period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


repeats = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=15), st.integers(1, 9)), max_size=6)


@settings(max_examples=400, deadline=None)
@given(repeats)
def test_runs_equal_a_scan_of_every_period(parts):
    words = [w for part, times in parts for w in part * times]
    assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == scan_runs(words)


def test_common_extensions_equal_word_by_word():
    words = np.tile(np.random.default_rng(1).integers(0, 3, 70), 4)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(280), np.arange(280)))
    a, b = a[a != b], b[a != b]
    want = []
    for i, j in zip(a, b):
        n = 0
        while max(i, j) + n < 280 and words[i + n] == words[j + n]:
            n += 1
        want.append(n)
    assert CommonExtensions(words)(a, b).tolist() == want


def test_every_text_gets_its_row(spark):
    verse = "la La\tlà 🎵 "
    long = " ".join(f"w{i % 9000}" for i in range(40_000))
    texts = [None, "", " \n", "one", "a b c", "x " * 6, f"start {verse * 5}end", f"{verse * 4}{'no ' * 7}", long,
             "x " * 6]
    docs = spark.createDataFrame([(i // 9 * 5 + i % 9, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    rows = sorted(periodic_runs(docs.repartition(3)).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts)
    for row, text in zip(rows, (texts[i] for i in (0, 1, 2, 3, 4, 5, 9, 6, 7, 8))):
        words = (text or "").split()
        runs = scan_runs(words) if len(words) < 1000 else [(0, 40_000, 9000)]
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        longest = max(runs, key=lambda r: r[1], default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed == " ".join(kept)
        assert row.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
