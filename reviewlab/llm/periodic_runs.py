"""Passages that repeat one sequence of words over and over within a document.

A run is a stretch of words in which every word equals the one a period later, as long as it
goes on. Runs are found in a text's whole word sequence:

1. Each period puts a grid over the text with that distance between its points. A run of four
   periods or more covers several of them, so only grid points whose next words come again a
   period later are followed up. All grids together have about ``n * log(n)`` points.
2. How far two places agree (their longest common extension) is read off an index of the
   text. It sorts only the suffixes that start at places of a difference cover: from any two
   places, the same few words lead to two such suffixes, and the smallest common prefix
   between them in sorted order is what these share.

Documents are independent of each other, so tasks only read their own part of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.text_hashing import small_batches

MIN_WORDS, MIN_PERIODS = 6, 4

# Every difference modulo 13 is one between two members of the cover.
CYCLE, COVER = 13, (0, 1, 3, 9)
FIRST_WORDS = 12  # words compared one by one before the index is asked
GRID_POINTS = 1 << 20  # grid points looked at together


def _steps_to_cover() -> np.ndarray:
    """For two places modulo the cycle, the fewest steps that lead both into the cover."""
    return np.array([[next(k for k in range(CYCLE) if (a + k) % CYCLE in COVER and (b + k) % CYCLE in COVER)
                      for b in range(CYCLE)] for a in range(CYCLE)])


STEPS = _steps_to_cover()


class CommonExtensions:
    """How many words two places of a sequence have in common from there on."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        # Past the end every place holds a number of its own, so nothing agrees there.
        self.words = np.concatenate((words, -1 - np.arange(2 * CYCLE)))
        places = np.flatnonzero(np.isin(np.arange(n + CYCLE) % CYCLE, COVER))
        self.rank = np.zeros(n + 2 * CYCLE, np.int64)
        blocks = np.stack([self.words[places + k] for k in range(CYCLE)], axis=1)
        _, ranks = np.unique(blocks, axis=0, return_inverse=True)
        levels = [ranks.ravel()]
        index = np.full(n + 2 * CYCLE, -1)
        index[places] = np.arange(len(places))
        # Ranks by twice as many words follow from the ranks of both halves.
        while levels[-1].max() + 1 < len(places):
            later = places + (CYCLE << (len(levels) - 1))
            follow = np.where(later < len(index), index[np.minimum(later, len(index) - 1)], -1)
            second = np.where(follow >= 0, levels[-1][follow], -1)
            pairs = levels[-1] * (len(places) + 1) + second + 1
            levels.append(np.unique(pairs, return_inverse=True)[1])
        order = np.argsort(levels[-1])
        self.rank[places] = levels[-1]
        self.lowest = [self._shared(places, index, levels, order[:-1], order[1:])]
        while 2 << (len(self.lowest) - 1) <= len(self.lowest[0]):
            half = 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(self.lowest[-1][:-half], self.lowest[-1][half:]))

    def _shared(self, places: np.ndarray, index: np.ndarray, levels: list[np.ndarray],
                a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix of neighbours in sorted order."""
        a, b = places[a], places[b]
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(levels))):
            alike = levels[k][index[a]] == levels[k][index[b]]
            step = np.where(alike, CYCLE << k, 0)
            shared, a, b = shared + step, a + step, b + step
        going = np.ones(len(a), bool)
        for _ in range(CYCLE):
            going &= self.words[a] == self.words[b]
            a, b, shared = a + going, b + going, shared + going
        return shared

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common extension of each pair of different places."""
        steps = STEPS[a % CYCLE, b % CYCLE]
        near = np.zeros(len(a), np.int64)
        for k in range(int(steps.max(initial=0))):
            near += (near == k) & (k < steps) & (self.words[a + k] == self.words[b + k])
        one, two = self.rank[a + steps], self.rank[b + steps]
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp(high - low)[1] - 1
        far = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            far[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << int(k))])
        return np.where(near < steps, near, steps + far)


def _grid_points(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which the next words come again a period later, some at a time."""
    n = len(words)
    points = n // np.arange(1, n // MIN_PERIODS + 1)
    ends = np.cumsum(points)
    first = 0
    while first < len(points):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + GRID_POINTS, "right")))
        count = points[first:last]
        period = np.repeat(np.arange(first + 1, last + 1), count)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)) * period
        # From the first grid point in a run on, over two periods of words come again.
        inside = place + 3 * period < n
        place, period = place[inside], period[inside]
        for k in range(FIRST_WORDS):
            ahead = np.minimum(k, 2 * period)
            alike = words[place + ahead] == words[place + ahead + period]
            place, period = place[alike], period[alike]
        if len(place):
            yield place, period
        first = last


def _first_of_each(rows: np.ndarray, *columns: int) -> np.ndarray:
    """Sorted rows without those that equal the row before them in ``columns``."""
    new = (rows[1:, columns] != rows[:-1, columns]).any(axis=1)
    return rows[np.concatenate(([True], new))[:len(rows)]]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers: rows of start, length and smallest period.

    A run has at least four periods and six words and cannot be extended to either side. Rows are
    sorted by start, then period.
    """
    common, found = None, [np.empty((0, 3), np.int64)]
    for place, period in _grid_points(words):
        common = common or CommonExtensions(words)
        end = place + period + common(place, place + period)
        # Only the first grid point in each run counts; the run starts less than a period before it.
        rows = np.stack((period, end, place), axis=1)
        period, end, place = _first_of_each(rows[np.lexsort((place, end, period))], 0, 1).T
        back, step = np.zeros(len(place), np.int64), 1 << int(period.max()).bit_length()
        while step:
            further = back + step
            at = np.flatnonzero((further < period) & (further <= place))
            start = place[at] - further[at]
            at = at[common(start, start + period[at]) >= further[at]]
            back[at] = further[at]
            step //= 2
        runs = np.stack((place - back, end - place + back, period), axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * period)])
    runs = np.concatenate(found)
    # The same stretch also has the multiples of its smallest period.
    runs = _first_of_each(runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))], 0, 1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words a run repeats: all of its words but those of its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def describe_runs(text: bytes) -> tuple[np.ndarray, bytes]:
    """The runs of a text, and the text with each run cut down to its first period.

    Words are split at ASCII white space and compared as they are; the shorter text has single
    spaces between them.
    """
    words = text.split()
    numbers: dict[bytes, int] = {}
    found = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    if len(found):
        words = [w for w, gone in zip(words, _repeated(len(words), found)) if not gone]
    return found, b" ".join(words)


RESULT = pa.schema([("doc_id", pa.int64()), ("n_runs", pa.int64()), ("start", pa.int64()),
                    ("length", pa.int64()), ("period", pa.int64()), ("exponent_milli", pa.int64()),
                    ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string()),
                    ("collapsed", pa.string())])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its runs of repeated words.

    Columns: doc_id; n_runs; start, length, period and exponent_milli (a thousandth of a
    period) of the longest run, the first of equally long ones, null without a run; runs_sha256, a digest of all
    runs as lines of ``start,length,period``; collapsed, the text with each run cut down to its
    first period and single spaces between words, and collapsed_sha256, its digest.

    A null or empty text has no words and no run. Rows that repeat a doc_id each stay in the
    result; other columns are ignored; an empty table gives an empty result.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").cast(pa.large_binary()).to_pylist()):
                runs, collapsed = describe_runs(text or b"")
                longest = [None] * 4
                if len(runs):
                    start, length, period = runs[np.argmax(runs[:, 1])].tolist()
                    longest = [start, length, period, 1000 * length // period]
                lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs.tolist())
                rows.append((doc_id, len(runs), *longest, hashlib.sha256(lines.encode()).hexdigest(),
                             hashlib.sha256(collapsed).hexdigest(), collapsed))
            columns = zip(*rows) if rows else [[] for _ in RESULT]
            yield pa.record_batch([pa.array(c, pa.binary()).cast(f.type) if f.name == "collapsed"
                                   else pa.array(c, f.type) for c, f in zip(columns, RESULT)], schema=RESULT)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
                  "runs_sha256 string, collapsed_sha256 string, collapsed string")
