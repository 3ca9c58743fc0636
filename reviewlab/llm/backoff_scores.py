"""Language-model scores of documents by stupid backoff over the corpus's own runs of words.

A word that follows others scores how often the whole run occurs, out of all places of the run
without it. Runs that occur once are only the document itself and not in the model; there
the word scores ``BACKOFF`` times what the next shorter run gives it, down to the word's own share.

Documents are gathered into homes of a few megabytes. Each home sends every different run that
it holds once, with its number, to the group that the run's hash belongs to. The groups hold the
count tables: they add up the numbers of all homes and send the totals back, where they are
joined to the words of each document. As no run comes more than once from a home, common ones
weigh no more than rare ones, and no table has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.text_hashing import NON_SPACE, mix, seeds, small_batches, text_buffers, word_hashes

BACKOFF = 0.4
LEAST_COUNT = 2
HOME_BYTES = 8 << 20
RUNS_PER_GROUP = 3_000_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and words of each batch. A word begins where none was before it in its text."""
    for batch in small_batches(batches):
        data, where = text_buffers(batch.column("text"))
        inside = NON_SPACE[data[where[0]:where[-1]]]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        starts = np.unique(where[:-1] - where[0])
        starts = starts[starts < len(inside)]
        begins[starts] = inside[starts]
        yield pa.record_batch([pa.array([len(inside)]), pa.array([int(begins.sum())])], ["bytes", "words"])


class Runs:
    """Runs of up to ``order`` words that end at each word of some texts, by 64-bit hash."""

    def __init__(self, column: pa.ChunkedArray, order: int):
        words, self.first = word_hashes(*text_buffers(column.cast(pa.large_string()).combine_chunks()))
        self.owner = np.repeat(np.arange(len(column)), np.diff(self.first))
        place = np.arange(len(words)) - self.first[:-1][self.owner]
        self.ends, hashes = [np.arange(len(words))], [words]
        run = words
        for n, factor in enumerate(seeds(order - 1, salt=11), start=1):
            run = np.concatenate((run[:1], mix(run[:-1] * factor + words[1:])))
            self.ends.append(np.flatnonzero(place >= n))
            hashes.append(run[self.ends[-1]])
        self.hashes = np.concatenate(hashes)

    def counts(self, different: np.ndarray) -> Iterator[np.ndarray]:
        """For each length the counts of the runs that end at each word, 0 where a text has too few words."""
        for ends, found in zip(self.ends, np.split(different, np.cumsum([len(e) for e in self.ends])[:-1])):
            counts = np.zeros(len(self.owner))
            counts[ends] = found
            yield counts


def backoff_scores(docs: DataFrame, order: int = 2) -> DataFrame:
    """One row per document: doc_id, n_words, log_score (sum over its words), mean_log_score.

    Runs of up to ``order`` words are counted. Words stand between white space, A-Z as a-z. Texts
    without words and null texts have log_score 0 and a null mean. Rows that repeat a doc_id are
    scored as one document; a null doc_id counts as -1. Other columns are ignored; an empty table gives an
    empty result.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    size = docs.select("text").mapInArrow(_count_words, "bytes long, words long").agg(
        F.sum("bytes").alias("bytes"), F.sum("words").alias("words")).first()
    all_words = size.words or 1
    homes, groups = (size.bytes or 0) // HOME_BYTES + 1, all_words * order // RUNS_PER_GROUP + 1
    at_home = docs.withColumn("home", F.pmod(F.xxhash64("doc_id"), F.lit(homes))).groupBy("home")

    def ask(table: pa.Table) -> pa.Table:
        """A home's different runs and their numbers, cut by group. Sorted hashes keep groups together."""
        runs, n = np.unique(Runs(table.column("text"), order).hashes, return_counts=True)
        group = ((runs >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        asked, starts = np.unique(group, return_index=True)
        parts = [[x[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(runs)])]
                 for x in (runs, n.astype(np.uint32))]
        return pa.table([pa.array(asked), pa.array(np.full(len(asked), table.column("home")[0].as_py())),
                         *[pa.array(p, pa.binary()) for p in parts]], ["group", "home", "runs", "n"])

    def add_up(table: pa.Table) -> pa.Table:
        """Totals over all homes, in the order in which each home asked."""
        runs = [np.frombuffer(r, np.uint64) for r in table.column("runs").to_pylist()]
        n = np.frombuffer(b"".join(table.column("n").to_pylist()), np.uint32)
        _, which = np.unique(np.concatenate(runs), return_inverse=True)
        totals = np.bincount(which, n)[which].astype(np.int64)
        ends = np.cumsum([len(r) for r in runs])[:-1]
        return pa.table([table.column("home"), table.column("group"),
                         pa.array([t.tobytes() for t in np.split(totals, ends)], pa.binary())], ["home", "group", "totals"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        runs = Runs(texts.column("text"), order)
        totals = np.frombuffer(b"".join(answers.sort_by("group").column("totals").to_pylist()), np.int64)
        _, which = np.unique(runs.hashes, return_inverse=True)
        shorter = scores = None
        for counts in runs.counts(totals[which] if len(which) else totals):
            logs = np.log(np.maximum(counts, 1))
            if scores is None:
                scores = logs - np.log(all_words)
            else:
                # The run without its last word ends one word earlier.
                scores = np.where(counts >= LEAST_COUNT, logs - np.roll(shorter, 1), scores + np.log(BACKOFF) * (counts > 0))
            shorter = logs
        ids, which = np.unique(texts.column("doc_id").to_numpy(), return_inverse=True)
        return pa.table([pa.array(ids), pa.array(np.bincount(which, np.diff(runs.first)).astype(np.int64)),
                         pa.array(np.bincount(which[runs.owner], scores, len(ids)).astype(float))], ["doc_id", "n_words", "log_score"])

    asked = at_home.applyInArrow(ask, "group long, home long, runs binary, n binary")
    totals = asked.groupBy("group").applyInArrow(add_up, "home long, group long, totals binary")
    return (at_home.cogroup(totals.groupBy("home")).applyInArrow(score, "doc_id long, n_words long, log_score double")
            .withColumn("mean_log_score", F.expr("try_divide(log_score, n_words)")))
