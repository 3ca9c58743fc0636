"""Hard negatives for contrastive training, found by Fagin's threshold algorithm.

For an anchor and each of its best matches of the same label, hard negatives are the
best-scoring rows of other labels within a window below the match's score. Vectors are rounded to
whole numbers first, so scores are exact and the result is the same on any cluster.

Rows are dealt into blocks, and anchors into groups that meet every block. A block sorts its
rows by each dimension. An anchor reads these lists from the end that its own sign favours, and
rows that come up are scored in full. No row further down can beat the sum of what the lists
have reached; once that threshold is strictly below the last place of every window of an
anchor, its search ends. The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.sources.staging import stage_table

BLOCK_ROWS, GROUP_ANCHORS, TOGETHER = 8192, 1024, 256
FIRST_DEPTH, DEEPER = 64, 4
UNSEEN = -np.inf
ANY_SCORE = 1 << 62
HITS = pa.schema([("anchor_id", pa.int64()), ("window_id", pa.int64()), ("row_id", pa.int64()),
                  ("score", pa.int64())])


def _first_places(scores: np.ndarray, low: float, high: float, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores from ``low`` to ``high``, equal ones in their given order."""
    places = np.flatnonzero((scores >= low) & (scores <= high))
    if len(places) > k:
        last = np.partition(scores[places], -k)[-k]
        places = places[scores[places] >= last]
    return places[np.argsort(-scores[places], kind="stable")][:k]


class SortedRows:
    """Rows of whole numbers with a sorted list of them for each dimension."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(np.float64)
        self.lists = np.argsort(self.rows, axis=0, kind="stable")

    def search(self, anchors: np.ndarray, allowed: np.ndarray, windows: list[np.ndarray],
               k: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """For each anchor and window, places and scores of the best ``k`` rows that are allowed.

        ``windows`` has rows of lowest and highest score for each anchor; equal scores come in the order of rows.
        """
        rows, lists, n = self.rows, self.lists, len(self.rows)
        scores = np.full(allowed.shape, UNSEEN)
        seen, columns = np.zeros(n, bool), np.arange(rows.shape[1])
        found: list = [[] for _ in windows]
        searching = [a for a, asked in enumerate(windows) if len(asked)]
        read, depth = 0, min(FIRST_DEPTH, n)
        while searching:
            signed = anchors[searching]
            tops = lists[n - depth:n - read][:, (signed > 0).any(axis=0)]
            bottoms = lists[read:depth][:, (signed < 0).any(axis=0)]
            new = np.unique(np.concatenate((tops.ravel(), bottoms.ravel())))
            new = new[~seen[new]] if depth < n else np.flatnonzero(~seen)
            seen[new] = True
            at = np.ix_(searching, new)
            scores[at] = np.where(allowed[at], signed @ rows[new].T, UNSEEN)
            reached = np.where(signed > 0, rows[lists[n - depth, columns], columns],
                               rows[lists[depth - 1, columns], columns])
            threshold = (signed * reached).sum(axis=1) if depth < n else np.full(len(signed), UNSEEN)
            best, going_on = scores[searching].max(axis=1), []
            for anchor, limit, most in zip(searching, threshold, best):
                lowest, highest = windows[anchor].T
                if limit < min(highest.min(), max(most, lowest.min())) or depth == n:
                    places = [_first_places(scores[anchor], *window, k) for window in windows[anchor]]
                    # A window that is not full yet may still get any score down to its lowest.
                    last = [scores[anchor, p[-1]] if len(p) == k else low for p, low in zip(places, lowest)]
                    if limit < min(last):
                        found[anchor] = [(p, scores[anchor, p]) for p in places]
                        continue
                going_on.append(anchor)
            searching, read, depth = going_on, depth, min(depth * DEEPER, n)
        return found


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy()
    return rows


def _best_rows(spark: SparkSession, anchors: DataFrame, rows: DataFrame, same_label: bool,
               k: int) -> DataFrame:
    """For each window of an anchor its best ``k`` rows, numbered by rank.

    ``anchors`` has id, label, vector and windows (id, low, high), ``rows`` id, label and vector.
    """
    blocks = rows.count() // BLOCK_ROWS + 1
    groups = anchors.count() // GROUP_ANCHORS + 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
                .groupBy("group", "block"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return HITS.empty_table()
        right = right.sort_by("id")
        width = max(max(t.column("vector").combine_chunks().value_lengths().to_pylist()) for t in (left, right))
        own, ids = left.column("id").to_numpy(), right.column("id").to_numpy()
        label, labels = left.column("label").to_numpy(), right.column("label").to_numpy()
        anchor_vectors, index = _matrix(left.column("vector"), width), SortedRows(_matrix(right.column("vector"), width))
        asked = left.column("windows").to_pylist()
        hits = []
        for i in range(0, len(own), TOGETHER):
            part = slice(i, i + TOGETHER)
            alike = label[part, None] == labels
            allowed = alike & (own[part, None] != ids) if same_label else ~alike
            windows = [np.array([(w["low"], w["high"]) for w in ws], float) for ws in asked[part]]
            for a, best in enumerate(index.search(anchor_vectors[part], allowed, windows, k), i):
                hits += [(own[a], w["id"], ids[p], s) for w, (places, scores) in zip(asked[a], best)
                         for p, s in zip(places, scores)]
        return pa.table([np.array(c).astype(np.int64) for c in zip(*hits)] or [[]] * len(HITS), schema=HITS)

    found = dealt(anchors, "group", groups, "block", blocks).cogroup(
        dealt(rows, "block", blocks, "group", groups)).applyInArrow(
        meet, "anchor_id long, window_id long, row_id long, score long")
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, positives: int = 5,
                   negatives: int = 3, lowest_percent: int = 50, highest_percent: int = 95,
                   scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its best matches of the same label.

    ``rows`` has id, label and vector; ``is_anchor`` tells which of them are anchors. A component x
    counts as ``floor(scale * x)``, and a score is the inner product with the anchor; higher scores come
    first, equal ones by smaller id. An anchor's positives are its first ``positives`` other rows of the same
    label. The negatives of each are the first ``negatives`` rows of other labels that score
    between the two percentages of the positive's score.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Rows with a null
    id, label, vector or component, or with one that is not finite, take no part. Missing components
    of shorter vectors are 0. Of rows that share an id, the one with the smallest label, then vector,
    counts. Scores are exact up to 2**53. Other columns are ignored; an empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    usable = (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
              .select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                      whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
              .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
              .select("id", "row.*"))
    usable = stage_table(spark, usable, "whole-vectors")
    anchors, rows = usable.where("is_anchor").drop("is_anchor"), usable.drop("is_anchor")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(-ANY_SCORE).alias("low"),
                                  F.lit(ANY_SCORE).alias("high")))
    best = _best_rows(spark, anchors.withColumn("windows", everything), rows, True, positives)
    best = stage_table(spark, best.select("anchor_id", F.col("row_id").alias("positive_id"),
                                          F.col("score").alias("positive_score")), "positives")
    # A positive with a negative score has no window: its lower end would be above its upper end.
    low = F.ceil(F.col("positive_score") * lowest_percent / 100)
    high = F.floor(F.col("positive_score") * highest_percent / 100)
    windows = (best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), low.alias("low"),
                                            high.alias("high"))).alias("windows")))
    windows = stage_table(spark, anchors.join(windows, "id"), "negative-windows")
    return (_best_rows(spark, windows, rows, False, negatives)
            .withColumnRenamed("window_id", "positive_id").join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
