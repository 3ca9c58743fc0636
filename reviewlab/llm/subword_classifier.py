"""Text classifier on averaged subword embeddings.

Every word, every pair of neighbouring words and every run of two to four bytes has a learned
vector, found by hashing. A text is the average of its vectors, followed by a linear softmax.
The model is trained by stochastic gradient descent in numpy on a bounded sample. As averaging
and the last layer are both linear, a trained model is one table of scores per hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.llm.text_hashing import (BYTE_CODES, mix, seeds, text_buffers, word_hashes)
from reviewlab.sources.staging import stage_table

BUCKET_BITS = 16
BYTE_RUNS = (2, 3, 4)
KINDS = 2 + len(BYTE_RUNS)
SPAN = 1 << 20
RUNNING_SCORES = 1 << 19  # scores summed at a time, however many labels there are


def _features(data: np.ndarray, where: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray,
                                                                     np.ndarray, int]]:
    """Hash buckets of the texts' features, a stretch at a time: buckets, where each text's
    begin and end in them, and the kind of feature. A long text spans several stretches."""
    words, first = word_hashes(data, where)
    drop = np.uint64(64 - BUCKET_BITS)
    yield (words >> drop).astype(np.int64), first[:-1], first[1:], 0
    # The difference of neighbours: a word that is said again and again has one bucket of its own.
    pairs = mix(words[1:] - words[:-1])
    ends = np.maximum(first[1:] - 1, first[:-1])
    yield (pairs >> drop).astype(np.int64), np.minimum(first[:-1], len(pairs)), ends, 1
    codes = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)
    weights = seeds(max(BYTE_RUNS), salt=8).astype(np.uint32)
    for kind, n in enumerate(BYTE_RUNS, start=2):
        for low in range(int(where[0]), int(where[-1]) - n + 1, SPAN):
            high = min(low + SPAN, int(where[-1]) - n + 1)
            part = codes[data[low:high + n - 1]]
            runs = sum(part[k:k + high - low] * weights[k] for k in range(n))
            runs = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            begin = np.clip(where[:-1], low, high) - low
            end = np.clip(np.maximum(where[1:] - n + 1, where[:-1]), low, high) - low
            yield (runs >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), begin, end, kind


@dataclass
class SubwordModel:
    """Scores per feature kind and hash bucket, the labels they stand for, and the least
    confidence at which a prediction is trusted."""

    labels: list
    scores: np.ndarray
    bias: np.ndarray
    least_confidence: float = 0.0

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Probability of each label for each text; a null or empty text has the bias alone."""
        data, where = text_buffers(column)
        shape = (len(column), len(self.labels))
        sums, counts = np.zeros((KINDS, *shape)), np.zeros((KINDS, len(column), 1))
        step = max(1024, RUNNING_SCORES // max(1, len(self.labels)))
        for buckets, begin, end, kind in _features(data, where):
            counts[kind, :, 0] += end - begin
            for low in range(0, len(buckets), step):
                part = self.scores[buckets[low:low + step]]
                running = np.zeros((len(part) + 1, shape[1]))
                np.cumsum(part, axis=0, out=running[1:])
                sums[kind] += running[np.clip(end - low, 0, len(part))] - running[np.clip(begin - low, 0, len(part))]
        return softmax((sums / np.maximum(counts, 1)).sum(axis=0) / KINDS + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True, initial=-np.inf))
    return e / e.sum(axis=-1, keepdims=True)


def training_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame,
                    rows_per_label: int) -> list[tuple]:
    """(label, buckets, weights) of at most ``rows_per_label`` texts of each label.

    ``labels`` holds doc_id and label. The sample is the texts whose ids have the smallest
    hashes, so it does not depend on how the tables are stored.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.where("label IS NOT NULL").select("doc_id", "label")
              .withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= rows_per_label).drop("rank"))
    chosen = stage_table(spark, chosen, "training-ids")  # bounded, so it may be broadcast

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                total = np.zeros((KINDS, 1 << BUCKET_BITS), np.float32)
                for buckets, begin, end, kind in _features(*text_buffers(
                        batch.column("text").slice(i, 1))):
                    total[kind] += np.bincount(buckets[begin[0]:end[0]], minlength=1 << BUCKET_BITS)
                total /= np.maximum(total.sum(axis=1, keepdims=True), 1) * KINDS
                total = total.sum(axis=0)
                ids = np.flatnonzero(total)
                weights = total[ids]
                yield pa.record_batch([batch.column("label").slice(i, 1),
                                       pa.array([ids.astype(np.int32).tobytes()], pa.binary()),
                                       pa.array([weights.tobytes()], pa.binary())],
                                      ["label", "buckets", "weights"])

    kind = dict(chosen.dtypes)["label"]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", "text")
            .mapInArrow(bags, f"label {kind}, buckets binary, weights binary").toArrow())
    found = [(label, np.frombuffer(buckets, np.int32), np.frombuffer(weights, np.float32))
             for label, buckets, weights in zip(*(rows.column(i).to_pylist() for i in range(3)))]
    return sorted(found, key=lambda row: (str(row[0]), row[1].tobytes()))


def train(sample: list[tuple], dimensions: int = 16, epochs: int = 5, rate: float = 2.0,
          trusted_share: float = 0.999, seed: int = 0) -> SubwordModel:
    """Fit the embeddings and the softmax, then calibrate them on a fifth of the sample.

    Calibration divides the scores by the temperature with the least log loss on texts that
    training did not see. ``least_confidence`` is what ``trusted_share`` of those that are
    predicted rightly reach, but a half at most: a surer prediction is likelier right than wrong.
    An empty sample gives a model without labels.
    """
    rng = np.random.default_rng(seed)
    labels = sorted({label for label, _, _ in sample}, key=str)
    if not labels:
        return SubwordModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0, np.float32))
    wanted = {label: i for i, label in enumerate(labels)}
    order = rng.permutation(len(sample))
    held, learned = order[:len(order) // 5], order[len(order) // 5:]
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer = rng.normal(0, 0.1, (len(labels), dimensions)).astype(np.float32)
    bias = np.zeros(len(labels), np.float32)
    steps = epochs * len(learned)
    for step in range(steps):
        if step % len(learned) == 0:
            rng.shuffle(learned)
        label, buckets, weights = sample[learned[step % len(learned)]]
        speed = rate * (1 - step / steps)
        text = weights @ vectors[buckets]
        error = softmax(layer @ text + bias)
        error[wanted[label]] -= 1
        slope = error @ layer
        layer -= speed * 0.1 * np.outer(error, text)
        bias -= speed * 0.01 * error
        # A bucket's weight is a small share of the text; the root keeps rare ones learning.
        vectors[buckets] -= speed * np.sqrt(weights)[:, None] * slope
    scores = vectors @ layer.T
    if not len(held):
        return SubwordModel(labels, scores, bias)
    raw = np.array([sample[i][2] @ scores[sample[i][1]] + bias for i in held])
    truth = np.array([wanted[sample[i][0]] for i in held])
    rows = np.arange(len(held))
    temperatures = np.geomspace(0.25, 16, 49)
    loss = [-np.log(softmax(raw / t)[rows, truth] + 1e-12).mean() for t in temperatures]
    best = temperatures[int(np.argmin(loss))]
    sure = softmax(raw / best)
    right = sure.max(axis=1)[sure.argmax(axis=1) == truth]
    least = min(0.5, float(np.quantile(right, 1 - trusted_share))) if len(right) else 0.0
    return SubwordModel(labels, (scores / best).astype(np.float32), bias / best, least)


def not_in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is outside the fold that its id's checksum puts it in."""
    return F.crc32(doc_id.cast("string")) % folds != fold
