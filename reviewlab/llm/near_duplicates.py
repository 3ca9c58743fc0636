"""Near-duplicate documents by SetSketch registers, confirmed on whole shingle sets.

1. Every text becomes its set of five-word shingles. Texts with equal sets form
   one class, of which only the first goes on.
2. A class is sketched into registers: truncated minima of independent hashes on an
   exponential scale. Sketches of parts merge by the maximum of each register, and
   similar sets agree in many of them.
3. Registers are banded. Classes that share a band are compared by their registers at once,
   so texts that only share a template stay apart. Where very many share one, they hang on the
   band's first class instead. The connected groups of these links hold every pair worth a look.
4. Within a group, similarity is estimated from the registers by maximum likelihood;
   texts with a close partner are compared on their whole sets.
5. The confirmed links' connected components are the result.

Groups of any size are cut into blocks, and each pair of blocks is its own piece of
work, so no group has to fit into one task and none is cut short.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators.components import connected_components
from reviewlab.llm.text_hashing import (mix, seeds, shingle_sets, small_batches, text_buffers,
                                        word_hashes)
from reviewlab.sources.staging import stage_table

SHINGLE_WORDS = 5
REGISTERS = 256
MOST_MISSED = 4e-5  # share of the pairs just at the limit that may have no band in common
BASE, RATE, LIMIT = 1.001, 20.0, 65534  # scale of the registers, and their largest value
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 2_000_000
SMALL_BAND = 16  # classes of a band up to which its pairs are compared by their registers
MARGIN = 0.2  # how far an estimate may lie below the limit: over six standard errors

_FACTORS = (seeds(REGISTERS, salt=4) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = seeds(REGISTERS, salt=5).astype(np.uint32)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes; the larger, the smaller the minimum."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(lowest, (short[i:i + 256, None] * _FACTORS + _OFFSETS).min(axis=0), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LIMIT).astype(np.uint16)


def estimated_similarity(one: np.ndarray, others: np.ndarray, size: int | np.ndarray,
                         sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of a set to others from their registers and sizes.

    With rows of registers for ``one``, each is compared with the row of ``others`` at its place.

    With both sizes known, the counts of larger, smaller and equal registers follow
    from the similarity alone; Fisher scoring finds its best value.
    """
    above = (one > others).sum(axis=1)
    below = (one < others).sum(axis=1)
    registers_each = others.shape[1]
    equal = registers_each - above - below
    u, v = size / (size + sizes), sizes / (size + sizes)
    upper = np.minimum(u / v, v / u)
    j = np.clip(equal / registers_each, 0, upper * 0.999)
    log_b = np.log(BASE)

    def shares(j):
        p = -np.log1p(-(u - v * j) * (BASE - 1) / BASE) / log_b
        q = -np.log1p(-(v - u * j) * (BASE - 1) / BASE) / log_b
        return np.maximum(p, 1e-12), np.maximum(q, 1e-12)

    for _ in range(8):
        p, q = shares(j)
        rest = np.maximum(1 - p - q, 1e-9)
        dp, dq = -v, -u  # slopes of p and q, up to a factor near 1
        slope = above * dp / p + below * dq / q - equal * (dp + dq) / rest
        weight = registers_each * (dp**2 / p + dq**2 / q + (dp + dq)**2 / rest)
        j = np.clip(j + slope / weight, 0, upper * 0.999)
    return j


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and registers in each, so that pairs at the limit nearly always share one.

    The longest such bands are taken, as they bring the fewest unlike texts together.
    """
    alike = percent / 100
    rows = max((n for n in range(1, REGISTERS + 1)
                if (1 - alike**n) ** (REGISTERS // n) <= MOST_MISSED), default=1)
    return REGISTERS // rows, rows


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sizes, digests, sketches = [], [], []
        words, first = word_hashes(*text_buffers(batch.column("text")))
        for shingles in shingle_sets(words, first, SHINGLE_WORDS):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                               pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                              ["doc_id", "n_shingles", "digest", "sketch"])


def _bands(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    weights = seeds(rows, salt=6)
    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16)
        table = table.reshape(-1, REGISTERS)[:, :bands * rows].reshape(-1, bands, rows).astype(np.uint64)
        keys = mix((table * weights).sum(axis=2, dtype=np.uint64) + seeds(bands, salt=7))
        yield pa.record_batch([pa.array(keys.ravel().view(np.int64)),
                               pa.array(np.repeat(batch.column("doc_id").to_numpy(), bands))],
                              ["band", "doc_id"])


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, first = word_hashes(*text_buffers(batch.column("text")))
        sets = [s.tobytes() for s in shingle_sets(words, first, SHINGLE_WORDS)]
        yield pa.record_batch([batch.column(c) for c in ("doc_id", "group", "blocks", "sketch")]
                              + [pa.array(sets, pa.binary())],
                              ["doc_id", "group", "blocks", "sketch", "shingles"])


def _near_pairs(spark: SparkSession, bands: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a band and are close by their registers."""
    other = bands.select("band", F.col("doc_id").alias("b"))
    pairs = (bands.select("band", F.col("doc_id").alias("a")).join(other, "band").where("a > b")
             .select("a", "b").distinct())
    pairs = stage_table(spark, pairs, "band-pairs")
    for side in ("a", "b"):
        pairs = pairs.join(firsts.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                         F.col("sketch").alias(f"sketch_{side}")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (np.frombuffer(b"".join(batch.column(f"sketch_{side}").to_pylist()), np.uint16)
                        .reshape(-1, REGISTERS) for side in ("a", "b"))
            alike = estimated_similarity(one, two, *(batch.column(f"size_{side}").to_numpy() for side in ("a", "b")))
            yield batch.select(["a", "b"]).filter(pa.array(alike >= percent / 100 - MARGIN))

    return pairs.mapInArrow(compare, "a long, b long")


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from 0/1 matrices of a few thousand shingles each."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    column = (np.cumsum(shared) - 1)[shingle]
    kept = shared[shingle]
    owner, column = owner[kept], column[kept]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        total += has @ has.T
    return total


def link_group(ids: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray],
               percent: int) -> list[tuple[int, int]]:
    """Links that connect what belongs together among the given texts: a forest, not all pairs."""
    sizes = np.array([len(s) for s in sets])
    close = np.zeros(len(ids), bool)
    for i in range(len(ids) - 1):
        near = (estimated_similarity(sketches[i], sketches[i + 1:], sizes[i], sizes[i + 1:])
                >= percent / 100 - MARGIN)
        close[i] |= near.any()
        close[i + 1:] |= near
    picked = np.flatnonzero(close)
    if len(picked) < 2:
        return []
    both = _intersections([sets[i] for i in picked])
    union = sizes[picked][:, None] + sizes[picked] - both
    linked = 100 * both >= percent * union
    links, unseen = [], np.ones(len(picked), bool)
    for root in range(len(picked)):
        reached = [root] if unseen[root] else []
        unseen[root] = False
        while reached:
            new = np.flatnonzero(linked[reached.pop()] & unseen)
            unseen[new] = False
            reached.extend(new)
            links.extend((int(ids[picked[i]]), int(ids[picked[root]])) for i in new)
    return links


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when ``100 * shared >= percent * united`` shingles; component_id is
    the smallest doc_id that links lead to, and the document with that id is kept. Texts are
    lower-cased (A-Z) and split at white space. A text of under five words is one shingle; a null or
    empty text, or one without words, has none, is linked with nothing and is kept. Rows
    that repeat a doc_id each stay in the result. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stage_table(spark, texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, digest binary, sketch binary"), "sketches")

    filled = sketched.where("n_shingles > 0")
    classes = stage_table(spark, filled.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("n")), "equal-sets")
    members = (filled.select("digest", "doc_id").join(classes.where("n > 1"), "digest")
               .select("doc_id", "class_id"))

    firsts = stage_table(spark, filled.groupBy("digest").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "sketch"), "doc_id").alias("first"))
        .select("first.*").dropDuplicates(["doc_id"]), "distinct-sets")
    n_bands, rows = banding(percent)
    bands = firsts.select("doc_id", "sketch").mapInArrow(
        lambda batches: _bands(batches, n_bands, rows), "band long, doc_id long")
    bands = stage_table(spark, bands, "bands")
    hubs = stage_table(spark, bands.groupBy("band").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1"), "band-hubs")
    shared = bands.join(hubs, "band")
    near = _near_pairs(spark, shared.where(F.col("n") <= SMALL_BAND), firsts, percent)
    crowded = (shared.where((F.col("n") > SMALL_BAND) & (F.col("doc_id") != F.col("hub")))
               .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    groups = connected_components(spark, near.union(crowded))
    groups = stage_table(spark, groups, "candidate-groups")

    links = _confirmed_links(spark, texts, firsts, groups, percent)
    linked = stage_table(spark, connected_components(spark, links), "linked-classes")

    class_of = stage_table(spark, members.groupBy("doc_id").agg(F.min("class_id").alias("class_id")),
                           "class-members")
    return (sketched.select("doc_id", "n_shingles").join(class_of, "doc_id", "left")
            .withColumn("node", F.coalesce("class_id", "doc_id"))
            .join(linked, "node", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _confirmed_links(spark: SparkSession, texts: DataFrame, firsts: DataFrame,
                     groups: DataFrame, percent: int) -> DataFrame:
    """Links between the texts of each candidate group, confirmed on whole sets."""
    grouped = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    grouped = stage_table(spark, grouped.join(firsts, "doc_id"), "candidates")
    blocks = grouped.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    blocks = stage_table(spark, blocks, "group-blocks")
    found = (texts.join(grouped.join(blocks, "group").drop("n_shingles"), "doc_id")
             .select("doc_id", "text", "group", "blocks", "sketch")
             .mapInArrow(_with_shingles, "doc_id long, group long, blocks int, sketch binary, "
                                         "shingles binary"))
    # Block i meets every block: its texts go to the pairs (0, i) .. (i, i) .. (i, last).
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = (found.withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other")))

    def link(table: pa.Table) -> pa.Table:
        ids, where = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        sketches = table.column("sketch").to_pylist()
        shingles = table.column("shingles").to_pylist()
        links = link_group(ids, np.array([np.frombuffer(sketches[i], np.uint16) for i in where]),
                           [np.frombuffer(shingles[i], np.uint64) for i in where], percent)
        return pa.table([pa.array([a for a, _ in links], pa.int64()),
                         pa.array([b for _, b in links], pa.int64())], ["a", "b"])

    return (pairs.select("group", "low", "high", "doc_id", "sketch", "shingles")
            .groupBy("group", "low", "high").applyInArrow(link, "a long, b long"))
