"""Near-duplicate documents by SimHash, matched through keys of the Golay code.

1. Each document gets a fingerprint of 64 bits: a bit is set if it is set in more than half
   of the hashes of the text's four-word shingles. Each different fingerprint goes on once.
2. Fingerprints are cut into three segments. If two of them differ in at most four bits, then
   two of the segments differ in at most two bits each, and have a Golay key in common. Every
   pair of segments gives a key for each combination of theirs, 84 for a fingerprint on average.
3. Fingerprints that share a key are compared. What belongs together there is
   linked to one of its members, so a large group never turns into all of its pairs.
4. The links' connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.golay import golay_keys
from reviewlab.llm.text_hashing import small_batches
from reviewlab.operators.components import connected_components
from reviewlab.sources.staging import stage_table

SHINGLE_WORDS, HASH_SEED = 4, 42
MOST_DIFFERENT = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
BATCH_KEYS = 1 << 20  # keys compared together; a larger bucket is taken as a whole
SMALL_BUCKET = 64


def fingerprint(text: bytes) -> int:
    """SimHash of a text's four-word shingles, each counted as often as it occurs.

    Words are lower-cased (A-Z) and split at ASCII white space. A shorter text is one shingle; a
    text without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = (zip(*[words[k:] for k in range(SHINGLE_WORDS)]) if len(words) >= SHINGLE_WORDS else [words])
    digests = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in shingles])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i:i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        found = np.array([fingerprint(t or b"") for t in texts], np.uint64)
        yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, of which two share one if they differ in at most four bits, and the
    place of each key's fingerprint."""
    parts = [golay_keys((prints >> np.uint64(low) & np.uint64((1 << n) - 1)).astype(np.int64))
             for low, n in SEGMENTS]
    keys, owners = [], []
    for number, (one, two) in enumerate(((0, 1), (0, 2), (1, 2))):
        (a, n_a), (b, n_b) = parts[one], parts[two]
        for i in range(a.shape[1]):
            for j in range(b.shape[1]):
                at = np.flatnonzero((i < n_a) & (j < n_b))
                keys.append(number << 24 | a[at, i] << 12 | b[at, j])
                owners.append(at)
    return np.concatenate(keys), np.concatenate(owners)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy()
        keys, owners = bucket_keys(prints.view(np.uint64))
        yield pa.record_batch([pa.array(keys), pa.array(prints[owners])], ["key", "print"])


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MOST_DIFFERENT


def _link_small(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within many small buckets at once: each member to the first one it is connected with."""
    ones, twos = [], []
    at, step = np.arange(len(keys)), 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[_near(prints[at], prints[at + step])]
        ones.append(near)
        twos.append(near + step)
        step += 1
    one, two = np.concatenate(ones), np.concatenate(twos)
    first = np.arange(len(keys))
    while True:
        before = first.copy()
        np.minimum.at(first, two, first[one])
        np.minimum.at(first, one, first[two])
        first = first[first]
        if (first == before).all():
            break
    member = np.flatnonzero(first != np.arange(len(keys)))
    return prints[member], prints[first[member]]


def _link_large(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for one bucket. What has been reached is not compared again, so a group of many
    near-copies takes little more time than reading it."""
    ones, twos, left = [], [], prints
    while len(left):
        root, waiting, left = left[0], [left[0]], left[1:]
        while waiting and len(left):
            near = _near(left, waiting.pop())
            reached, left = left[near], left[~near]
            ones.append(reached)
            twos.append(np.full(len(reached), root))
            waiting.extend(reached)
    return np.concatenate(ones or [prints[:0]]), np.concatenate(twos or [prints[:0]])


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows sorted by key, many at a time, without cutting a key's rows apart."""
    keys, prints, n = [], [], 0
    for batch in batches:
        keys.append(batch.column("key").to_numpy())
        prints.append(batch.column("print").to_numpy().view(np.uint64))
        n += batch.num_rows
        if n >= BATCH_KEYS and keys[-1][-1] != keys[0][0]:
            key, value = np.concatenate(keys), np.concatenate(prints)
            cut = np.searchsorted(key, key[-1])
            yield key[:cut], value[:cut]
            keys, prints, n = [key[cut:]], [value[cut:]], len(key) - cut
    if n:
        yield np.concatenate(keys), np.concatenate(prints)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, prints in _whole_buckets(b for b in batches if b.num_rows):
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        found = [_link_small(keys[small], prints[small])]
        found += [_link_large(prints[a:a + n]) for a, n in zip(starts, sizes) if n > SMALL_BUCKET]
        pairs = np.unique(np.stack([np.concatenate(side) for side in zip(*found)]), axis=1).view(np.int64)
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def simhash_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id, kept.

    Documents are linked when their fingerprints differ in at most four of 64 bits; component_id is
    the smallest doc_id that links lead to, and the document with that id is kept. Null
    and empty texts have the fingerprint 0 and are linked like others. Rows that repeat a doc_id each
    stay in the result, with the group of their own text; other columns are ignored; an
    empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stage_table(spark, texts.mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    different = stage_table(spark, found.groupBy("print").agg(F.min("doc_id").alias("first_id")),
                            "different-fingerprints")
    links = (different.select("print").mapInArrow(_with_keys, "key long, print long")
             .repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long"))
    links = stage_table(spark, links.distinct(), "fingerprint-links")
    for side in ("a", "b"):
        names = different.select(F.col("print").alias(side), F.col("first_id").alias(f"{side}_id"))
        links = links.join(names, side)
    groups = stage_table(spark, connected_components(spark, links.select(
        F.col("a_id").alias("a"), F.col("b_id").alias("b"))), "fingerprint-groups")
    classes = stage_table(spark, different.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first_id").alias("component_id")), "fingerprint-classes")
    return found.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"))
