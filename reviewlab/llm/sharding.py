"""Shards of near-equal size in which equal texts stay together.

Equal texts form one group that is never split. Groups are laid out in the order of their
text's hash, and the smallest capacity that lets the given number of contiguous shards hold
them all is found by binary search. Group sizes are summed by hash range; only the ranges in
which a cut can fall are looked at more closely, so the driver holds some ten thousand
numbers however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.sources.staging import stage_table

FIRST_BITS, MORE_BITS = 14, 6
SLOT_BUCKETS = 4096


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of the text and one for its end; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _greedy(ends: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Where each shard ends when filled up to ``capacity`` in turn; ``ends`` are running sums."""
    cuts, at = [], 0
    for _ in range(shards):
        i = int(np.searchsorted(ends, at + capacity, "right"))
        at = int(ends[i - 1]) if i else 0
        cuts.append(at)
    return np.array(cuts)


def smallest_capacity(sizes: np.ndarray, shards: int, least: int = 0) -> int:
    """Smallest capacity with which contiguous shards hold all ``sizes`` in their order."""
    ends = np.cumsum(sizes)
    total = int(ends[-1])
    low, high = max(-(-total // shards), least), total
    while low < high:
        middle = (low + high) // 2
        if _greedy(ends, middle, shards)[-1] == total:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: np.ndarray, shards: int, capacity: int) -> np.ndarray:
    """Ends of the shards but the last: as even as the sizes allow, none above ``capacity``."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    total = int(ends[-1])
    # From this point on, the shards to the right can still hold the rest.
    needed = total - _greedy(np.cumsum(sizes[::-1]), capacity, shards)[:-1][::-1]
    cuts, at = [], 0
    for j in range(1, shards):
        low = np.searchsorted(ends, max(needed[j - 1], at))
        high = max(low, np.searchsorted(ends, at + capacity, "right") - 1)
        near = np.searchsorted(ends, total * j / shards)
        if near and near < len(ends) and ends[near] + ends[near - 1] > 2 * total * j / shards:
            near -= 1
        at = int(ends[min(max(near, low), high)])
        cuts.append(at)
    return np.array(cuts)


def _range_of(bits: int) -> Column:
    return F.shiftright("text_hash", 64 - bits)


def shard_limits(spark: SparkSession, groups: DataFrame, shards: int) -> list[int]:
    """Lowest text hash of every shard but the first, from groups (text_hash, bytes)."""
    def ranges(of: DataFrame, bits: int) -> np.ndarray:
        rows = (of.groupBy(_range_of(bits).alias("range"))
                .agg(F.sum("bytes"), F.count("*"), F.max("bytes")).collect())
        return np.array([(r[0] << (64 - bits), bits, r[1], r[2], r[3]) for r in rows], object)

    table = ranges(groups, FIRST_BITS)
    if not len(table):
        return [0] * (shards - 1)
    largest = max(table[:, 4])
    while True:
        table = table[np.argsort(table[:, 0].astype(np.int64))]
        sizes = table[:, 2].astype(np.int64)
        ends = np.cumsum(sizes)
        total = int(ends[-1])
        high = smallest_capacity(sizes, shards)
        low = max(-(-total // shards), largest)
        # Ranges that a cut may fall into, for any capacity that is still possible.
        first = last = 0
        unclear = set()
        for j in range(1, shards):
            i = int(np.searchsorted(ends, first + low, "right"))
            first = int(ends[i - 1]) if i else 0
            last = min(total, last + high)
            for a, b in ((first, last), (total - last, total - first),
                         (total * j // shards, total * j // shards)):
                unclear.update(range(int(np.searchsorted(ends, a, "left")),
                                     int(np.searchsorted(ends, b, "right")) + 1))
        open_ranges = [i for i in unclear if i < len(table) and table[i, 3] > 1]
        if not open_ranges:
            break
        bits = min(table[i, 1] for i in open_ranges)
        picked = [i for i in open_ranges if table[i, 1] == bits]
        wanted = spark.createDataFrame([(int(table[i, 0]) >> (64 - bits),) for i in picked],
                                       "range long")
        inside = groups.withColumn("range", _range_of(bits)).join(F.broadcast(wanted), "range")
        finer = ranges(inside.drop("range"), min(64, bits + MORE_BITS))
        table = np.concatenate((np.delete(table, picked, axis=0), finer))
    cuts = even_cuts(sizes, shards, smallest_capacity(sizes, shards, largest))
    starts = np.append(table[:, 0], (1 << 63) - 1)
    return [int(starts[np.searchsorted(ends, cut, "right")]) for cut in cuts]


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` (from 0) to the documents; equal texts share one, sizes are near equal.

    The largest shard is as small as contiguous groups of equal texts allow. Null texts
    form a group. Every row is kept, repeated ones too; other columns pass through, an
    existing ``shard`` column is replaced. An empty table stays empty.
    """
    text_hash = F.xxhash64("text", F.col("text").isNull())
    groups = (docs.select(text_hash.alias("text_hash"), stored_size(F.col("text")).alias("bytes"))
              .groupBy("text_hash").agg(F.sum("bytes").alias("bytes")))
    limits = shard_limits(spark, stage_table(spark, groups, "text-groups"), shards)
    shard = sum(((text_hash >= limit).cast("int") for limit in limits), F.lit(0))
    return docs.withColumn("shard", shard)


def number_slots(spark: SparkSession, sharded: DataFrame) -> DataFrame:
    """Add ``slot``: places 0, 1, 2, ... within each shard, in an order shuffled by doc_id.

    Rows are numbered within buckets, which start where the previous one ends, so that no
    shard has to be sorted in one task.
    """
    rows = sharded.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)))
    rows = stage_table(spark, rows, "sharded")
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = (Window.partitionBy("shard").orderBy("bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0))
                           .alias("start"))  # at most SLOT_BUCKETS rows a shard
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id"))
    return (rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "bucket"])
            .withColumn("slot", (F.col("start") + F.col("place") - 1).cast("long"))
            .drop("bucket", "place", "start"))
