"""Reproducible splits, class-balanced samples and shuffles.

Every random choice is a seeded md5 of the row's key, so results depend only
on the seed and the keys, never on partitioning, executor count or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions.hashing import seeded_draw_below, seeded_hash

DEFAULT_SEED = 42
CLASSES = (1.0, 2.0, 3.0, 4.0, 5.0)
# Salt of the balanced numbering, independent of the 75/25 split's draw.
BALANCE_SALT = "balance"


def train_validation_split(df: DataFrame, key: str = "review_id", fraction: float = 0.75,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Append ``side``: 'train' for about ``fraction`` of keys, else 'validation'."""
    return df.withColumn("side", F.when(seeded_draw_below(key, seed, fraction), F.lit("train"))
                         .otherwise(F.lit("validation")))


def shuffle_rows(df: DataFrame, key: str = "review_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """Put rows in a seeded random order (a range-partitioned global sort)."""
    return df.orderBy(seeded_hash(key, seed), F.col(key))


def balanced_split(df: DataFrame, label: str = "review_star_rating", key: str = "review_id",
                   train_per_class: int | None = None, test_per_class: int | None = None,
                   seed: int = DEFAULT_SEED, classes: tuple[float, ...] = CLASSES,
                   bucket_digits: int = 3) -> DataFrame:
    """Number rows randomly within each class; the first ``train_per_class``
    are 'train', the rest 'test', and the first ``test_per_class`` of those
    are the balanced test set.

    The seeded order is exact (as a plain ``row_number`` over each class) but
    computed in two levels, because one class may hold a third of all rows:
    rows are bucketed by the first hex digits of their hash, the small table
    of per-(class, bucket) counts gives each bucket's offset by a prefix sum,
    and rows are numbered only within their (class, bucket). The offsets
    table has at most classes x 16^digits rows, so broadcasting it is safe.
    Defaults: 75% and 25% of the smallest class, which is 0 where a class has no rows. The order is the md5 of
    ``"<seed>:balance:<key>"``, independent of the seeded 75/25 split.
    """
    h = seeded_hash(key, seed, BALANCE_SALT)
    rows = (df.where(F.col(label).isin(*classes))
            .withColumn("_h", h)
            .withColumn("_bucket", F.substring("_h", 1, bucket_digits)))
    counts = rows.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    prefix = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(prefix), F.lit(0)))
    sizes = [F.coalesce(F.sum(F.when(F.col(label) == c, F.col("_n"))), F.lit(0)) for c in classes]
    smallest = counts.select(F.array_min(F.array(*sizes))).scalar()
    train_n = F.lit(train_per_class) if train_per_class is not None else F.floor(smallest * 0.75)
    test_n = F.lit(test_per_class) if test_per_class is not None else F.floor(smallest * 0.25)
    within = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    numbered = (rows.join(F.broadcast(offsets.select(label, "_bucket", "_offset")), [label, "_bucket"])
                .withColumn("_rn", F.col("_offset") + F.row_number().over(within)))
    return (numbered
            .withColumn("split", F.when(F.col("_rn") <= train_n, F.lit("train")).otherwise(F.lit("test")))
            .withColumn("balanced", (F.col("_rn") > train_n) & (F.col("_rn") <= train_n + test_n))
            .select(*df.columns, "split", "balanced"))


def balanced_sets(assigned: DataFrame, key: str = "review_id",
                  seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """The train, balanced test and large test sets, each in shuffled order."""
    return {
        "train": shuffle_rows(assigned.where(F.col("split") == "train"), key, seed),
        "balanced_test": shuffle_rows(assigned.where(F.col("balanced")), key, seed),
        "large_test": shuffle_rows(assigned.where(F.col("split") == "test"), key, seed),
    }


def is_complete(columns: list[str]) -> Column:
    """True when none of the columns is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
