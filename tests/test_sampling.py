"""Splits and balanced samples: laws that hold for any seed and partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlab.operators import sampling
from reviewlab.plans.base import facts_of
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_ignores_partitioning(spark):
    facts = facts_of(spark, data_dir("sf0.01")).select("review_id")
    one = sampling.train_validation_split(facts.repartition(1), seed=7)
    many = sampling.train_validation_split(facts.repartition(13), seed=7)
    assert _rows(one) == _rows(many)
    share = one.where(F.col("side") == "train").count() / one.count()
    assert abs(share - 0.75) < 0.02


def test_balanced_split_laws(spark):
    facts = facts_of(spark, data_dir("sf0.01")).select("review_id", "review_star_rating")
    a = sampling.balanced_split(facts.repartition(3), seed=11, train_per_class=40, test_per_class=9)
    b = sampling.balanced_split(facts.repartition(9), seed=11, train_per_class=40, test_per_class=9)
    assert _rows(a) == _rows(b)
    per_class = (a.groupBy("review_star_rating")
                 .agg(F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("train"),
                      F.sum(F.when(F.col("balanced"), 1).otherwise(0)).alias("balanced"),
                      F.sum(F.when(F.col("balanced") & (F.col("split") == "train"), 1)
                            .otherwise(0)).alias("both"))
                 .collect())
    assert len(per_class) == 5
    for row in per_class:
        assert (row["train"], row["balanced"], row["both"]) == (40, 9, 0)


def test_balanced_split_equals_plain_window(spark):
    """The two-level numbering equals one row_number per class."""
    from pyspark.sql import Window
    from reviewlab.functions.hashing import seeded_hash
    facts = facts_of(spark, data_dir("sf0.01")).select("review_id", "review_star_rating")
    got = sampling.balanced_split(facts, seed=5, train_per_class=100, test_per_class=30,
                                  bucket_digits=2)
    w = Window.partitionBy("review_star_rating").orderBy(
        seeded_hash("review_id", 5, sampling.BALANCE_SALT), "review_id")
    plain = (facts.where(F.col("review_star_rating").isin(*sampling.CLASSES))
             .withColumn("rn", F.row_number().over(w))
             .select("review_id", "review_star_rating",
                     F.when(F.col("rn") <= 100, "train").otherwise("test").alias("split"),
                     ((F.col("rn") > 100) & (F.col("rn") <= 130)).alias("balanced")))
    assert _rows(got) == _rows(plain)


def test_balanced_sets_are_shuffled_and_complete(spark):
    facts = facts_of(spark, data_dir("sf0.001")).select("review_id", "review_star_rating")
    assigned = sampling.balanced_split(facts, seed=3)
    sets = sampling.balanced_sets(assigned, seed=3)
    train = [r.review_id for r in sets["train"].collect()]
    large = [r.review_id for r in sets["large_test"].collect()]
    assert len(train) + len(large) == assigned.count()
    assert train != sorted(train)


def test_an_absent_class_leaves_nothing_to_balance(spark):
    rows = spark.range(40).selectExpr("CAST(id AS string) AS review_id", "CAST(id % 4 + 1 AS double) AS review_star_rating")
    assert sampling.balanced_split(rows).where("split = 'train' OR balanced").count() == 0
    assert sampling.balanced_split(rows).count() == 40
