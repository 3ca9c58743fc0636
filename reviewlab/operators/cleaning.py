"""Collapsing re-delivered and edited review records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.sources.staging import stage_table

# Version order of a review record: the latest arrival wins; ties go to the
# greater stars, then the greater text, nulls lowest. The remaining columns
# only make the choice total when two different records tie on all three.
VERSION_COLUMNS = ["ingested_at", "stars", "text", "date", "user_id", "business_id",
                   "useful", "funny", "cool"]


def version_order():
    """Sort order that puts the current version of a review first."""
    return [F.col(c).desc_nulls_last() for c in VERSION_COLUMNS]


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id: its current version, all columns unchanged.

    A window ranked per review_id with ``row_number() == 1``; Spark plans a
    partial group limit before the shuffle, so map tasks already drop most
    stale copies. Review ids repeat only a few times, so no key is hot.
    Idempotent: applying it to its own output changes nothing.
    """
    w = Window.partitionBy("review_id").orderBy(*version_order())
    return (reviews
            .withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1)
            .drop("_version"))


def current_columns(spark: SparkSession, reviews: DataFrame, columns: list[str]) -> DataFrame:
    """``review_id`` and ``columns`` of the current reviews, without moving their text.

    The latest record is found by arrival and stars alone. Only reviews whose latest records
    tie on both and differ in a wanted column are looked up with their text, which then decides as
    in :func:`current_reviews`.
    """
    order = Window.partitionBy("review_id").orderBy(*version_order()[:2])
    wanted = ["review_id", *columns]
    latest = (reviews.select(*dict.fromkeys([*wanted, *VERSION_COLUMNS[:2]]))
              .withColumn("_version", F.rank().over(order)).where(F.col("_version") == 1)
              .select(*wanted).distinct()
              .withColumn("_ties", F.count("*").over(Window.partitionBy("review_id"))))
    latest = stage_table(spark, latest, "current-columns")
    tied = latest.where("_ties > 1").select("review_id").distinct()
    clear = latest.where("_ties = 1").drop("_ties")
    if tied.isEmpty():
        return clear
    # A null id is a review like any other, so the ids are compared null-safe.
    ids = stage_table(spark, tied.withColumnRenamed("review_id", "_id"), "tied-reviews")
    texts = reviews.join(ids, reviews["review_id"].eqNullSafe(ids["_id"]), "left_semi")
    return clear.union(current_reviews(texts).select(*wanted))
