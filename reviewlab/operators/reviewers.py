"""How users' reviews compare with their profile, and how long users stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.calendar import year_of


def rating_drift(reviewers: DataFrame, current: DataFrame) -> DataFrame:
    """Per user: published average less the mean stars of their current reviews.

    ``stale`` marks profiles that publish fewer reviews than the user has here.
    """
    written = current.groupBy("user_id").agg(F.count("*").alias("reviews"),
                                             F.avg("stars").alias("mean_stars"))
    return (reviewers.select("user_id", "average_stars", "review_count")
            .join(written, "user_id", "left")
            .withColumn("reviews", F.coalesce("reviews", F.lit(0).cast("long")))
            .select("user_id", "average_stars", "reviews", "mean_stars",
                    (F.col("average_stars") - F.col("mean_stars")).alias("drift"),
                    (F.col("review_count") < F.col("reviews")).alias("stale")))


def retention(reviewers: DataFrame, current: DataFrame) -> DataFrame:
    """Per sign-up year and each later year up to the latest review: the share of users who
    wrote a review in it. Years without activity are included."""
    joined = (reviewers.select("user_id", year_of("joined_at").alias("joining_year"))
              .where("joining_year IS NOT NULL"))
    years = current.select("user_id", year_of("date").alias("review_year"))
    latest = years.select(F.max("review_year")).scalar()
    frame = (joined.groupBy("joining_year").agg(F.count("*").alias("users"))
             .where(F.col("joining_year") <= latest)
             .withColumn("review_year", F.explode(F.sequence("joining_year", latest))))
    active = (years.distinct().join(joined, "user_id")
              .groupBy("joining_year", "review_year").agg(F.count("*").alias("active")))
    return (frame.join(active, ["joining_year", "review_year"], "left")
            .withColumn("active", F.coalesce("active", F.lit(0).cast("long")))
            .select("joining_year", "review_year", "users", "active",
                    (F.col("active") / F.col("users")).alias("share"))
            .orderBy("joining_year", "review_year"))
