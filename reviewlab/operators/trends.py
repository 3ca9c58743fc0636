"""Daily and yearly growth series of reviews and sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions.calendar import day_of, strict_timestamp, year_of


def _series(df: DataFrame, key, name: str) -> DataFrame:
    return (df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_first(name)))


def reviews_per_day(current: DataFrame) -> DataFrame:
    """Reviews written per calendar day; unparseable dates form a null group."""
    return _series(current, day_of("date"), "review_date")


def reviews_per_year(current: DataFrame) -> DataFrame:
    return _series(current, year_of("date"), "review_year")


def signups_per_day(reviewers: DataFrame) -> DataFrame:
    """Users who joined per calendar day."""
    return _series(reviewers, day_of("joined_at"), "joining_date")


def signups_per_year(reviewers: DataFrame) -> DataFrame:
    return _series(reviewers, year_of("joined_at"), "joining_year")


def daily_growth(current: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Reviews and sign-ups per day, for days that have both.

    Both sides are aggregated before the join, so the join sees at most one
    row per day on each side whatever the data volume.
    """
    reviews = reviews_per_day(current).withColumnRenamed("count", "review_count")
    users = (signups_per_day(reviewers)
             .withColumnRenamed("joining_date", "review_date")
             .withColumnRenamed("count", "user_count"))
    return (reviews.join(users, "review_date")
            .select("review_date", "review_count", "user_count")
            .orderBy("review_date"))


def yearly_growth(current: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Reviews and sign-ups per year, for years present in both series."""
    reviews = reviews_per_year(current).withColumnRenamed("count", "review_count")
    users = (signups_per_year(reviewers)
             .withColumnRenamed("joining_year", "review_year")
             .withColumnRenamed("count", "user_count"))
    return reviews.join(users, "review_year").select("review_year", "review_count", "user_count")


def cumulative_growth(yearly: DataFrame) -> DataFrame:
    """Running totals over years. The window has no partition key, which is
    right here: it runs over one row per year, a few dozen rows at most."""
    w = Window.orderBy("review_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (yearly
            .withColumn("review_cumulative", F.sum("review_count").over(w))
            .withColumn("user_cumulative", F.sum("user_count").over(w))
            .orderBy("review_year"))


def cumulative_yearly_growth(current: DataFrame, reviewers: DataFrame) -> DataFrame:
    return cumulative_growth(yearly_growth(current, reviewers))


def late_arrivals(reviews: DataFrame, late_after_hours: float = 48.0) -> DataFrame:
    """Per ingestion day: records, unparseable written times, late records and
    the largest delay in days. Counts every delivered record, repeats too."""
    # Both are UTC without saying so; named here, a session in another zone measures the same delay.
    written = F.when(strict_timestamp("date").isNotNull(),
                     F.concat("date", F.lit("Z")).cast("timestamp"))
    arrived = F.concat(F.col("ingested_at").cast("string"), F.lit("Z")).cast("timestamp")
    delay = F.unix_micros(arrived) - F.unix_micros(written)
    return (reviews
            .select(F.to_date("ingested_at").alias("ingest_date"),
                    written.isNull().alias("_unparsed"), delay.alias("_delay"))
            .groupBy("ingest_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_unparsed"), F.lit(1))).alias("unparsed"),
                 F.count(F.when(F.col("_delay") > late_after_hours * 3600e6, F.lit(1))).alias("late"),
                 (F.max("_delay") / 86400e6).alias("max_delay_days"))
            .orderBy(F.asc_nulls_first("ingest_date")))
