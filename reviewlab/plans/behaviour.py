"""Jobs about change and habit: eras of a restaurant's rating, bursts and rings of reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.calendar import TIMESTAMP_FORMAT, day_of
from reviewlab.operators import behaviour as ops
from reviewlab.operators.prepare import is_restaurant
from reviewlab.plans.base import CURRENT_REVIEWS_CTE, current_columns_of
from reviewlab.sources.tables import load_table


def restaurant_rating_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's history, divided at the days where its ratings shifted lastingly."""
    reviews = current_columns_of(spark, data_dir, "user_id", "business_id", "stars", "date")
    restaurants = load_table(spark, data_dir, "businesses").where(is_restaurant()).select("business_id")
    users = load_table(spark, data_dir, "reviewers").select("user_id")
    facts = reviews.join(restaurants, "business_id", "left_semi").join(users, "user_id", "left_semi")
    return ops.rating_eras(facts.select("business_id", day_of("date").alias("day"), "stars"))


def reviewing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's reviews in bursts without a pause of over 24 hours."""
    reviews = current_columns_of(spark, data_dir, "user_id", "business_id", "stars", "date")
    written = F.expr(f"try_to_timestamp(date, '{TIMESTAMP_FORMAT}')").cast("timestamp_ntz")
    return ops.reviewing_bursts(reviews.withColumn("written_at", written))


def review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users who review the same businesses in the same weeks."""
    reviews = current_columns_of(spark, data_dir, "user_id", "business_id", "date")
    return ops.review_rings(spark, reviews.withColumn("day", day_of("date")))


# --- Reference SQL (DuckDB) --------------------------------------------------

REVIEWING_BURSTS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
timed AS (
  SELECT user_id, business_id, stars, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS t FROM current_reviews
  WHERE user_id IS NOT NULL AND regexp_full_match(date, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 24 HOURS, true) AS starts
  FROM timed WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY t) AS burst FROM marked)
SELECT user_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS reviews,
       count(DISTINCT business_id) AS businesses, avg(stars) AS average_stars
FROM numbered GROUP BY user_id, burst
"""
