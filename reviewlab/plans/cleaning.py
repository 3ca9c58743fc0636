"""Cleaning and stage jobs: current reviews, validation, stage tables, facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import validation
from reviewlab.operators.prepare import prepare_restaurants as _restaurants
from reviewlab.operators.prepare import prepare_reviews as _reviews
from reviewlab.operators.prepare import prepare_users as _users
from reviewlab.plans.base import (CURRENT_REVIEWS_CTE, FACT_COLUMNS_SQL, FACTS_CTE,
                                  current_reviews_of, facts_of)
from reviewlab.sources.tables import load_table


def _save(df: DataFrame, out: str | None) -> DataFrame:
    if out:
        df.write.mode("overwrite").parquet(out)
    return df


def current_reviews(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The current version of every review."""
    return _save(current_reviews_of(spark, data_dir), out)


def prepare_restaurants(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Restaurants stage table: rating, id, categories."""
    return _save(_restaurants(load_table(spark, data_dir, "businesses")), out)


def prepare_reviews(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Reviews stage table: rating, ids, full text and its length."""
    return _save(_reviews(current_reviews_of(spark, data_dir)), out)


def prepare_users(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Users stage table: review count, average rating, id."""
    return _save(_users(load_table(spark, data_dir, "reviewers")), out)


def review_facts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The review fact table from the three raw tables."""
    return _save(facts_of(spark, data_dir), out)


def _validated(passed: DataFrame, rejected: DataFrame, clean_out: str | None,
               quarantine_out: str | None) -> DataFrame:
    if clean_out:
        passed.write.mode("overwrite").parquet(clean_out)
    if quarantine_out:
        rejected.write.mode("overwrite").parquet(quarantine_out)
    return rejected


def validate_reviews(spark: SparkSession, data_dir: str, clean_out: str | None = None,
                     quarantine_out: str | None = None) -> DataFrame:
    """Rejected review records with the first rule each breaks."""
    passed, rejected = validation.validate_reviews(load_table(spark, data_dir, "reviews"))
    _validated(passed, rejected, clean_out, quarantine_out)
    return rejected.select("review_id", "ingested_at", "reason")


def validate_businesses(spark: SparkSession, data_dir: str, clean_out: str | None = None,
                        quarantine_out: str | None = None) -> DataFrame:
    """Rejected business records with the first rule each breaks."""
    passed, rejected = validation.validate_businesses(load_table(spark, data_dir, "businesses"))
    _validated(passed, rejected, clean_out, quarantine_out)
    return rejected.select("business_id", "reason")


def validate_reviewers(spark: SparkSession, data_dir: str, clean_out: str | None = None,
                       quarantine_out: str | None = None) -> DataFrame:
    """Rejected user records with the first rule each breaks."""
    passed, rejected = validation.validate_reviewers(load_table(spark, data_dir, "reviewers"))
    _validated(passed, rejected, clean_out, quarantine_out)
    return rejected.select("user_id", F.col("reason"))


# --- Reference SQL (DuckDB) --------------------------------------------------

CURRENT_REVIEWS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, ingested_at
FROM current_reviews
"""

PREPARE_RESTAURANTS_SQL = """
SELECT stars AS business_star_rating, business_id, categories FROM businesses
WHERE struct_extract(attributes, 'RestaurantsTakeOut') IS NOT NULL
"""

PREPARE_REVIEWS_SQL = "WITH " + CURRENT_REVIEWS_CTE + """
SELECT stars AS review_star_rating, user_id, business_id, review_id,
       CAST(length(text) AS INTEGER) AS length_of_review_text, text AS review_text
FROM current_reviews
"""

PREPARE_USERS_SQL = """
SELECT review_count, average_stars AS average_user_rating, user_id FROM reviewers
"""

REVIEW_FACTS_SQL = "WITH " + FACTS_CTE + "\nSELECT " + FACT_COLUMNS_SQL + " FROM facts\n"

_STRICT_TS = "try_strptime({c}, '%Y-%m-%d %H:%M:%S')"

VALIDATE_REVIEWS_SQL = """
SELECT review_id, ingested_at, reason FROM (
  SELECT review_id, ingested_at, CASE
    WHEN user_id IS NULL THEN 'null_user'
    WHEN business_id IS NULL THEN 'null_business'
    WHEN stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5) THEN 'bad_stars'
    WHEN """ + _STRICT_TS.format(c="date") + """ IS NULL THEN 'bad_date'
  END AS reason FROM reviews) WHERE reason IS NOT NULL
"""

_BLANK = "regexp_replace({c}, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+$', '') = ''"

VALIDATE_BUSINESSES_SQL = """
SELECT business_id, reason FROM (
  SELECT business_id, CASE
    WHEN stars IS NULL OR stars < 1 OR stars > 5 OR floor(stars * 2) <> stars * 2 THEN 'bad_stars'
    WHEN review_count IS NULL OR review_count < 0 THEN 'bad_review_count'
    WHEN state IS NULL OR """ + _BLANK.format(c="state") + """ THEN 'no_state'
    WHEN city IS NULL OR """ + _BLANK.format(c="city") + """ THEN 'no_city'
  END AS reason FROM businesses) WHERE reason IS NOT NULL
"""

VALIDATE_REVIEWERS_SQL = """
SELECT user_id, reason FROM (
  SELECT user_id, CASE
    WHEN review_count IS NULL OR review_count < 0 THEN 'bad_review_count'
    WHEN """ + _STRICT_TS.format(c="joined_at") + """ IS NULL THEN 'bad_signup'
    WHEN average_stars IS NULL OR average_stars < 0 OR average_stars > 5 THEN 'bad_average'
  END AS reason FROM reviewers) WHERE reason IS NOT NULL
"""
