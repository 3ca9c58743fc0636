"""Shared inputs of the jobs: current reviews and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.calendar import year_of
from reviewlab.operators.cleaning import current_columns, current_reviews
from reviewlab.operators.prepare import (is_restaurant, prepare_restaurants,
                                         prepare_reviews, prepare_users, review_facts)
from reviewlab.sources.tables import load_table


def current_reviews_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_reviews(load_table(spark, data_dir, "reviews"))


def current_columns_of(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return current_columns(spark, load_table(spark, data_dir, "reviews"), list(columns))


def stored_stage(spark: SparkSession, stages: str, name: str) -> DataFrame:
    """A stage table that an earlier run stored in the folder ``stages``."""
    return spark.read.parquet(f"{stages}/{name}")


def facts_of(spark: SparkSession, data_dir: str, with_state: bool = False,
             with_year: bool = False, with_text: bool = True) -> DataFrame:
    """The review fact table built from the raw tables of ``data_dir``.

    With ``with_state`` the restaurant's lower-cased state is carried along,
    with ``with_year`` the year the review was written. Without ``with_text`` the review's text
    and length are null, and the text is neither read nor moved.
    """
    businesses = load_table(spark, data_dir, "businesses")
    restaurants = prepare_restaurants(businesses)
    if with_state:
        restaurants = (businesses.where(is_restaurant())
                       .select(F.col("stars").alias("business_star_rating"), "business_id",
                               "categories", F.lower("state").alias("state")))
    if with_text:
        current = current_reviews_of(spark, data_dir)
    else:
        current = current_columns_of(spark, data_dir, "user_id", "business_id", "stars", "date")
        current = current.withColumn("text", F.lit(None).cast("string"))
    carry: tuple[str, ...] = ("state",) if with_state else ()
    if with_year:
        current = current.withColumn("review_year", year_of("date"))
        reviews = prepare_reviews(current, carry=("review_year",))
        carry += ("review_year",)
    else:
        reviews = prepare_reviews(current)
    users = prepare_users(load_table(spark, data_dir, "reviewers"))
    return review_facts(restaurants, reviews, users, carry)


# --- Reference SQL building blocks (DuckDB) ---------------------------------

# Unicode white space at either end of a tag (same class as the Spark side).
EDGE_SPACE_RE = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$"

CURRENT_REVIEWS_CTE = """current_reviews AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id
    ORDER BY ingested_at DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST,
             date DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST,
             useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST) = 1)"""

FACTS_CTE = CURRENT_REVIEWS_CTE + """,
restaurants AS (
  SELECT stars AS business_star_rating, business_id, categories, lower(state) AS state
  FROM businesses WHERE struct_extract(attributes, 'RestaurantsTakeOut') IS NOT NULL),
facts AS (
  SELECT r.user_id, u.review_count, u.average_stars AS average_user_rating,
         b.business_star_rating, CAST(length(r.text) AS INTEGER) AS length_of_review_text,
         b.categories, r.stars AS review_star_rating, r.review_id, r.business_id,
         r.text AS review_text, b.state
  FROM current_reviews r
  JOIN restaurants b ON b.business_id = r.business_id
  JOIN reviewers u ON u.user_id = r.user_id)"""

FACT_TAGS_CTE = FACTS_CTE + """,
fact_pieces AS (SELECT *, unnest(string_split(categories, ',')) AS piece FROM facts),
fact_tags AS (
  SELECT *, lower(regexp_replace(piece, '""" + EDGE_SPACE_RE + """', '', 'g')) AS category
  FROM fact_pieces)"""

FACT_COLUMNS_SQL = ("user_id, review_count, average_user_rating, business_star_rating, "
                    "length_of_review_text, categories, review_star_rating, review_id, "
                    "business_id, review_text")
