"""Suggestion jobs: users for restaurant owners, restaurants for guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.ratings import snap_whole_star
from reviewlab.operators import features as feature_ops
from reviewlab.operators import models, suggestions
from reviewlab.operators.prepare import is_restaurant
from reviewlab.operators.sampling import DEFAULT_SEED
from reviewlab.operators.sentiment import with_sentiment
from reviewlab.plans.base import FACTS_CTE, facts_of
from reviewlab.session import work_folder
from reviewlab.sources.staging import stage_table
from reviewlab.sources.tables import load_lexicon, load_table

USER_FEATURES = ["avg_user_rating", "avg_user_polarity", "avg_user_subjectivity"]


def _located(businesses: DataFrame) -> DataFrame:
    """Restaurants with their lower-cased state and city."""
    return businesses.where(is_restaurant()).withColumns(
        {"state": F.lower("state"), "city": F.lower("city")})


def suggest_reviewers(spark: SparkSession, data_dir: str, k: int = 10, seed: int = DEFAULT_SEED,
                      out: str | None = None, model_path: str | None = None) -> DataFrame:
    """For each open restaurant, the ``k`` users likeliest to rate it highly who have not reviewed it.

    Candidates wrote about a restaurant of the same city in the latest year of the data. The table of
    suggestions is written to ``out``, and the fitted model to ``model_path``.
    """
    facts = facts_of(spark, data_dir, with_year=True)
    scored = stage_table(spark, with_sentiment(facts, load_lexicon(spark, data_dir)).drop("review_text"),
                         "scored-facts")
    users = stage_table(spark, feature_ops.user_profiles(scored), "user-profiles")
    profiles = stage_table(spark, feature_ops.business_profiles(scored), "business-profiles")
    pairs = stage_table(spark, feature_ops.pair_features(scored, users, profiles), "pair-features")
    model, _ = models.fit_and_evaluate(pairs, models.PRESETS["pair_gbt"], seed,
                                       model_path=model_path or work_folder(spark, "model-pair_gbt"))

    businesses = _located(load_table(spark, data_dir, "businesses"))
    latest = scored.select(F.max("review_year")).scalar()
    active = (scored.where(F.col("review_year") == latest)
              .join(businesses.select("business_id", "state", "city"), "business_id")
              .select("user_id", "state", "city").distinct().join(users, "user_id"))
    restaurants = (businesses.where("is_open = 1")
                   .select("business_id", "state", "city", F.col("stars").alias("business_star_rating"))
                   .join(profiles, "business_id"))
    found = suggestions.suggest_users(spark, restaurants, active, scored.select("business_id", "user_id").distinct(),
                                      model, models.PAIR_FEATURES, USER_FEATURES, k)
    path = out or work_folder(spark, "suggested-reviewers")
    found.withColumn("stars", snap_whole_star(F.col("prediction"))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recommend_restaurants(spark: SparkSession, data_dir: str, k: int = 5, out: str | None = None) -> DataFrame:
    """For each user, the ``k`` most reviewed open restaurants of their home city that are new to them.

    The table of recommendations is written to ``out``.
    """
    businesses = _located(load_table(spark, data_dir, "businesses"))
    visits = (facts_of(spark, data_dir, with_text=False).select("user_id", "business_id")
              .join(businesses.select("business_id", "state", "city"), "business_id"))
    candidates = businesses.where("is_open = 1").select("business_id", "name", "state", "city", "review_count")
    found = suggestions.recommend_restaurants(spark, candidates, stage_table(spark, visits, "visits"), k)
    path = out or work_folder(spark, "recommended-restaurants")
    found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- Reference SQL (DuckDB) --------------------------------------------------

RECOMMEND_RESTAURANTS_SQL = "WITH " + FACTS_CTE + """,
places AS (
  SELECT business_id, name, lower(state) AS state, lower(city) AS city, review_count, is_open
  FROM businesses WHERE struct_extract(attributes, 'RestaurantsTakeOut') IS NOT NULL
    AND state IS NOT NULL AND city IS NOT NULL),
homes AS (
  SELECT f.user_id, p.state, p.city FROM facts f JOIN places p ON p.business_id = f.business_id
  GROUP BY f.user_id, p.state, p.city
  QUALIFY row_number() OVER (PARTITION BY f.user_id ORDER BY count(*) DESC, p.state, p.city) = 1)
SELECT h.user_id, CAST(row_number() OVER (PARTITION BY h.user_id
         ORDER BY p.review_count DESC, p.business_id) AS INTEGER) AS rank,
       p.business_id, p.name, p.review_count
FROM homes h JOIN places p ON p.state = h.state AND p.city = h.city
WHERE p.is_open = 1 AND p.review_count IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.user_id = h.user_id AND f.business_id = p.business_id)
QUALIFY rank <= 5
"""
