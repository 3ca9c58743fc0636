"""Jobs that learn from ratings alone: taste factors and fair restaurant ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import latent as ops
from reviewlab.plans.base import facts_of
from reviewlab.session import work_folder
from reviewlab.sources.staging import stage_table


def latent_factor_ratings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict the latest year's ratings from who rated what in earlier years.

    The learned factors are saved to ``model_path``.
    """
    facts = facts_of(spark, data_dir, with_year=True, with_text=False)
    facts = stage_table(spark, facts.where("review_year IS NOT NULL AND review_star_rating IS NOT NULL").select(
        "review_id", "user_id", "business_id", F.col("review_star_rating").alias("stars"), "review_year"), "dated-ratings")
    latest = facts.select(F.max("review_year")).scalar()
    learned = ops.learn_factors(spark, facts.where(F.col("review_year") < latest))
    learned.save(model_path or work_folder(spark, "taste-factors"))
    tested = facts.where(F.col("review_year") == latest if learned.mean is not None else F.lit(False))
    return ops.predict_from_factors(tested, learned).select("review_id", "known", "prediction")


def fair_restaurant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's rating, corrected for how lenient and how many its reviewers are."""
    facts = facts_of(spark, data_dir, with_text=False)
    return ops.fair_ratings(spark, facts.select("user_id", "business_id", F.col("review_star_rating").alias("stars")))
