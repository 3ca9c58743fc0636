"""Restaurant statistics by state and city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.operators.prepare import is_restaurant


def restaurant_locations(businesses: DataFrame) -> DataFrame:
    """Restaurants with state and city lower-cased (not trimmed)."""
    return (businesses.where(is_restaurant())
            .select("business_id", "name",
                    F.lower("state").alias("state"), F.lower("city").alias("city"),
                    "stars", "review_count", "categories"))


def _stats(locations: DataFrame, *keys: str) -> DataFrame:
    return (locations.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg("stars").alias("average_rating"),
                 F.avg("review_count").alias("average_review_count"))
            .orderBy(*[F.asc_nulls_first(k) for k in keys]))


def state_restaurant_stats(locations: DataFrame) -> DataFrame:
    """Per state: restaurants, mean stars, mean review count; null state is a group."""
    return _stats(locations, "state")


def city_restaurant_stats(locations: DataFrame) -> DataFrame:
    """Per (state, city): restaurants, mean stars, mean review count."""
    return _stats(locations, "state", "city")


def _winners(locations: DataFrame, keys: list[str]) -> DataFrame:
    """Restaurants whose review_count is the largest in their group, ties kept.

    ``rank() == 1`` lets Spark insert a partial window-group limit before the
    shuffle: each map task forwards only its local leaders per group, so a
    state holding a third of all restaurants does not land in one task.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc("review_count"))
    cond = F.col("review_count").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (locations.where(cond)
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def top_restaurant_by_state(locations: DataFrame) -> DataFrame:
    """The most-reviewed restaurant(s) of each state."""
    return (_winners(locations, ["state"])
            .select("business_id", "name", "state", "review_count")
            .orderBy(F.desc("review_count"), "state", "name", "business_id"))


def top_restaurant_by_city(locations: DataFrame, k: int = 10) -> DataFrame:
    """City winners (ties kept), then the k biggest of them overall."""
    return (_winners(locations, ["state", "city"])
            .select("business_id", "name", "state", "city", "review_count")
            .orderBy(F.desc("review_count"), "state", "city", "name", "business_id")
            .limit(k))
