"""Stage tables and the review fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.text import code_points


def is_restaurant() -> F.Column:
    """A restaurant is a business whose take-out attribute is present,
    whatever its text ('True', 'False' and 'None' all count)."""
    return F.col("attributes.RestaurantsTakeOut").isNotNull()


def prepare_restaurants(businesses: DataFrame) -> DataFrame:
    """Restaurants with rating, id and categories (nulls kept)."""
    return (businesses.where(is_restaurant())
            .select(F.col("stars").alias("business_star_rating"),
                    "business_id", "categories"))


def prepare_reviews(current: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Current reviews projected to rating, ids and full text plus its length
    in code points (null for null text, 0 for empty); ``carry`` keeps extra
    columns."""
    return current.select(
        F.col("stars").alias("review_star_rating"), "user_id", "business_id",
        "review_id", code_points("text").alias("length_of_review_text"),
        F.col("text").alias("review_text"), *carry)


def prepare_users(reviewers: DataFrame) -> DataFrame:
    """Users projected to review count, published average rating and id."""
    return reviewers.select(
        "review_count", F.col("average_stars").alias("average_user_rating"), "user_id")


FACT_COLUMNS = ["user_id", "review_count", "average_user_rating",
                "business_star_rating", "length_of_review_text", "categories",
                "review_star_rating", "review_id", "business_id", "review_text"]


def review_facts(restaurants: DataFrame, reviews: DataFrame, users: DataFrame,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Inner-join stage reviews to restaurants and users.

    Reviews of non-restaurants, unknown businesses or users, or with a null
    user drop out. The selective restaurant side is joined first. Neither
    side is hinted: the planner (and adaptive execution at runtime) picks a
    broadcast only when a side's measured size is under the broadcast
    threshold, and otherwise a sort-merge join whose hot keys the skew-join
    rule splits. ``carry`` names extra restaurant columns to keep.
    """
    return (reviews
            .join(restaurants, "business_id")
            .join(users, "user_id")
            .select(*FACT_COLUMNS, *carry))
