"""Category tag analyses.

Tags come from a comma-separated string; they are exploded row-wise (no
shuffle) and then aggregated with partial, map-side aggregation, so a very
popular restaurant or tag adds work to many tasks rather than to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions.text import tag_list


def business_categories(businesses: DataFrame) -> DataFrame:
    """Bridge table: one row per comma-separated piece of each business's
    categories, with its 1-based position and the cleaned tag."""
    return (businesses
            .select("business_id", F.posexplode(tag_list("categories")))
            .select("business_id",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col").alias("category")))


def explode_tags(df: DataFrame, categories: str = "categories") -> DataFrame:
    """One row per tag occurrence, other columns carried along."""
    return df.withColumn("category", F.explode(tag_list(categories)))


def category_frequency(businesses: DataFrame) -> DataFrame:
    """Tag occurrences over all businesses; count descending, then tag."""
    return (explode_tags(businesses.select("categories"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("category")))


def category_stats(facts: DataFrame, *keys: str) -> DataFrame:
    """Per tag (and optional extra keys): number of (fact, tag) pairs and the
    mean review stars over them, nulls ignored."""
    return (explode_tags(facts.select(*keys, "categories", "review_star_rating"))
            .groupBy(*keys, "category")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg("review_star_rating").alias("average_rating")))


def category_average_rating(facts: DataFrame) -> DataFrame:
    """Mean review rating per restaurant tag; each review weighs the same."""
    return (category_stats(facts).select("category", "average_rating")
            .orderBy(F.desc_nulls_last("average_rating"), F.asc("category")))


def top_categories(facts: DataFrame, k: int = 100) -> DataFrame:
    """The k tags with the most (fact, tag) pairs; ties go to the smaller tag.

    ``orderBy().limit()`` plans a per-partition top-k and a bounded merge.
    """
    return (category_stats(facts).select("category", "count")
            .orderBy(F.desc("count"), F.asc("category")).limit(k))


def category_ranking(facts: DataFrame, top: int = 100, rating_weight: float = 0.4,
                     count_weight: float = 0.6) -> DataFrame:
    """Score the most reviewed tags by normalised rating and count.

    score = average_rating / max_rating * rating_weight
          + count / max_count * count_weight,
    with both maxima taken over all tags before the top-``top`` cut. The
    maxima are one scalar subquery over the per-tag table, so no join or
    cross product is needed and the tag table is computed once.
    """
    stats = category_stats(facts)
    maxima = stats.select(F.struct(F.max("average_rating").alias("rating"),
                                   F.max("count").alias("count"))).scalar()
    kept = stats.orderBy(F.desc("count"), F.asc("category")).limit(top)
    score = (F.try_divide(F.col("average_rating"), maxima.getField("rating")) * rating_weight
             + F.try_divide(F.col("count"), maxima.getField("count")) * count_weight)
    return (kept.select("category", score.alias("score"))
            .orderBy(F.desc_nulls_last("score"), F.asc("category")))


def state_category_ranking(facts: DataFrame, per_state: int = 10,
                           rating_weight: float = 0.4, count_weight: float = 0.6) -> DataFrame:
    """Category ranking within each state.

    ``facts`` carries a ``state`` column (the restaurant's state, lower-cased).
    The windows run over the per-(state, tag) aggregate, whose size is bounded
    by the number of tags per state, not by the number of reviews.
    """
    stats = category_stats(facts.where(F.col("state").isNotNull()), "state")
    by_state = Window.partitionBy("state")
    ranked = Window.partitionBy("state").orderBy(F.desc("count"), F.asc("category"))
    score = (F.try_divide(F.col("average_rating"), F.max("average_rating").over(by_state)) * rating_weight
             + F.try_divide(F.col("count"), F.max("count").over(by_state)) * count_weight)
    return (stats
            .withColumn("score", score)
            .withColumn("_rank", F.row_number().over(ranked))
            .where(F.col("_rank") <= per_state)
            .select("state", "category", "count", "average_rating", "score"))


def category_counts_by_city(restaurants: DataFrame) -> DataFrame:
    """Restaurants and their mean stars per (state, city, tag).

    ``restaurants`` has business_id, state, city (lower-cased) and stars.
    Empty tags are dropped and a tag repeated in one business counts once;
    the per-row de-duplication needs no shuffle.
    """
    tags = F.array_distinct(F.filter(tag_list("categories"), lambda t: t != F.lit("")))
    return (restaurants
            .where(F.col("state").isNotNull() & F.col("city").isNotNull())
            .select("state", "city", "stars", F.explode(tags).alias("category"))
            .groupBy("state", "city", "category")
            .agg(F.count(F.lit(1)).alias("restaurants"),
                 F.avg("stars").alias("average_stars")))


def approx_distinct_reviewers_per_category(facts: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct users per tag.

    Each task builds one fixed-size sketch per tag and sketches merge across
    partitions, so a tag with billions of reviews costs no task more than its
    share. The sketch keeps small sets as a list of 26-bit hash coupons, so
    tags with few reviewers are counted almost exactly; with 2^16 buckets the
    relative standard error of large counts is about 0.4%.
    """
    return (explode_tags(facts.select("user_id", "categories"))
            .groupBy("category")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
                 .cast("double").alias("reviewers_estimate")))


def category_rating_trend(facts: DataFrame) -> DataFrame:
    """Reviews and mean review stars per tag and year the review was written.

    ``facts`` carries ``review_year``. Shows which cuisines gain or lose
    favour over time; one partial aggregation over (tag, year).
    """
    return (category_stats(facts.where(F.col("review_year").isNotNull()), "review_year")
            .select("category", "review_year", F.col("count").alias("reviews"), "average_rating"))
