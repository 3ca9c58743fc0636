"""Feature tables of the rating models.

Profiles are grouped aggregations (partial aggregation per task, so the
very active user or the very popular restaurant costs no single task more
than its share) and are attached to facts by equi-joins that adaptive
execution turns into broadcasts when a profile table is small, or splits
when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_COLUMNS = ["user_id", "business_id", "review_id", "business_star_rating", "categories",
                "review_star_rating", "avg_user_review_len", "avg_user_rating",
                "avg_user_polarity", "avg_user_subjectivity", "avg_business_review_len",
                "avg_business_polarity", "avg_business_subjectivity"]

REVIEW_FEATURE_COLUMNS = ["review_id", "review_count", "average_user_rating",
                          "business_star_rating", "length_of_review_text", "categories",
                          "review_star_rating", "polarity", "subjectivity"]


def filter_by_category(facts: DataFrame, keyword: str | None) -> DataFrame:
    """Facts whose lower-cased categories contain ``keyword`` as a substring
    ('South Indian' matches 'indian'); null categories drop. None keeps all."""
    if keyword is None:
        return facts
    return facts.where(F.lower("categories").contains(keyword.lower()))


def review_features(scored_facts: DataFrame, category: str | None = "indian") -> DataFrame:
    """Training rows of the review models: one cuisine's facts with user,
    business, length and sentiment features."""
    return filter_by_category(scored_facts, category).select(*REVIEW_FEATURE_COLUMNS)


def user_profiles(scored_facts: DataFrame) -> DataFrame:
    """Per user: mean review length, published rating and mean sentiment.

    The published rating is constant per user, so ``max`` picks it
    deterministically.
    """
    return (scored_facts.groupBy("user_id")
            .agg(F.avg("length_of_review_text").alias("avg_user_review_len"),
                 F.max("average_user_rating").alias("avg_user_rating"),
                 F.avg("polarity").alias("avg_user_polarity"),
                 F.avg("subjectivity").alias("avg_user_subjectivity")))


def business_profiles(scored_facts: DataFrame) -> DataFrame:
    """Per business: mean review length and mean sentiment."""
    return (scored_facts.groupBy("business_id")
            .agg(F.avg("length_of_review_text").alias("avg_business_review_len"),
                 F.avg("polarity").alias("avg_business_polarity"),
                 F.avg("subjectivity").alias("avg_business_subjectivity")))


def pair_features(facts: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Attach user and business profiles to every fact. The review's own
    text, length and scores are not columns (the averages include them)."""
    return (facts.select("user_id", "business_id", "review_id", "business_star_rating",
                         "categories", "review_star_rating")
            .join(users, "user_id")
            .join(businesses, "business_id")
            .select(*PAIR_COLUMNS))


_MEASURES = {"review_len": "length_of_review_text", "polarity": "polarity",
             "subjectivity": "subjectivity"}


def measure_sums(scored_facts: DataFrame, key: str, side: str) -> DataFrame:
    aggs = []
    for name, col in _MEASURES.items():
        aggs.append(F.sum(col).alias(f"_{side}_{name}_sum"))
        aggs.append(F.count(col).alias(f"_{side}_{name}_n"))
    return scored_facts.groupBy(key).agg(*aggs)


def pair_features_leave_one_out(scored_facts: DataFrame, users: DataFrame,
                                businesses: DataFrame) -> DataFrame:
    """Pair features whose averages leave out the row's own review.

    Each average is (group sum - own value) / (group count - own count), from
    one grouped sum and count per side (:func:`measure_sums` by ``user_id`` with
    side ``u``, by ``business_id`` with side ``b``); when no other fact has a value the
    measure's mean over all facts is used. The global means are one scalar
    subquery, so nothing is collected or cross-joined.
    """
    overall = scored_facts.select(F.struct(*[F.avg(c).alias(n) for n, c in _MEASURES.items()])).scalar()
    joined = scored_facts.join(users, "user_id").join(businesses, "business_id")

    def loo(side: str, name: str) -> F.Column:
        own = F.col(_MEASURES[name]).cast("double")
        total = F.col(f"_{side}_{name}_sum").cast("double") - F.coalesce(own, F.lit(0.0))
        n = F.col(f"_{side}_{name}_n") - F.when(own.isNotNull(), 1).otherwise(0)
        return F.when(n > 0, total / n).otherwise(overall.getField(name))

    return joined.select(
        "user_id", "business_id", "review_id", "business_star_rating", "categories",
        "review_star_rating",
        loo("u", "review_len").alias("avg_user_review_len"),
        F.col("average_user_rating").alias("avg_user_rating"),
        loo("u", "polarity").alias("avg_user_polarity"),
        loo("u", "subjectivity").alias("avg_user_subjectivity"),
        loo("b", "review_len").alias("avg_business_review_len"),
        loo("b", "polarity").alias("avg_business_polarity"),
        loo("b", "subjectivity").alias("avg_business_subjectivity"))


HISTORY_MEASURES = ["review_star_rating", "polarity", "subjectivity"]
HISTORY_FEATURES = [f"{key}_{m}" for key in ("user_id", "business_id") for m in HISTORY_MEASURES]


def earlier_means(scored_facts: DataFrame, *keys: str) -> DataFrame:
    """Per key and year, the mean of each measure over the key's facts of earlier years.

    Facts are summed per year first, so the running sums pass over one row a year, however
    many reviews a restaurant has. Without keys the means are over all facts.
    """
    prefix = keys[0] if keys else "all"
    sums = [f(m).alias(f"{m}_{n}") for m in HISTORY_MEASURES for n, f in (("sum", F.sum), ("n", F.count))]
    before = (Window.partitionBy(*keys).orderBy("review_year")
              .rowsBetween(Window.unboundedPreceding, -1))
    means = [F.try_divide(F.sum(f"{m}_sum").over(before), F.sum(f"{m}_n").over(before))
             .alias(f"{prefix}_{m}") for m in HISTORY_MEASURES]
    return scored_facts.groupBy(*keys, "review_year").agg(*sums).select(*keys, "review_year", *means)


def history_features(scored_facts: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each fact's year, rating and what earlier years show about its user and restaurant.

    ``users`` and ``businesses`` come from :func:`earlier_means`. A missing mean is replaced by the
    mean over all facts of earlier years, and by 0 where no earlier fact has the measure.
    """
    joined = (scored_facts.select("user_id", "business_id", "review_year",
                                  F.col("review_star_rating").alias("label"))
              .join(users, ["user_id", "review_year"])
              .join(businesses, ["business_id", "review_year"])
              .join(earlier_means(scored_facts), "review_year"))
    return joined.select("review_year", F.col("label").alias("review_star_rating"), *[
        F.coalesce(f"{key}_{m}", f"all_{m}", F.lit(0.0)).alias(f"{key}_{m}")
        for key in ("user_id", "business_id") for m in HISTORY_MEASURES])
