"""What ratings alone tell about users and restaurants: taste factors and leniency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators.numbering import number_rows
from reviewlab.sources.staging import stage_table

KEYS = ("user_id", "business_id")
DAMPING = 5.0  # an offset is drawn towards 0 as if by so many average ratings


@dataclass
class TasteFactors:
    """Mean rating, and per user and restaurant an offset and a vector of factors."""

    mean: float | None
    sides: dict[str, DataFrame]

    def save(self, path: str) -> None:
        """Write both tables below ``path``, replacing earlier ones."""
        for key, table in self.sides.items():
            table.withColumn("mean", F.lit(self.mean).cast("double")).write.mode("overwrite").parquet(f"{path}/{key}")


def _offsets(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg((F.sum("rest") / (F.count("*") + DAMPING)).alias("offset"))


def learn_factors(spark: SparkSession, ratings: DataFrame, rank: int = 10, strength: float = 0.3,
                  rounds: int = 10, seed: int = 42) -> TasteFactors:
    """Learn ``rank`` factors for each user and restaurant from user_id, business_id and stars.

    Alternating least squares explain what the mean and the offsets of user and restaurant leave
    open. ``strength`` draws factors towards 0, the more so the fewer ratings there are.
    """
    ratings = stage_table(spark, ratings.select(*KEYS, "stars"), "known-ratings")
    mean = ratings.agg(F.avg("stars")).first()[0]
    rest = ratings.withColumn("rest", F.col("stars") - F.lit(mean))
    sides = {}
    for key in reversed(KEYS):  # restaurants first: they have more ratings each
        offsets = stage_table(spark, number_rows(spark, _offsets(rest, key), [], [key], "number"), f"{key}-offsets")
        rest = (rest.join(offsets, key).withColumn("rest", F.col("rest") - F.col("offset")).drop("offset")
                .withColumnRenamed("number", f"{key}_number"))
        sides[key] = offsets
    if mean is None:
        return TasteFactors(None, {key: t.select(key, "offset", F.lit(None).cast("array<float>").alias("factors"))
                                   for key, t in sides.items()})
    numbers = [F.col(f"{key}_number").cast("int").alias(f"{key}_number") for key in KEYS]
    als = ALS(rank=rank, regParam=strength, maxIter=rounds, seed=seed, userCol="user_id_number",
              itemCol="business_id_number", ratingCol="rest")
    model = als.fit(stage_table(spark, rest.select(*numbers, "rest"), "numbered-ratings"))
    for key, learned in zip(KEYS, (model.userFactors, model.itemFactors)):
        factors = sides[key].join(learned, F.col("number") == F.col("id"), "left")
        sides[key] = stage_table(spark, factors.select(key, "offset", F.col("features").alias("factors")), f"{key}-factors")
    return TasteFactors(mean, sides)


def predict_from_factors(rows: DataFrame, learned: TasteFactors) -> DataFrame:
    """Append ``known`` (which of user and restaurant were rated before) and ``prediction`` in [1, 5]."""
    for key, table in learned.sides.items():
        rows = rows.join(table.select(key, F.col("offset").alias(f"{key}_offset"),
                                      F.col("factors").alias(f"{key}_factors")), key, "left")
    user, business = (F.col(f"{key}_offset").isNotNull() for key in KEYS)
    taste = F.aggregate(F.zip_with("user_id_factors", "business_id_factors", lambda a, b: a.cast("double") * b),
                        F.lit(0.0), lambda total, x: total + x)
    rating = (F.lit(learned.mean) + F.coalesce("user_id_offset", F.lit(0.0))
              + F.coalesce("business_id_offset", F.lit(0.0)) + F.coalesce(taste, F.lit(0.0)))
    known = (F.when(user & business, "both").when(user, "user").when(business, "business").otherwise("neither"))
    return (rows.withColumn("known", known).withColumn("prediction", F.least(F.greatest(rating, F.lit(1.0)), F.lit(5.0)))
            .drop(*[f"{key}_{c}" for key in KEYS for c in ("offset", "factors")]))


def _total(table: DataFrame, product: Column) -> float:
    return table.agg(F.sum(product)).first()[0] or 0.0


def fair_ratings(spark: SparkSession, facts: DataFrame, damping: float = 5.0, precision: float = 1e-10,
                 most_rounds: int = 200) -> DataFrame:
    """Restaurants' ratings corrected for how lenient their reviewers are and how few they are.

    ``facts`` has user_id, business_id and stars. A rating is explained by the mean of all, a quality of the restaurant
    and a leniency of the user. These are the values that leave the smallest sum of squares, to which
    ``damping`` times the square of each quality and leniency is added. Columns: business_id, reviews,
    average_stars, fair_stars (mean plus quality).

    The leniencies follow from the qualities, so only those are solved for, by conjugate gradients.
    Each round passes over the counts of reviews per user and restaurant twice; no matrix is built, and the driver
    sees nothing but totals. ``most_rounds`` is never reached in practice; if it is, the job fails.
    """
    facts = facts.where("stars IS NOT NULL")
    mean = facts.select(F.avg("stars")).scalar()
    pairs = stage_table(spark, facts.withColumn("rest", F.col("stars") - mean).groupBy(*KEYS).agg(
        F.count("*").alias("n"), F.sum("rest").alias("rest"), F.sum("stars").alias("stars")), "rated-pairs")
    users = stage_table(spark, pairs.groupBy("user_id").agg(
        (F.sum("n") + damping).alias("weight"), F.sum("rest").alias("rest")), "user-weights")

    def through_users(values: DataFrame, name: str) -> DataFrame:
        """For each restaurant the sum over its reviews of what ``name`` comes to for their users."""
        per_user = stage_table(spark, values.join(users, "user_id").select(
            "user_id", (F.col("value") / F.col("weight")).alias("value")), "user-values")
        return (pairs.join(per_user, "user_id").groupBy("business_id")
                .agg(F.sum(F.col("n") * F.col("value")).alias(name)))

    own = pairs.groupBy("business_id").agg((F.sum("n") + damping).alias("weight"), F.sum("rest").alias("rest"),
                                           F.sum("n").alias("reviews"), F.sum("stars").alias("stars"))
    start = own.join(through_users(users.select("user_id", F.col("rest").alias("value")), "lenient"), "business_id")
    left = F.col("rest") - F.col("lenient")
    state = stage_table(spark, start.select("business_id", "weight", "reviews", "stars", F.lit(0.0).alias("quality"),
                                            left.alias("left"), (left / F.col("weight")).alias("step")), "qualities")
    size = first = _total(state, F.col("left") ** 2 / F.col("weight"))
    rounds = 0
    while size > first * precision**2:
        if rounds == most_rounds:
            raise RuntimeError(f"qualities did not settle within {most_rounds} rounds")
        per_user = pairs.join(state.select("business_id", "step"), "business_id").groupBy("user_id").agg(
            F.sum(F.col("n") * F.col("step")).alias("value"))
        moved = stage_table(spark, state.join(through_users(per_user, "back"), "business_id").withColumn(
            "change", F.col("weight") * F.col("step") - F.col("back")), "changes")
        far = size / _total(moved, F.col("step") * F.col("change"))
        left = F.col("left") - far * F.col("change")
        moved = moved.withColumn("quality", F.col("quality") + far * F.col("step")).withColumn("left", left)
        new = _total(moved, F.col("left") ** 2 / F.col("weight"))
        state = stage_table(spark, moved.withColumn(
            "step", F.col("left") / F.col("weight") + new / size * F.col("step")).drop("back", "change"), "qualities")
        size, rounds = new, rounds + 1
    return state.select("business_id", "reviews", (F.col("stars") / F.col("reviews")).alias("average_stars"),
                        (mean + F.col("quality")).alias("fair_stars"))
