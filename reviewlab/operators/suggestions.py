"""Who should hear of which restaurant: users for owners, restaurants for guests.

Neither direction ever builds the pairs of all users and restaurants of a city.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.operators.numbering import number_rows
from reviewlab.operators.sampling import is_complete
from reviewlab.sources.staging import stage_table

PLACE = ["state", "city"]
VENUES_AT_ONCE, CLASSES_AT_ONCE = 256, 4096


def split_points(model: PipelineModel, features: list[str]) -> dict[str, list[float]]:
    """The values at which the trees of a fitted pipeline split each feature."""
    found = defaultdict(set)
    for feature, value in re.findall(r"feature (\d+) <= (\S+)\)", model.stages[-1].toDebugString):
        found[features[int(feature)]].add(float(value))
    return {name: sorted(found[name]) for name in features}


def split_class(points: dict[str, list[float]], features: list[str]) -> Column:
    """Rows with an equal class fall on the same side of every split of these features."""
    def side(name: str) -> Column:
        splits = F.array(*[F.lit(p) for p in points[name]]).cast("array<double>")
        return F.size(F.filter(splits, lambda p: F.col(name) > p))

    return F.concat_ws("-", *[side(name) for name in features])


def tree_leaves(model: PipelineModel) -> list[tuple[list[tuple[int, bool, float]], float]]:
    """The leaves of a fitted pipeline's trees, each with its conditions and its share of the prediction.

    A condition (feature, above, value) holds where the feature is above the value, or where it is not.
    """
    leaves, path, weight = [], {}, 1.0
    for line in model.stages[-1].toDebugString.splitlines():
        depth = len(line) - len(line.lstrip())
        path = {d: condition for d, condition in path.items() if d < depth}
        if tree := re.search(r"\(weight (\S+)\)", line):
            weight = float(tree[1])
        elif split := re.search(r"\(feature (\d+) (<=|>) (\S+)\)", line):
            path[depth] = int(split[1]), split[2] == ">", float(split[3])
        elif leaf := re.search(r"Predict: (\S+)", line):
            leaves.append((list(path.values()), weight * float(leaf[1])))
    return leaves


def _best_classes(model: PipelineModel, features: list[str],
                  user_features: list[str]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that gives each of a place's kinds of restaurant its first ``asked`` classes of users.

    A leaf counts for a restaurant and a user if its conditions on the restaurant hold and those on the user
    do, so all ratings of a place are one product of two matrices. Shares are whole multiples of 2^-40,
    which makes their sums exact and leaves equally rated classes equal.
    """
    leaves = tree_leaves(model)
    shares = np.round(np.array([share for _, share in leaves]) * 2.0**40)

    def inside(rows: pd.DataFrame, names: set[str]) -> np.ndarray:
        held = np.ones((len(leaves), len(rows)))
        known = {i: rows[name].to_numpy() for i, name in enumerate(features) if name in names}
        for leaf, (conditions, _) in zip(held, leaves):
            for feature, above, value in conditions:
                if feature in known:
                    leaf *= (known[feature] <= value) != above
        return held

    def best(venues: pd.DataFrame, classes: pd.DataFrame) -> pd.DataFrame:
        classes = classes.drop(columns="part").sort_values("first", ignore_index=True)
        if venues.empty or classes.empty:
            return classes[:0].assign(trait="", score=0.0, position=0)
        rates = inside(venues, set(features) - set(user_features)).T * shares
        scores = np.hstack([rates @ inside(classes[i:i + CLASSES_AT_ONCE], set(user_features))
                            for i in range(0, len(classes), CLASSES_AT_ONCE)])
        chosen = []
        for asked, row in zip(np.minimum(venues["asked"], len(classes)), scores):
            among = np.flatnonzero(row >= np.partition(row, -asked)[-asked])
            chosen.append(among[np.argsort(-row[among], kind="stable")[:asked]])
        sizes = [len(c) for c in chosen]
        return classes.iloc[np.concatenate(chosen)].assign(
            trait=np.repeat(venues["trait"].to_numpy(), sizes),
            score=np.concatenate([row[c] for row, c in zip(scores, chosen)]),
            position=np.concatenate([np.arange(n) for n in sizes]))

    return best


def suggest_users(spark: SparkSession, restaurants: DataFrame, users: DataFrame, visited: DataFrame,
                  model: PipelineModel, features: list[str], user_features: list[str],
                  k: int = 10) -> DataFrame:
    """The ``k`` users likeliest to rate each restaurant highly who have not reviewed it.

    ``restaurants`` has business_id, state, city and the restaurant's features; ``users`` one row per
    user and place where the user is active (user_id, state, city and the user's features);
    ``visited`` the distinct pairs of business_id and user_id. ``model`` is a pipeline of boosted trees
    over ``features``. Columns: business_id, rank, user_id, prediction; ties go to the smaller user_id.

    Trees rate users alike that lie on the same side of all their splits, and restaurants too. So a place's
    classes of such restaurants meet its classes of such users, whose numbers are bounded by the model.
    A restaurant that ``n`` of the users know finds its ``k`` among the first ``k + n`` in order of rating and
    user_id, so it goes on with the first ``k + n`` classes only, ordered by their rating and first member. From
    the best of these it takes the first few members by number: ``k``, and as many more as it has to pass over.
    """
    points = split_points(model, features)
    venue_features = [f for f in features if f not in user_features]
    complete = users.where(is_complete([*PLACE, *user_features]))
    classed = complete.withColumn("kind", split_class(points, user_features))
    members = stage_table(spark, number_rows(spark, classed, [*PLACE, "kind"], ["user_id"]), "class-members")
    classes = members.groupBy(*PLACE, "kind").agg(
        F.count("*").alias("members"), F.min("user_id").alias("first"),
        F.min_by(F.struct(*user_features), "place").alias("sample")).select("*", "sample.*").drop("sample")
    known = _known_members(spark, restaurants, members, visited, k)

    asking = (restaurants.where(is_complete([*PLACE, *venue_features])).withColumn("trait", split_class(points, venue_features))
              .join(known.groupBy("business_id").agg(F.sum("known").alias("asked")), "business_id", "left")
              .withColumn("asked", k + F.coalesce("asked", F.lit(0))))
    asking = stage_table(spark, asking, "asking-restaurants")
    venues = asking.groupBy(*PLACE, "trait").agg(
        F.max("asked").alias("asked"), F.min(F.struct(*venue_features)).alias("sample")).select("*", "sample.*").drop("sample")
    parts = venues.groupBy(*PLACE).agg(F.ceil(F.count("*") / VENUES_AT_ONCE).alias("parts"))
    venues = venues.join(parts, PLACE).withColumn("part", F.pmod(F.xxhash64("trait"), "parts")).drop("parts")
    repeated = classes.join(parts, PLACE).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    schema = classes.schema.add("trait", "string").add("score", "double").add("position", "long")
    # Few rows make much work here, so their number must not decide how many tasks share it.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    venues, repeated = [side.repartition(tasks, *PLACE, "part") for side in (venues, repeated)]
    best = (venues.groupBy(*PLACE, "part").cogroup(repeated.groupBy(*PLACE, "part"))
            .applyInPandas(_best_classes(model, features, user_features), schema))
    rated = asking.join(stage_table(spark, best, "best-classes"), [*PLACE, "trait"]).where("position < asked")

    free = F.col("members") - F.coalesce("known", F.lit(0))
    better = Window.partitionBy("business_id").orderBy(F.desc("score"))
    alike = Window.partitionBy("business_id", "score")
    chosen = (rated.join(known, ["business_id", "kind"], "left").withColumn("free", free)
              .withColumn("better", F.sum("free").over(better) - F.sum("free").over(alike))
              .where((F.col("better") < k) & (F.col("free") > 0)))
    asked = F.least(F.col("members"), k + F.coalesce("passed", F.lit(0)))
    wanted = model.transform(chosen).select("business_id", *PLACE, "kind", "prediction",
                                            F.explode(F.sequence(F.lit(1).cast("long"), asked)).alias("place"))
    order = Window.partitionBy("business_id").orderBy(F.desc("prediction"), "user_id")
    return (wanted.join(members.select(*PLACE, "kind", "place", "user_id"), [*PLACE, "kind", "place"])
            .join(visited, ["business_id", "user_id"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("business_id", "rank", "user_id", "prediction"))


def _known_members(spark: SparkSession, restaurants: DataFrame, members: DataFrame, visited: DataFrame,
                   k: int) -> DataFrame:
    """Per restaurant and class, how many members have reviewed it (known), and how many of them come
    before the ``k``-th member who has not (passed)."""
    met = (visited.join(restaurants.select("business_id", *PLACE), "business_id")
           .join(members.select("user_id", *PLACE, "kind", "place"), ["user_id", *PLACE])
           .select("business_id", "kind", "place"))
    numbered = number_rows(spark, met, ["business_id", "kind"], ["place"], "number")
    passed = F.col("place") - F.col("number") < k
    return stage_table(spark, numbered.groupBy("business_id", "kind").agg(
        F.count("*").alias("known"), F.count(F.when(passed, 1)).alias("passed")), "known-members")


def home_places(visits: DataFrame) -> DataFrame:
    """Each user's (state, city) with most of their reviews; ties go to the smaller state, then city.

    ``visits`` has one row per review: user_id, state, city.
    """
    order = Window.partitionBy("user_id").orderBy(F.desc("reviews"), *PLACE)
    return (visits.where(is_complete(PLACE)).groupBy("user_id", *PLACE).agg(F.count("*").alias("reviews"))
            .withColumn("_first", F.row_number().over(order)).where("_first = 1")
            .select("user_id", *PLACE))


def recommend_restaurants(spark: SparkSession, restaurants: DataFrame, visits: DataFrame,
                          k: int = 5) -> DataFrame:
    """The ``k`` most reviewed restaurants of each user's home place that they have not reviewed.

    ``restaurants`` (business_id, name, state, city, review_count) are the candidates; ``visits`` has one
    row per review: user_id, business_id, state, city. Columns: user_id, rank, business_id, name,
    review_count; ties go to the smaller business_id.

    A place's candidates are numbered once. A user who knows ``n`` of them finds the ``k`` best others
    among the first ``k + n``, so the work grows with the reviews and not with users times restaurants.
    """
    numbered = (restaurants.where(is_complete([*PLACE, "review_count"]))
                .withColumn("_reviews", -F.col("review_count")))
    numbered = stage_table(spark, number_rows(spark, numbered, PLACE, ["_reviews", "business_id"])
                           .drop("_reviews"), "ranked-restaurants")
    sizes = numbered.groupBy(*PLACE).agg(F.count("*").alias("candidates"))
    homes = stage_table(spark, home_places(visits), "homes")
    known = stage_table(spark, visits.select("user_id", "business_id").distinct()
                        .join(numbered.select("business_id", *PLACE), "business_id")
                        .join(homes, ["user_id", *PLACE]).select("user_id", "business_id"), "known-restaurants")
    counts = known.groupBy("user_id").agg(F.count("*").alias("known"))
    asked = F.least(F.col("candidates"), k + F.coalesce("known", F.lit(0)))
    wanted = (homes.join(counts, "user_id", "left").join(sizes, PLACE)
              .select("user_id", *PLACE, F.explode(F.sequence(F.lit(1).cast("long"), asked)).alias("place")))
    order = Window.partitionBy("user_id").orderBy("place")
    return (wanted.join(numbered, [*PLACE, "place"]).join(known, ["user_id", "business_id"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "business_id", "name", "review_count"))
