"""Suggested users equal a ranking of all pairs of users and restaurants of a city."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlab.operators import suggestions as ops
from reviewlab.operators.numbering import number_rows
from reviewlab.operators.suggestions import recommend_restaurants, split_class, split_points, suggest_users
from reviewlab.plans import suggestions
from reviewlab.sources.staging import stage_table
from tests.conftest import data_dir

FEATURES = ["stars", "mood", "taste"]


def _noise(column: str, salt: str, n: int):
    return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.range(3000).select(*[(_noise("id", f, 100) / 10).alias(f) for f in FEATURES])
    rows = rows.withColumn("label", F.col("stars") + F.col("mood") * F.col("taste") / 5)
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), GBTRegressor(maxIter=4, maxDepth=3, seed=1)]
    return Pipeline(stages=stages).fit(rows)


def test_suggestions_equal_all_pairs(spark, model):
    """Made-up city in which one restaurant is known to most users, and a second small one."""
    city = F.when(F.col("id") % 10 == 0, "small").otherwise("big")
    users = spark.range(400).select(
        F.concat(F.lit("u"), "id").alias("user_id"), F.lit("st").alias("state"), city.alias("city"),
        F.when(F.col("id") != 7, _noise("id", "m", 8)).cast("double").alias("mood"),
        _noise("id", "t", 8).cast("double").alias("taste"))
    restaurants = spark.range(12).select(
        F.concat(F.lit("r"), "id").alias("business_id"), F.lit("st").alias("state"), city.alias("city"),
        F.when(F.col("id") != 3, F.col("id") % 5).cast("double").alias("stars"))
    visited = (spark.range(2000).select(
        F.concat(F.lit("r"), F.when(F.col("id") % 3 > 0, 1).otherwise(_noise("id", "r", 12))).alias("business_id"),
        F.concat(F.lit("u"), _noise("id", "u", 400)).alias("user_id")).distinct())
    pairs = (restaurants.join(users, ["state", "city"]).where("stars IS NOT NULL AND mood IS NOT NULL")
             .join(visited, ["business_id", "user_id"], "left_anti"))
    want = defaultdict(list)
    for r in model.transform(pairs).select("business_id", "user_id", "prediction").collect():
        want[r.business_id].append((-r.prediction, r.user_id))
    found = defaultdict(dict)
    for r in suggest_users(spark, restaurants, users, visited, model, FEATURES, ["mood", "taste"]).collect():
        found[r.business_id][r.rank] = (-r.prediction, r.user_id)
    assert len(want["r1"]) < 150 and len(want) == 11
    assert {b: [rows[i] for i in sorted(rows)] for b, rows in found.items()} == {
        b: sorted(rows)[:10] for b, rows in want.items()}
    assert all(sorted(rows) == list(range(1, len(rows) + 1)) for rows in found.values())


def test_equal_classes_are_rated_alike(spark, model):
    rows = spark.range(2000).select(*[(_noise("id", f + "x", 100) / 10).alias(f) for f in FEATURES])
    rated = model.transform(rows.withColumn("kind", split_class(split_points(model, FEATURES), FEATURES)))
    kinds = rated.groupBy("kind").agg(F.count("*").alias("n"), F.countDistinct("prediction").alias("ratings"))
    assert kinds.where("ratings > 1").count() == 0 < kinds.where("n > 1").count()


def test_job_keeps_its_laws(spark, tmp_path):
    out = f"{tmp_path}/suggested"
    found = suggestions.suggest_reviewers(spark, data_dir("sf0.01"), out=out, model_path=f"{tmp_path}/model").toPandas()
    assert len(found) == spark.read.parquet(out).count() > 100
    assert list(found.columns) == ["business_id", "rank", "user_id", "prediction", "stars"]
    assert not found.duplicated(["business_id", "user_id"]).any()
    for _, rows in found.sort_values("rank").groupby("business_id"):
        assert list(rows["rank"]) == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert rows["prediction"].is_monotonic_decreasing


def test_recommendations_pass_over_what_a_user_knows(spark):
    """A user who knows the best eight of a made-up city gets the next five."""
    restaurants = spark.range(20).select(
        F.concat(F.lit("r"), F.lpad("id", 2, "0")).alias("business_id"), F.lit("n").alias("name"), F.lit("s").alias("state"),
        F.lit("c").alias("city"), (100 - F.col("id")).alias("review_count"))
    visits = restaurants.where("review_count > 92").select(F.lit("u").alias("user_id"), "business_id", "state", "city")
    found = recommend_restaurants(spark, restaurants, visits.union(visits)).orderBy("rank").collect()
    assert [(r.rank, r.business_id) for r in found] == [(i, f"r{i + 7:02}") for i in range(1, 6)]


def test_numbers_equal_row_numbers_in_groups_of_any_size(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 50).alias("g"),
                                    _noise("id", "o", 1 << 40).alias("o"))
    numbered = number_rows(spark, rows, ["g"], ["o"])
    plain = rows.selectExpr("*", "CAST(row_number() OVER (PARTITION BY g ORDER BY o) AS bigint) AS place")
    assert numbered.exceptAll(plain).count() == plain.exceptAll(numbered).count() == 0


def test_restaurants_meet_few_classes_of_users(spark, model, monkeypatch):
    """In a made-up city no table of restaurants and users outgrows its users, and the best are found."""
    sizes = []

    def staged(session, rows, name):
        table = stage_table(session, rows, name)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(ops, "stage_table", staged)
    monkeypatch.setattr(ops, "VENUES_AT_ONCE", 3, raising=False)
    monkeypatch.setattr(ops, "CLASSES_AT_ONCE", 7, raising=False)
    place = [F.lit("s").alias("state"), F.lit("c").alias("city")]
    users = spark.range(1500).select(F.concat(F.lit("u"), "id").alias("user_id"), *place,
                                     *[(_noise("id", f, 100) / 10).alias(f) for f in ("mood", "taste")])
    restaurants = spark.range(200).select(F.concat(F.lit("r"), "id").alias("business_id"), *place,
                                          (F.col("id") % 100 / 10).alias("stars"))
    visited = restaurants.select("business_id", F.lit("u7").alias("user_id"))
    found = suggest_users(spark, restaurants, users, visited, model, FEATURES, ["mood", "taste"])
    order = Window.partitionBy("business_id").orderBy(F.desc("prediction"), "user_id")
    want = (model.transform(restaurants.join(users.where("user_id != 'u7'"), ["state", "city"]))
            .withColumn("rank", F.row_number().over(order)).where("rank <= 10").select(*found.columns))
    assert sorted(found.collect()) == sorted(want.collect())
    assert max(sizes) == 1500
