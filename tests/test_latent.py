"""Fair ratings solve their equations exactly; taste factors beat the mean on unseen ratings."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlab.operators.latent import fair_ratings, learn_factors, predict_from_factors
from reviewlab.plans import latent
from reviewlab.plans.base import FACTS_CTE
from reviewlab.plans.trends import REVIEW_DAY_SQL
from tests.conftest import data_dir, duck

SCHEMA = "user_id string, business_id string, stars double"


def solved(rows):
    """Qualities from the normal equations as one dense matrix."""
    rows = [r for r in rows if r[2] is not None]
    users, places = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    mean = np.mean([r[2] for r in rows])
    design = np.zeros((len(rows), len(places) + len(users)))
    for i, (user, place, _) in enumerate(rows):
        design[i, places.index(place)] = design[i, len(places) + users.index(user)] = 1
    rest = np.array([r[2] for r in rows]) - mean
    quality = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ rest)
    return {p: mean + q for p, q in zip(places, quality)}


def test_fair_ratings_solve_the_equations(spark):
    rng = np.random.default_rng(2)
    rows = [(f"u{int(rng.integers(30))}", f"b{int(rng.integers(12) ** 2 // 12)}", float(rng.integers(1, 6)))
            for _ in range(400)] + [("u1", "b1", None), ("new", "alone", 1.0)]
    found = fair_ratings(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    want = solved(rows)
    assert {r.business_id for r in found} == set(want)
    assert all(abs(r.fair_stars - want[r.business_id]) < 1e-9 for r in found)
    assert sum(r.reviews for r in found) == 401
    assert fair_ratings(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_fair_ratings_of_the_tables(spark):
    sql = "WITH " + FACTS_CTE + " SELECT user_id, business_id, review_star_rating FROM facts"
    want = solved(duck(data_dir("odd")).execute(sql).fetchall())
    found = {r.business_id: r.fair_stars for r in latent.fair_restaurant_ratings(spark, data_dir("odd")).collect()}
    assert found == pytest.approx(want, abs=1e-8)


def test_factors_find_taste_and_say_what_was_known(spark):
    """Made-up users who like one of two kinds of restaurant."""
    rng = np.random.default_rng(3)
    pairs = [(u, b) for u in range(60) for b in range(40)]
    rows = [(f"u{u}", f"b{b}", 4.5 if u % 2 == b % 2 else 1.5) for u, b in pairs if rng.random() < 0.4]
    learned = learn_factors(spark, spark.createDataFrame(rows, SCHEMA), strength=0.05)
    asked = [("u1", "b3", "both"), ("u1", "b2", "both"), ("u1", "x", "user"), ("x", "b1", "business"), ("x", "x", "neither")]
    found = {(r.user_id, r.business_id): r for r in predict_from_factors(
        spark.createDataFrame(asked, "user_id string, business_id string, want string"), learned).collect()}
    assert all(r.known == r.want for r in found.values())
    assert found["u1", "b3"].prediction > 4 > 2 > found["u1", "b2"].prediction
    assert abs(found["x", "x"].prediction - np.mean([r[2] for r in rows])) < 1e-9


def test_latest_year_is_predicted_better_than_by_the_mean(spark, tmp_path):
    found = {r.review_id: r.prediction for r in latent.latent_factor_ratings(spark, data_dir("sf0.1"), f"{tmp_path}/f").collect()}
    rows = duck(data_dir("sf0.1")).execute(
        "WITH " + FACTS_CTE.replace("b.state", "b.state, r.date") + f" SELECT review_id, review_star_rating, year({REVIEW_DAY_SQL})"
        " FROM facts WHERE review_star_rating IS NOT NULL").fetchall()
    latest = max(r[2] for r in rows if r[2])
    mean = np.mean([r[1] for r in rows if r[2] and r[2] < latest])
    tested = [(r[1], found.pop(r[0])) for r in rows if r[2] == latest]
    stars, predicted = np.array(tested).T
    error, baseline = np.sqrt(np.mean((stars - predicted)**2)), np.sqrt(np.mean((stars - mean)**2))
    print(error, baseline)
    assert not found and error < baseline - 0.05 and 1 <= predicted.min() and predicted.max() <= 5
    assert spark.read.parquet(f"{tmp_path}/f/user_id").where("size(factors) = 10").count() > 1000
