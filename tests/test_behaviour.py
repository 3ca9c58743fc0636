"""Eras, bursts and rings equal plain Python over the same reviews."""

from __future__ import annotations

import datetime
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlab.operators.behaviour import rating_eras, review_rings, reviewing_bursts
from reviewlab.plans import behaviour
from reviewlab.plans.base import FACTS_CTE
from reviewlab.plans.trends import REVIEW_DAY_SQL
from tests.conftest import data_dir, duck


def plain_eras(days):
    """Cut a list of (day, [stars]) at its best place until no cut gains enough."""
    best = (0, None)
    for i in range(1, len(days)):
        a, b = ([s for _, stars in part for s in stars] for part in (days[:i], days[i:]))
        if len(a) >= 10 and len(b) >= 10:
            d = sum(a) / len(a) - sum(b) / len(b)
            best = max(best, (round(len(a) * len(b) / (len(a) + len(b)) * d * d, 6), i), key=lambda x: x[0])
    if best[0] < 10:
        stars = [s for _, stars in days for s in stars]
        return [(days[0][0], days[-1][0], len(stars), round(sum(stars) / len(stars), 9))]
    return plain_eras(days[:best[1]]) + plain_eras(days[best[1]:])


def _eras(rows):
    history = {}
    for business, day, stars in rows:
        if day is not None and stars is not None:
            history.setdefault(business, {}).setdefault(day, []).append(stars)
    return sorted((b, *era) for b, days in history.items() for era in plain_eras(sorted(days.items())))


def test_planted_shifts_are_found(spark):
    day = datetime.date(2020, 1, 1)
    rng = np.random.default_rng(1)
    rows = [("a", day + datetime.timedelta(i // 3), float(rng.choice([1, 2] if 60 <= i < 150 else [4, 5])))
            for i in range(240)]
    rows += [("b", day, 1.0)] * 30 + [("b", None, 5.0), ("b", day, None), ("c", None, 3.0)]
    found = rating_eras(spark.createDataFrame(rows, "business_id string, day date, stars double").repartition(3))
    got = sorted((*r[:4], round(r[4], 9)) for r in found.collect())
    assert got == _eras(rows)
    assert [r[1] for r in got] == [day, day + datetime.timedelta(20), day + datetime.timedelta(50), day]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_eras_of_the_tables(spark, folder):
    sql = "WITH " + FACTS_CTE.replace("b.state", "b.state, r.date") + (
        f" SELECT business_id, {REVIEW_DAY_SQL} AS day, review_star_rating FROM facts")
    rows = duck(data_dir(folder)).execute(sql).fetchall()
    found = behaviour.restaurant_rating_eras(spark, data_dir(folder)).collect()
    assert sorted((*r[:4], round(r[4], 9)) for r in found) == _eras(rows)


def test_a_pause_of_exactly_a_day_does_not_end_a_burst(spark):
    rows = [("u", "x", 1.0, "2020-01-01 10:00:00"), ("u", "y", None, "2020-01-02 10:00:00"),
            ("u", "y", 4.0, "2020-01-03 10:00:01"), ("v", "y", None, "2020-01-01 10:00:00"), (None, "y", 2.0, "2020-01-01 10:00:00"),
            ("v", "z", 2.0, None)]
    df = spark.createDataFrame(rows, "user_id string, business_id string, stars double, t string")
    found = reviewing_bursts(df.withColumn("written_at", F.col("t").cast("timestamp_ntz"))).collect()
    assert sorted((r.user_id, r.started_at.day, r.ended_at.day, r.reviews, r.businesses, r.average_stars)
                  for r in found) == [("u", 1, 2, 2, 2, 1.0), ("u", 3, 3, 1, 1, 4.0), ("v", 1, 1, 1, 1, None)]


def test_rings_equal_all_pairs(spark):
    """Made-up users: some copy others' visits, some only go where everybody goes."""
    rng = np.random.default_rng(4)
    monday = datetime.date(2021, 3, 1)
    visits = {f"u{i:03}": {(int(rng.integers(60)), int(rng.integers(9))) for _ in range(rng.integers(1, 14))}
              for i in range(120)}
    users = list(visits)
    for i in range(40):
        copied = sorted(visits[users[int(rng.integers(120))]])
        own = {copied[j] for j in rng.permutation(len(copied))[:rng.integers(1, len(copied) + 1)]}
        visits[f"w{i:03}"] = own | {(int(rng.integers(60)), 1) for _ in range(rng.integers(0, 3))}
    for i in range(60):
        visits[f"x{i:03}"] = {(0, int(w)) for w in rng.integers(0, 9, 5)}
    rows = [(u, f"b{b}", monday + datetime.timedelta(7 * w + int(rng.integers(7))))
            for u, seen in visits.items() for b, w in seen for _ in range(2)]
    group = {u: u for u in visits}
    for a, b in itertools.combinations(visits, 2):
        both = len(visits[a] & visits[b])
        if both >= 3 and 2 * both >= len(visits[a] | visits[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {u: low if g == high else g for u, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    want = sorted((u, g, sizes[g], len(visits[u])) for u, g in group.items() if sizes[g] > 1)
    df = spark.createDataFrame([*rows, (None, "b1", monday), ("u000", "b1", None)],
                               "user_id string, business_id string, day date")
    assert sorted(map(tuple, review_rings(spark, df).collect())) == want
    assert 60 < len(want) < len(visits)
    assert review_rings(spark, df.limit(0)).count() == 0
