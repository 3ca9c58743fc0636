"""Places and nearest restaurants equal a comparison of all pairs, on made-up businesses."""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
from pyspark.sql import functions as F

from reviewlab.operators.numbering import number_rows
from reviewlab.operators.places import near_pairs, nearest_of_a_kind, resolve_places
from reviewlab.plans import places
from tests.conftest import data_dir


def km(a, b):
    (la, lo), (lb, lp) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((la - lb) / 2)**2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2)**2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_places(rows):
    """Place of each (state, city) from all pairs of names."""
    tidy = lambda text: re.sub(r"\s+", " ", text.strip()).lower()
    names = {}
    for state, city, lat, lon in rows:
        if None not in (state, city):
            names.setdefault((tidy(state), tidy(city)), []).append((lat, lon))
    centre = {}
    for name, at in names.items():
        known = [p for p in at if None not in p]
        centre[name] = [sum(x) / len(known) for x in zip(*known)] if known else None
    group = {name: name for name in names}
    for a, b in itertools.combinations(names, 2):
        if (a[0] == b[0] and min(len(a[1]), len(b[1])) >= 5 and one_apart(a[1], b[1])
                and centre[a] and centre[b] and km(centre[a], centre[b]) <= 25):
            old, new = group[b], group[a]
            group = {n: new if g == old else g for n, g in group.items()}
    best = {g: min((-len(names[n]), n[1]) for n in names if group[n] == g)[1] for g in set(group.values())}
    found = {}
    for state, city, _, _ in rows:
        if None not in (state, city):
            name = tidy(state), tidy(city)
            n = found.get((state, city), (0,))[0] + 1
            found[state, city] = (n, name[0], best[group[name]])
    return found


def _resolved(df):
    return {(r.state, r.city): (r.businesses, r.place_state, r.place) for r in df.collect()}


def test_misspelt_cities_are_one_place(spark):
    cities = ["Springfield", "springfield ", "Sprngfield", "Sprngfeld", "Springfields", "Sprinkfield", "Spring  Field",
              " SPRINGFIELD", "Bath", "Bats", "Ångström", "Angström", "Ångströ", "Farville", "Farvile", None, ""]
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        city = cities[int(rng.integers(len(cities)))]
        far = 3.0 if city == "Farvile" else 0.0
        rows.append((["TX", "tx", "NY", None][int(rng.choice(4, p=[.5, .2, .25, .05]))], city,
                     None if city == "Sprinkfield" or i % 17 == 0 else 30 + far + float(rng.normal()) / 50,
                     -97 + float(rng.normal()) / 50))
    df = spark.createDataFrame(rows, "state string, city string, latitude double, longitude double")
    assert _resolved(resolve_places(spark, df)) == all_places(rows)
    assert resolve_places(spark, df.limit(0)).count() == 0


def test_places_of_the_tables_equal_all_pairs(spark, tmp_path):
    for folder in ("sf0.1", "odd"):
        rows = spark.read.parquet(f"{data_dir(folder)}/businesses.parquet").select(
            "state", "city", "latitude", "longitude").collect()
        assert _resolved(places.resolve_places(spark, data_dir(folder), f"{tmp_path}/{folder}")) == all_places(rows)


def test_nearest_across_poles_date_line_and_empty_regions(spark):
    rng = np.random.default_rng(6)
    at = [(float(rng.normal(40, 0.01)), float(rng.normal(-75, 0.01))) for _ in range(60)]
    at += [(89.99, float(x)) for x in range(-180, 180, 60)] + [(0.0, 179.999), (0.0, -179.999), (0.0, -180.0)]
    at += [(-89.9, 10.0), (12.0, 12.0), (12.0, 12.0), (12.0, 12.0), (None, 5.0)]
    tags = ["Thai, Food", " thai ,Bars", "Restaurants", "bars", None, "Sushi"]
    rows = [(f"b{i:02}", int(i % 7 > 0), *p, tags[int(rng.choice(6, p=[.4, .2, .1, .1, .1, .1]))]) for i, p in enumerate(at)]
    df = spark.createDataFrame(rows, "business_id string, is_open long, latitude double, longitude double, "
                                     "categories string")
    kinds = {r[0]: {t.strip().lower() for t in (r[4] or "").split(",")} - {"", "food", "restaurants"} for r in rows}
    want = {}
    for b, _, *p, _ in rows:
        near = sorted((km(p, q), o) for o, is_open, *q, _ in rows
                      if None not in (*p, *q) and o != b and is_open and kinds[o] & kinds[b])
        want |= {(b, rank): (o, d) for rank, (d, o) in enumerate(near[:5], 1)}
    found = {(r.business_id, r.rank): (r.alternative_id, r.km) for r in nearest_of_a_kind(spark, df).collect()}
    assert found.keys() == want.keys()
    assert all(math.isclose(found[k][1], want[k][1], abs_tol=1e-6) for k in want)
    # Places at one spot may swap where the two ways of computing a distance round apart.
    assert sum(found[k][0] != want[k][0] for k in want) <= 6
    assert nearest_of_a_kind(spark, df.where(F.lit(False))).count() == 0


def test_dense_city_is_not_compared_as_a_whole(spark):
    """Made-up restaurants of one kind within 300 m, every fourth at the same spot, a run of them closed."""
    def at(salt):
        return F.when(F.col("id") % 4 > 0, F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(3000)) / 1e6).otherwise(0.001)

    df = spark.range(2000).select(F.format_string("b%04d", "id").alias("business_id"), (40 + at("a")).alias("latitude"),
                                  (at("o") - 75).alias("longitude"), F.lit("Thai").alias("categories"),
                                  F.col("id").between(0, 99).cast("int").alias("closed")).withColumn("is_open", 1 - F.col("closed"))
    assert near_pairs(spark, df, 5).count() < 40 * 2000
    rows = df.collect()
    found = {}
    for r in nearest_of_a_kind(spark, df).collect():
        found.setdefault(r.business_id, {})[r.rank] = (r.km, r.alternative_id)
    assert [found["b0104"][i] for i in range(1, 6)] == [(0, f"b{i:04}") for i in (100, 108, 112, 116, 120)]
    assert len(found) == 2000
    for a in rows[::50]:
        near = sorted(km(a[1:3], b[1:3]) for b in rows if b.is_open and b.business_id != a.business_id)[:5]
        assert np.allclose([found[a.business_id][i][0] for i in range(1, 6)], near, atol=1e-6)


def test_rows_that_do_not_count_get_the_number_before_them(spark):
    rows = spark.range(1000).select(F.lit(1).alias("g"), F.col("id").alias("o"))
    numbered = number_rows(spark, rows, ["g"], ["o"], counted=F.col("o") % 3 == 0)
    assert numbered.where("place != floor(o / 3) + 1").count() == 0 < numbered.count()
