"""Approximate queries stay within their allowed error of the exact answers."""

from __future__ import annotations

import pytest

from reviewlab.plans import categories
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.category: r.reviewers_estimate
           for r in categories.approx_distinct_reviewers_per_category(spark, path).collect()}
    exact = dict(duck(path).execute(categories.DISTINCT_REVIEWERS_PER_CATEGORY_SQL).fetchall())
    assert set(got) == set(exact)
    for tag, n in exact.items():
        assert abs(got[tag] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_rank_error(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    lengths = con.execute(
        "WITH " + categories.FACTS_CTE + " SELECT review_star_rating, length_of_review_text "
        "FROM facts WHERE review_star_rating IS NOT NULL AND length_of_review_text IS NOT NULL"
    ).fetchall()
    by_rating: dict[float, list[int]] = {}
    for rating, length in lengths:
        by_rating.setdefault(rating, []).append(length)
    rows = categories.approx_review_length_quantiles(spark, path).collect()
    assert {r.review_star_rating for r in rows} == set(by_rating)
    for r in rows:
        values = by_rating[r.review_star_rating]
        n = len(values)
        assert r.reviews == n
        for f, v in ((0.5, r.median_length), (0.9, r.p90_length)):
            assert sum(x < v for x in values) <= f * n + 0.01 * n
            assert sum(x <= v for x in values) >= f * n - 0.01 * n
