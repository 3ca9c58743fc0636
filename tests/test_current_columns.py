"""Current reviews without their text, reports with spaces in keys, and balanced sets to train on."""

from __future__ import annotations

import pytest

from reviewlab.operators.cleaning import current_columns, current_reviews
from reviewlab.plans import distributions, trends
from reviewlab.schemas import REVIEWS
from reviewlab.sources.reports import write_report
from reviewlab.sources.tables import load_table
from tests.conftest import data_dir
from tests.test_plans import _plan


def test_ties_on_arrival_and_stars_go_to_the_greater_text(spark):
    """Made-up records that tie in every way the order knows."""
    row = "SELECT {} AS review_id, '{}' AS date, {} AS stars, '{}' AS text, timestamp_ntz'{}' AS ingested_at"
    records = [("'a'", "d1", 3, "x", "2020-01-01"), ("'a'", "d2", 3, "y", "2020-01-01"),
               ("'b'", "d3", 5, "z", "2020-01-01"), ("'b'", "d4", 1, "a", "2020-01-02"),
               ("'c'", "d5", 1, "z", "2020-01-01"), ("'c'", "d6", 2, "a", "2020-01-01"),
               ("NULL", "d7", 2, "a", "2020-01-01"), ("NULL", "d8", 2, "b", "2020-01-01")]
    given = spark.sql(" UNION ALL ".join(row.format(*r) for r in records))
    for field in REVIEWS.fields:
        if field.name not in given.columns:
            given = given.selectExpr("*", f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}")
    got = {r.review_id: r.date for r in current_columns(spark, given, ["date"]).collect()}
    assert got == {"a": "d2", "b": "d4", "c": "d6", None: "d8"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_columns_equal_those_of_the_full_records(spark, folder):
    reviews = load_table(spark, data_dir(folder), "reviews")
    columns = ["date", "stars", "user_id", "business_id"]
    want = current_reviews(reviews).select("review_id", *columns)
    got = current_columns(spark, reviews, columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize("job", [trends.reviews_per_day, distributions.rating_histogram,
                                 ])
def test_review_text_is_not_read(spark, job):
    assert "text:string" not in _plan(job(spark, data_dir("sf0.001")))


def test_reports_keep_spaces_in_keys(spark, tmp_path):
    write_report(spark.createDataFrame([(" Reno ", 1), ("Reno", 2)], "city string, n int"), f"{tmp_path}/r")
    rows = spark.read.csv(f"{tmp_path}/r", header=True).collect()
    assert [r.city for r in rows] == [" Reno ", "Reno"]


def test_delays_do_not_depend_on_the_session_time_zone(spark):
    want = trends.late_arrivals(spark, data_dir("sf0.001")).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert trends.late_arrivals(spark, data_dir("sf0.001")).collect() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
