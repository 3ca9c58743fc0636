"""Streaming jobs equal the batch result after every delivery, whatever the batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlab.functions.calendar import day_of
from reviewlab.operators.cleaning import current_reviews
from reviewlab.schemas import REVIEWS
from reviewlab.streaming import jobs, merged_table
from reviewlab.streaming.merged_table import merge_batch, merged_rows

# Made-up records: review, business, stars, text, date, day of arrival.
DELIVERIES = [
    [("a", "x", 3.0, "first", "2020-01-01 10:00:00", 1), ("a", "x", 3.0, "later", "2020-01-02 10:00:00", 1),
     ("b", "x", None, None, None, 1), ("c", "y", 5.0, "", "2020-01-01 10:00:00", 2),
     ("c", "y", 5.0, "", "2020-01-01 10:00:00", 2), (None, None, 1.0, "no ids", "never", 2)],
    [("a", "x", 1.0, "edited", "2020-01-03 10:00:00", 4), ("b", "x", 2.0, "now rated", "2020-01-01", 4),
     ("c", "y", 5.0, "", "2020-01-01 10:00:00", 5)],
    [("d", "z", 4.0, "new", "2020-01-01 10:00:00", 6), ("a", "y", 2.0, "moved", "2020-01-03 10:00:00", 7)],
]


def _deliver(spark, rows, landing):
    found = spark.createDataFrame(rows, "review_id string, business_id string, stars double, text string, "
                                        "date string, day int")
    found = found.withColumn("ingested_at", F.expr("CAST(make_date(2021, 1, day) AS timestamp_ntz)"))
    columns = [F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in REVIEWS.fields]
    found.select(*columns).coalesce(1).write.mode("append").parquet(landing)


def _same(got, want):
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def _per_day(reviews):
    return reviews.groupBy(day_of("date").alias("review_date")).count()


@pytest.mark.parametrize("at_once", [False, True])
def test_totals_and_first_arrivals_equal_the_batch_result(spark, tmp_path, at_once):
    landing, place = f"{tmp_path}/landing", lambda name: (f"{tmp_path}/{name}", f"{tmp_path}/{name}-state")
    for i, rows in enumerate(DELIVERIES):
        _deliver(spark, rows, landing)
        if at_once and i < len(DELIVERIES) - 1:
            continue
        records = spark.read.schema(REVIEWS).parquet(landing)
        current = current_reviews(records)
        _same(jobs.reviews_per_day(spark, landing, *place("days")), _per_day(current))
        _same(jobs.business_rating(spark, landing, *place("ratings")),
              current.groupBy("business_id").agg(F.count("*").alias("reviews"),
                                                 F.avg("stars").alias("average_stars")))
        firsts = jobs.dedupe_reviews(spark, landing, *place("firsts"))
        assert {(r.review_id, r.text) for r in firsts.collect()} >= {("a", "first"), ("b", None), ("c", "")}
        assert firsts.count() == records.select("review_id").distinct().count()


def test_ties_of_different_batches_go_to_the_greater_text(spark, tmp_path):
    landing, table, state = (f"{tmp_path}/{name}" for name in ("landing", "ratings", "state"))
    for text, business in (("b", "x"), ("c", "y"), ("a", "z"), (None, "z"), ("c", "z")):
        _deliver(spark, [("r", business, 3.0, text, "2020-01-01", 1)], landing)
        found = jobs.business_rating(spark, landing, table, state).collect()
    assert [(r.business_id, r.reviews, r.average_stars) for r in found] == [("y", 1, 3.0)]


def test_a_batch_that_stopped_before_its_commit_is_merged_once(spark, tmp_path, monkeypatch):
    landing, table, state = (f"{tmp_path}/{name}" for name in ("landing", "days", "state"))
    _deliver(spark, DELIVERIES[0], landing)
    before = jobs.reviews_per_day(spark, landing, table, state).collect()
    _deliver(spark, DELIVERIES[1], landing)
    with monkeypatch.context() as stopped:
        stopped.setattr(merged_table, "MANIFEST", "made up: no schema")
        with pytest.raises(Exception):
            jobs.reviews_per_day(spark, landing, table, state)
    assert sorted(merged_rows(spark, table, "review_date date, count long").collect(), key=str) == sorted(before, key=str)
    for _ in range(2):
        _same(jobs.reviews_per_day(spark, landing, table, state),
              _per_day(current_reviews(spark.read.schema(REVIEWS).parquet(landing))))


def test_a_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    table, schema = f"{tmp_path}/table", "k long, n long"

    def add(batch_id, keys):
        rows = spark.createDataFrame([(k, 1) for k in keys], schema)
        merge_batch(spark, table, batch_id, rows, "k", schema,
                    lambda rows, by: rows.groupBy(*by).agg(F.sum("n").alias("n")).where("k >= 0 OR n < 2"), buckets=16)
        return {r.k: r.n for r in merged_rows(spark, table, schema).collect()}

    assert add(0, range(100)) == dict.fromkeys(range(100), 1)
    assert add(1, [5]) == {**dict.fromkeys(range(100), 1), 5: 2}
    changed = spark.read.parquet(f"{table}/manifest").where("batch_id = 1 AND bucket >= 0").groupBy("folder").count()
    assert sorted(r["count"] for r in changed.collect()) == [1, 15]
    assert add(1, [6, 7]) == {**dict.fromkeys(range(100), 1), 5: 2}
    assert merged_rows(spark, f"{tmp_path}/new", schema).count() == 0


def test_facts_follow_each_delivery(spark, tmp_path):
    landing, table, state = (f"{tmp_path}/{name}" for name in ("landing", "facts", "state"))
    restaurants = spark.sql("SELECT 'x' AS business_id, 4.0D AS business_star_rating, 'Thai' AS categories")
    users = spark.sql("SELECT 'u' AS user_id, 3L AS review_count, 2.5D AS average_user_rating")

    def arrive(text, day, business):
        """One made-up review, delivered again with another text and business."""
        spark.sql(f"""SELECT 'a' AS review_id, 'u' AS user_id, '{business}' AS business_id, 3.0D AS stars,
                      0L AS useful, 0L AS funny, 0L AS cool, '{text}' AS text, '2020-01-01' AS date,
                      timestamp_ntz'2021-01-0{day}' AS ingested_at""").write.mode("append").parquet(landing)
        jobs.upsert_review_facts(spark, landing, restaurants, users, table, state)
        return [r.review_text for r in jobs.current_facts(spark, table).collect()]

    assert arrive("one", 1, "x") == ["one"]
    assert arrive("two", 2, "x") == ["two"]
    assert arrive("older", 1, "x") == ["two"]
    assert arrive("closed", 3, "unknown") == []
    assert arrive("late", 2, "x") == []
