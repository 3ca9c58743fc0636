"""Published reports hold what the single jobs return, in their order."""

from __future__ import annotations


from reviewlab import schemas
from reviewlab.plans import categories, distributions, locations, reports, trends
from reviewlab.sources.csv import read_table
from tests.compare import rows_of
from tests.conftest import data_dir

JOBS = [categories.category_frequency, categories.category_average_rating, categories.top_categories,
        categories.category_ranking, locations.state_restaurant_stats, locations.city_restaurant_stats,
        locations.top_restaurant_by_state, locations.top_restaurant_by_city, distributions.user_activity_histogram,
        distributions.rating_histogram, trends.reviews_per_day, trends.reviews_per_year, trends.signups_per_day,
        trends.signups_per_year, trends.daily_growth, trends.cumulative_yearly_growth]


def test_files_hold_the_results_in_order(spark, tmp_path):
    for _ in range(2):
        counts = {r.report: r.rows for r in reports.publish_reports(spark, data_dir("odd"), str(tmp_path)).collect()}
    assert len(counts) == len(JOBS) == 16
    for job in JOBS:
        want = job(spark, data_dir("odd"))
        path = tmp_path / job.__name__
        assert len(list(path.glob("*.csv"))) == 1
        stored = rows_of(read_table(spark, str(path), want.schema).toPandas())
        assert [tuple(map(str, r)) for r in stored] == [tuple(map(str, r)) for r in rows_of(want.toPandas())], job
        assert counts[job.__name__] == len(stored)


def test_empty_tables_give_empty_reports(spark, tmp_path):
    for name in ("businesses", "reviewers", "reviews"):
        spark.createDataFrame([], schemas.RAW[name]).write.parquet(f"{tmp_path}/data/{name}.parquet")
    counts = {r.report: r.rows for r in reports.publish_reports(spark, f"{tmp_path}/data", f"{tmp_path}/out").collect()}
    assert counts.pop("user_activity_histogram") == 6 and counts.pop("rating_histogram") == 5
    assert set(counts.values()) == {0} and len(counts) == 14
