"""All reports in one run, from one reading of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import categories, distributions, locations, trends
from reviewlab.operators.prepare import prepare_restaurants, prepare_reviews, prepare_users, review_facts
from reviewlab.plans.base import current_columns_of
from reviewlab.session import work_folder
from reviewlab.sources.csv import read_table
from reviewlab.sources.reports import write_report
from reviewlab.sources.staging import stage_table
from reviewlab.sources.tables import load_tables


def report_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The reports by name, each in its order. Current reviews and facts are found once for all of them."""
    businesses, reviewers = load_tables(spark, data_dir, "businesses", "reviewers")
    current = stage_table(spark, current_columns_of(spark, data_dir, "user_id", "business_id", "stars", "date"),
                          "current-reviews")
    without_text = prepare_reviews(current.withColumn("text", F.lit(None).cast("string")))
    facts = stage_table(spark, review_facts(prepare_restaurants(businesses), without_text, prepare_users(reviewers)),
                        "facts-without-text")
    places = locations.restaurant_locations(businesses)
    return {
        "category_frequency": categories.category_frequency(businesses),
        "category_average_rating": categories.category_average_rating(facts),
        "top_categories": categories.top_categories(facts),
        "category_ranking": categories.category_ranking(facts),
        "state_restaurant_stats": locations.state_restaurant_stats(places),
        "city_restaurant_stats": locations.city_restaurant_stats(places),
        "top_restaurant_by_state": locations.top_restaurant_by_state(places),
        "top_restaurant_by_city": locations.top_restaurant_by_city(places),
        "user_activity_histogram": distributions.user_activity_histogram(reviewers),
        "rating_histogram": distributions.rating_histogram(current),
        "reviews_per_day": trends.reviews_per_day(current),
        "reviews_per_year": trends.reviews_per_year(current),
        "signups_per_day": trends.signups_per_day(reviewers),
        "signups_per_year": trends.signups_per_year(reviewers),
        "daily_growth": trends.daily_growth(current, reviewers),
        "cumulative_yearly_growth": trends.cumulative_yearly_growth(current, reviewers),
    }


def publish_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each report below ``out`` as one ordered CSV file with a header, replacing earlier ones.

    Returns how many rows each file holds when it is read back.
    """
    out = out or work_folder(spark, "reports")
    counts = []
    for name, report in report_tables(spark, data_dir).items():
        write_report(report, f"{out}/{name}")
        stored = read_table(spark, f"{out}/{name}", report.schema)
        counts.append(stored.agg(F.lit(name).alias("report"), F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, counts)
