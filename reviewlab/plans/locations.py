"""Location jobs: restaurant statistics and most-reviewed restaurants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.operators import locations as ops
from reviewlab.sources.reports import write_report
from reviewlab.sources.tables import load_table


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.restaurant_locations(load_table(spark, data_dir, "businesses"))


def state_restaurant_stats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Restaurants, mean stars and mean review count per state."""
    df = ops.state_restaurant_stats(_locations(spark, data_dir))
    if out:
        write_report(df, out)
    return df


def city_restaurant_stats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Restaurants, mean stars and mean review count per (state, city)."""
    df = ops.city_restaurant_stats(_locations(spark, data_dir))
    if out:
        write_report(df, out)
    return df


def top_restaurant_by_state(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Most-reviewed restaurant(s) of each state."""
    df = ops.top_restaurant_by_state(_locations(spark, data_dir))
    if out:
        write_report(df, out)
    return df


def top_restaurant_by_city(spark: SparkSession, data_dir: str, k: int = 10,
                           out: str | None = None) -> DataFrame:
    """The k biggest of the city winners."""
    df = ops.top_restaurant_by_city(_locations(spark, data_dir), k)
    if out:
        write_report(df, out)
    return df


# --- Reference SQL (DuckDB) --------------------------------------------------

_LOCATIONS_CTE = """locations AS (
  SELECT business_id, name, lower(state) AS state, lower(city) AS city, stars, review_count
  FROM businesses WHERE struct_extract(attributes, 'RestaurantsTakeOut') IS NOT NULL)"""

STATE_RESTAURANT_STATS_SQL = "WITH " + _LOCATIONS_CTE + """
SELECT state, count(*) AS count, avg(stars) AS average_rating,
       avg(review_count) AS average_review_count
FROM locations GROUP BY state ORDER BY state NULLS FIRST
"""

CITY_RESTAURANT_STATS_SQL = "WITH " + _LOCATIONS_CTE + """
SELECT state, city, count(*) AS count, avg(stars) AS average_rating,
       avg(review_count) AS average_review_count
FROM locations GROUP BY state, city ORDER BY state NULLS FIRST, city NULLS FIRST
"""

TOP_RESTAURANT_BY_STATE_SQL = "WITH " + _LOCATIONS_CTE + """,
known AS (SELECT * FROM locations WHERE state IS NOT NULL AND review_count IS NOT NULL),
best AS (SELECT state, max(review_count) AS m FROM known GROUP BY state)
SELECT k.business_id, k.name, k.state, k.review_count
FROM known k JOIN best b ON k.state = b.state AND k.review_count = b.m
ORDER BY k.review_count DESC, k.state, k.name, k.business_id
"""

TOP_RESTAURANT_BY_CITY_SQL = "WITH " + _LOCATIONS_CTE + """,
known AS (SELECT * FROM locations
          WHERE state IS NOT NULL AND city IS NOT NULL AND review_count IS NOT NULL),
best AS (SELECT state, city, max(review_count) AS m FROM known GROUP BY state, city)
SELECT k.business_id, k.name, k.state, k.city, k.review_count
FROM known k JOIN best b ON k.state = b.state AND k.city = b.city AND k.review_count = b.m
ORDER BY k.review_count DESC, k.state, k.city, k.name, k.business_id
LIMIT 10
"""
