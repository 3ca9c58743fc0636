"""Category jobs: tag bridge table, frequency, ratings and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.operators import categories as ops
from reviewlab.operators.distributions import approx_review_length_quantiles as _length_quantiles
from reviewlab.operators.locations import restaurant_locations
from reviewlab.plans.base import EDGE_SPACE_RE, FACT_TAGS_CTE, FACTS_CTE, facts_of, stored_stage
from reviewlab.sources.reports import write_report
from reviewlab.sources.tables import load_table


def business_categories(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bridge table of (business_id, position, category) for all businesses."""
    df = ops.business_categories(load_table(spark, data_dir, "businesses"))
    if out:
        df.write.mode("overwrite").parquet(out)
    return df


def category_frequency(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How often each tag occurs across all businesses."""
    df = ops.category_frequency(load_table(spark, data_dir, "businesses"))
    if out:
        write_report(df, out)
    return df


def category_average_rating(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mean review rating per restaurant tag."""
    df = ops.category_average_rating(facts_of(spark, data_dir, with_text=False))
    if out:
        write_report(df, out)
    return df


def top_categories(spark: SparkSession, data_dir: str, k: int = 100,
                   out: str | None = None) -> DataFrame:
    """The k restaurant tags with the most reviews."""
    df = ops.top_categories(facts_of(spark, data_dir, with_text=False), k)
    if out:
        write_report(df, out)
    return df


def category_ranking(spark: SparkSession, data_dir: str, top: int = 100,
                     out: str | None = None, stages: str | None = None) -> DataFrame:
    """Flagship report: which restaurant categories are both popular and well
    rated, from the three raw tables in one plan or from the facts stored in ``stages``."""
    facts = (stored_stage(spark, stages, "review_facts") if stages
             else facts_of(spark, data_dir, with_text=False))
    df = ops.category_ranking(facts, top)
    if out:
        write_report(df, out)
    return df


def state_category_ranking(spark: SparkSession, data_dir: str, per_state: int = 10) -> DataFrame:
    """Category ranking within each state."""
    return ops.state_category_ranking(facts_of(spark, data_dir, with_state=True, with_text=False), per_state)


def category_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants and mean stars per (state, city, tag)."""
    return ops.category_counts_by_city(restaurant_locations(load_table(spark, data_dir, "businesses")))


def category_rating_trend(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Reviews and mean stars per restaurant tag and year written."""
    df = ops.category_rating_trend(facts_of(spark, data_dir, with_year=True, with_text=False))
    if out:
        write_report(df, out, order=["category", "review_year"])
    return df


def approx_distinct_reviewers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per restaurant tag."""
    return ops.approx_distinct_reviewers_per_category(facts_of(spark, data_dir, with_text=False))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of review length per rating."""
    return _length_quantiles(facts_of(spark, data_dir))


# --- Reference SQL (DuckDB) --------------------------------------------------

BUSINESS_CATEGORIES_SQL = """
WITH pieces AS (
  SELECT business_id, string_split(categories, ',') AS parts FROM businesses
  WHERE categories IS NOT NULL)
SELECT business_id, CAST(unnest(generate_series(1, len(parts))) AS INTEGER) AS position,
       lower(regexp_replace(unnest(parts), '""" + EDGE_SPACE_RE + """', '', 'g')) AS category
FROM pieces
"""

CATEGORY_FREQUENCY_SQL = """
WITH pieces AS (SELECT unnest(string_split(categories, ',')) AS piece FROM businesses),
tags AS (SELECT lower(regexp_replace(piece, '""" + EDGE_SPACE_RE + """', '', 'g')) AS category FROM pieces)
SELECT category, count(*) AS count FROM tags GROUP BY category
ORDER BY count DESC, category
"""

CATEGORY_STATS_SQL = FACT_TAGS_CTE + """,
stats AS (
  SELECT category, count(*) AS count, avg(review_star_rating) AS average_rating
  FROM fact_tags GROUP BY category)"""

CATEGORY_AVERAGE_RATING_SQL = "WITH " + CATEGORY_STATS_SQL + """
SELECT category, average_rating FROM stats ORDER BY average_rating DESC NULLS LAST, category
"""

TOP_CATEGORIES_SQL = "WITH " + CATEGORY_STATS_SQL + """
SELECT category, count FROM stats ORDER BY count DESC, category LIMIT 100
"""

CATEGORY_RANKING_SQL = "WITH " + CATEGORY_STATS_SQL + """,
maxima AS (SELECT max(average_rating) AS max_rating, max(count) AS max_count FROM stats),
kept AS (SELECT * FROM stats ORDER BY count DESC, category LIMIT 100)
SELECT category, average_rating / max_rating * 0.4e0 + count / max_count * 0.6e0 AS score
FROM kept, maxima
ORDER BY score DESC, category
"""

STATE_CATEGORY_RANKING_SQL = "WITH " + FACT_TAGS_CTE + """,
stats AS (
  SELECT state, category, count(*) AS count, avg(review_star_rating) AS average_rating
  FROM fact_tags WHERE state IS NOT NULL GROUP BY state, category),
scored AS (
  SELECT *, average_rating / max(average_rating) OVER (PARTITION BY state) * 0.4e0
          + count / max(count) OVER (PARTITION BY state) * 0.6e0 AS score,
         row_number() OVER (PARTITION BY state ORDER BY count DESC, category) AS rn
  FROM stats)
SELECT state, category, count, average_rating, score FROM scored WHERE rn <= 10
"""

CATEGORY_COUNTS_BY_CITY_SQL = """
WITH r AS (
  SELECT business_id, lower(state) AS state, lower(city) AS city, stars, categories
  FROM businesses
  WHERE struct_extract(attributes, 'RestaurantsTakeOut') IS NOT NULL
    AND state IS NOT NULL AND city IS NOT NULL),
pieces AS (SELECT *, unnest(string_split(categories, ',')) AS piece FROM r),
tags AS (
  SELECT DISTINCT business_id, state, city, stars,
         lower(regexp_replace(piece, '""" + EDGE_SPACE_RE + """', '', 'g')) AS category
  FROM pieces)
SELECT state, city, category, count(*) AS restaurants, avg(stars) AS average_stars
FROM tags WHERE category <> '' GROUP BY state, city, category
"""

DISTINCT_REVIEWERS_PER_CATEGORY_SQL = "WITH " + FACT_TAGS_CTE + """
SELECT category, CAST(count(DISTINCT user_id) AS DOUBLE) AS reviewers_estimate
FROM fact_tags GROUP BY category
"""

# Exact quantiles (lower median convention); the job's approximations are
# within the allowed rank error of these.
REVIEW_LENGTH_QUANTILES_SQL = "WITH " + FACTS_CTE + """
SELECT review_star_rating, count(*) AS reviews,
       CAST(quantile_disc(length_of_review_text, 0.5) AS INTEGER) AS median_length,
       CAST(quantile_disc(length_of_review_text, 0.9) AS INTEGER) AS p90_length
FROM facts WHERE review_star_rating IS NOT NULL AND length_of_review_text IS NOT NULL
GROUP BY review_star_rating
"""

CATEGORY_RATING_TREND_SQL = "WITH " + FACT_TAGS_CTE + """,
years AS (
  SELECT review_id,
         CAST(year(CAST(try_strptime(split_part(date, ' ', 1), '%Y-%m-%d') AS DATE)) AS INTEGER)
           AS review_year
  FROM current_reviews)
SELECT t.category, y.review_year, count(*) AS reviews, avg(t.review_star_rating) AS average_rating
FROM fact_tags t JOIN years y ON y.review_id = t.review_id
WHERE y.review_year IS NOT NULL GROUP BY t.category, y.review_year
"""
