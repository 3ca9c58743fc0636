"""Jobs about users: rating drift and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.operators import reviewers as ops
from reviewlab.plans.base import CURRENT_REVIEWS_CTE, current_columns_of
from reviewlab.plans.trends import JOIN_DAY_SQL, REVIEW_DAY_SQL
from reviewlab.sources.reports import write_report
from reviewlab.sources.tables import load_table


def user_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between each user's published average and their current reviews."""
    return ops.rating_drift(load_table(spark, data_dir, "reviewers"),
                            current_columns_of(spark, data_dir, "user_id", "stars"))


def reviewer_retention(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Share of each sign-up year's users who still write reviews in later years."""
    df = ops.retention(load_table(spark, data_dir, "reviewers"),
                       current_columns_of(spark, data_dir, "user_id", "date"))
    if out:
        write_report(df, out, order=("joining_year", "review_year"))
    return df


# --- Reference SQL (DuckDB) --------------------------------------------------

USER_RATING_DRIFT_SQL = "WITH " + CURRENT_REVIEWS_CTE + """
SELECT u.user_id, any_value(u.average_stars) AS average_stars, count(r.review_id) AS reviews,
       avg(r.stars) AS mean_stars, any_value(u.average_stars) - avg(r.stars) AS drift,
       any_value(u.review_count) < count(r.review_id) AS stale
FROM reviewers u LEFT JOIN current_reviews r ON r.user_id = u.user_id
GROUP BY u.user_id
"""

REVIEWER_RETENTION_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
u AS (SELECT user_id, CAST(year(""" + JOIN_DAY_SQL + """) AS INTEGER) AS joining_year FROM reviewers),
r AS (SELECT user_id, CAST(year(""" + REVIEW_DAY_SQL + """) AS INTEGER) AS review_year
      FROM current_reviews),
cohorts AS (SELECT joining_year, count(*) AS users FROM u WHERE joining_year IS NOT NULL GROUP BY 1),
frame AS (SELECT joining_year, users, CAST(unnest(range(joining_year,
                 (SELECT max(review_year) FROM r) + 1)) AS INTEGER) AS review_year FROM cohorts),
active AS (SELECT joining_year, review_year, count(DISTINCT user_id) AS active
           FROM u JOIN r USING (user_id) GROUP BY 1, 2)
SELECT joining_year, review_year, users, coalesce(active, 0) AS active,
       coalesce(active, 0) / users AS share
FROM frame LEFT JOIN active USING (joining_year, review_year) ORDER BY 1, 2
"""
