"""Distribution jobs: activity and rating bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.operators import distributions as ops
from reviewlab.plans.base import CURRENT_REVIEWS_CTE, current_columns_of
from reviewlab.sources.reports import write_report
from reviewlab.sources.tables import load_table


def user_activity_histogram(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Share of users per band of review activity."""
    df = ops.user_activity_histogram(load_table(spark, data_dir, "reviewers"))
    if out:
        write_report(df, out)
    return df


def rating_histogram(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Share of current reviews per star band."""
    df = ops.rating_histogram(current_columns_of(spark, data_dir, "stars"))
    if out:
        write_report(df, out)
    return df


# --- Reference SQL (DuckDB) --------------------------------------------------

USER_ACTIVITY_HISTOGRAM_SQL = """
WITH bands(ordinal, bucket, lo, hi) AS (VALUES
  (0, 'Less than 10', NULL, 10), (1, 'Between 10 and 20', 10, 20),
  (2, 'Between 20 and 30', 20, 30), (3, 'Between 30 and 40', 30, 40),
  (4, 'Between 40 and 50', 40, 50), (5, 'More than 50', 50, NULL)),
total AS (SELECT count(*) AS n FROM reviewers)
SELECT b.bucket, CAST(count(u.user_id) AS BIGINT) AS count,
       CASE WHEN any_value(t.n) = 0 THEN NULL
            ELSE count(u.user_id) / any_value(t.n) * 100e0 END AS percentage
FROM bands b CROSS JOIN total t
LEFT JOIN reviewers u
  ON (b.lo IS NULL OR u.review_count >= b.lo) AND (b.hi IS NULL OR u.review_count < b.hi)
GROUP BY b.ordinal, b.bucket ORDER BY b.ordinal
"""

RATING_HISTOGRAM_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
bands(ordinal, bucket, lo, hi) AS (VALUES
  (0, 'Rating <= 1', NULL, 1), (1, 'Rating <= 2 and >1', 1, 2),
  (2, 'Rating <= 3 and >2', 2, 3), (3, 'Rating <= 4 and >3', 3, 4),
  (4, 'Rating <= 5 and >4', 4, 5)),
total AS (SELECT count(*) AS n FROM current_reviews)
SELECT b.bucket, CAST(count(r.review_id) AS BIGINT) AS count,
       CASE WHEN any_value(t.n) = 0 THEN NULL
            ELSE count(r.review_id) / any_value(t.n) * 100e0 END AS percentage
FROM bands b CROSS JOIN total t
LEFT JOIN current_reviews r
  ON (b.lo IS NULL OR r.stars > b.lo) AND r.stars <= b.hi
GROUP BY b.ordinal, b.bucket ORDER BY b.ordinal
"""
