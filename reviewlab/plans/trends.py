"""Growth jobs: daily and yearly series of reviews and sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.operators import trends as ops
from reviewlab.plans.base import CURRENT_REVIEWS_CTE, current_columns_of
from reviewlab.sources.reports import write_report
from reviewlab.sources.tables import load_table


def _report(df: DataFrame, out: str | None) -> DataFrame:
    if out:
        write_report(df, out)
    return df


def reviews_per_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Reviews written per calendar day."""
    return _report(ops.reviews_per_day(current_columns_of(spark, data_dir, "date")), out)


def reviews_per_year(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Reviews written per calendar year."""
    return _report(ops.reviews_per_year(current_columns_of(spark, data_dir, "date")), out)


def signups_per_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Users who joined per calendar day."""
    return _report(ops.signups_per_day(load_table(spark, data_dir, "reviewers")), out)


def signups_per_year(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Users who joined per calendar year."""
    return _report(ops.signups_per_year(load_table(spark, data_dir, "reviewers")), out)


def daily_growth(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Reviews and sign-ups per day, side by side."""
    df = ops.daily_growth(current_columns_of(spark, data_dir, "date"),
                          load_table(spark, data_dir, "reviewers"))
    if out:
        df.write.mode("overwrite").parquet(out)
    return df


def cumulative_yearly_growth(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Reviews and sign-ups per year with running totals."""
    df = ops.cumulative_yearly_growth(current_columns_of(spark, data_dir, "date"),
                                      load_table(spark, data_dir, "reviewers"))
    return _report(df, out)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingestion day: records, unparsed, late and the largest delay."""
    return ops.late_arrivals(load_table(spark, data_dir, "reviews"))


# --- Reference SQL (DuckDB) --------------------------------------------------

_DAY = "CAST(try_strptime(split_part({c}, ' ', 1), '%Y-%m-%d') AS DATE)"
REVIEW_DAY_SQL = _DAY.format(c="date")
JOIN_DAY_SQL = _DAY.format(c="joined_at")

REVIEWS_PER_DAY_SQL = "WITH " + CURRENT_REVIEWS_CTE + """
SELECT """ + REVIEW_DAY_SQL + """ AS review_date, count(*) AS count
FROM current_reviews GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

REVIEWS_PER_YEAR_SQL = "WITH " + CURRENT_REVIEWS_CTE + """
SELECT CAST(year(""" + REVIEW_DAY_SQL + """) AS INTEGER) AS review_year, count(*) AS count
FROM current_reviews GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SIGNUPS_PER_DAY_SQL = """
SELECT """ + JOIN_DAY_SQL + """ AS joining_date, count(*) AS count
FROM reviewers GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SIGNUPS_PER_YEAR_SQL = """
SELECT CAST(year(""" + JOIN_DAY_SQL + """) AS INTEGER) AS joining_year, count(*) AS count
FROM reviewers GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DAILY_GROWTH_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
r AS (SELECT """ + REVIEW_DAY_SQL + """ AS d, count(*) AS n FROM current_reviews GROUP BY 1),
u AS (SELECT """ + JOIN_DAY_SQL + """ AS d, count(*) AS n FROM reviewers GROUP BY 1)
SELECT r.d AS review_date, r.n AS review_count, u.n AS user_count
FROM r JOIN u ON r.d = u.d ORDER BY 1
"""

CUMULATIVE_YEARLY_GROWTH_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
r AS (SELECT CAST(year(""" + REVIEW_DAY_SQL + """) AS INTEGER) AS y, count(*) AS n
      FROM current_reviews GROUP BY 1),
u AS (SELECT CAST(year(""" + JOIN_DAY_SQL + """) AS INTEGER) AS y, count(*) AS n
      FROM reviewers GROUP BY 1),
j AS (SELECT r.y AS review_year, r.n AS review_count, u.n AS user_count
      FROM r JOIN u ON r.y = u.y)
SELECT review_year, review_count, user_count,
       CAST(sum(review_count) OVER (ORDER BY review_year) AS BIGINT) AS review_cumulative,
       CAST(sum(user_count) OVER (ORDER BY review_year) AS BIGINT) AS user_cumulative
FROM j ORDER BY review_year
"""

LATE_ARRIVALS_SQL = """
WITH t AS (
  SELECT CAST(ingested_at AS DATE) AS ingest_date,
         try_strptime(date, '%Y-%m-%d %H:%M:%S') AS written, ingested_at
  FROM reviews)
SELECT ingest_date, count(*) AS records,
       count(*) FILTER (WHERE written IS NULL) AS unparsed,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(written) > 48 * 3600e6) AS late,
       max(epoch_us(ingested_at) - epoch_us(written)) / 86400e6 AS max_delay_days
FROM t GROUP BY ingest_date ORDER BY ingest_date NULLS FIRST
"""
