"""Rule checks that split raw records into passed rows and a quarantine.

Each check is an ordered list of (reason, broken-condition) pairs; a record's
reason is the first rule it breaks. The split is one projection, with no
shuffle, so it scales with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.calendar import strict_timestamp
from reviewlab.functions.text import is_blank

Rule = tuple[str, Column]


def review_rules() -> list[Rule]:
    stars = F.col("stars")
    return [
        ("null_user", F.col("user_id").isNull()),
        ("null_business", F.col("business_id").isNull()),
        ("bad_stars", stars.isNull() | ~stars.isin(1.0, 2.0, 3.0, 4.0, 5.0)),
        ("bad_date", strict_timestamp("date").isNull()),
    ]


def business_rules() -> list[Rule]:
    stars = F.col("stars")
    return [
        ("bad_stars", stars.isNull() | (stars < 1) | (stars > 5)
         | (F.floor(stars * 2) != stars * 2)),
        ("bad_review_count", F.col("review_count").isNull() | (F.col("review_count") < 0)),
        ("no_state", F.col("state").isNull() | is_blank("state")),
        ("no_city", F.col("city").isNull() | is_blank("city")),
    ]


def reviewer_rules() -> list[Rule]:
    avg = F.col("average_stars")
    return [
        ("bad_review_count", F.col("review_count").isNull() | (F.col("review_count") < 0)),
        ("bad_signup", strict_timestamp("joined_at").isNull()),
        ("bad_average", avg.isNull() | (avg < 0) | (avg > 5)),
    ]


def first_broken_rule(rules: Sequence[Rule]) -> Column:
    """The reason of the first broken rule, or null when all rules hold."""
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return reason


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Return (passed rows unchanged, rejected rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", first_broken_rule(rules))
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return passed, rejected


def validate_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Review records: null user or business, stars outside 1-5, bad date."""
    return split_by_rules(reviews, review_rules())


def validate_businesses(businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Businesses: stars not a half star in [1, 5], bad count, no state or city."""
    return split_by_rules(businesses, business_rules())


def validate_reviewers(reviewers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users: bad review count, unparseable sign-up time, average outside [0, 5]."""
    return split_by_rules(reviewers, reviewer_rules())
