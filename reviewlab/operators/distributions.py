"""Shares of users and reviews per band, and approximate length quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def banded_shares(df: DataFrame, bands: Sequence[tuple[str, Column]]) -> DataFrame:
    """Count rows per band and their percentage of all rows.

    One global aggregation computes every band's count and the total in a
    single scan (partial aggregation per task, a one-row merge), then the
    counts are unpivoted into one row per band in the given order. Empty
    bands give 0; rows in no band still count in the total; an empty input
    gives null percentages.
    """
    aggs = [F.count(F.when(cond, F.lit(1))).alias(f"_b{i}") for i, (_, cond) in enumerate(bands)]
    totals = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("_ordinal"), F.lit(label).alias("bucket"),
                              F.col(f"_b{i}").alias("count"))
                     for i, (label, _) in enumerate(bands)])
    return (totals.select("_total", F.inline(rows))
            .select("_ordinal", "bucket", "count",
                    (F.try_divide(F.col("count"), F.col("_total")) * 100.0).alias("percentage"))
            .orderBy("_ordinal").drop("_ordinal"))


def _num(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def activity_bands(edges: Sequence[float]) -> list[tuple[str, Column]]:
    """Left-closed bands of review_count: <e0, [e0,e1) ... >= e_last."""
    rc = F.col("review_count")
    bands = [(f"Less than {_num(edges[0])}", rc < edges[0])]
    for lo, hi in zip(edges, edges[1:]):
        bands.append((f"Between {_num(lo)} and {_num(hi)}", (rc >= lo) & (rc < hi)))
    bands.append((f"More than {_num(edges[-1])}", rc >= edges[-1]))
    return bands


def rating_bands(edges: Sequence[float]) -> list[tuple[str, Column]]:
    """Right-closed bands of stars: <= e0, (e0, e1] ... (e_{n-1}, e_n]."""
    s = F.col("stars")
    bands = [(f"Rating <= {_num(edges[0])}", s <= edges[0])]
    for lo, hi in zip(edges, edges[1:]):
        bands.append((f"Rating <= {_num(hi)} and >{_num(lo)}", (s > lo) & (s <= hi)))
    return bands


def user_activity_histogram(reviewers: DataFrame,
                            edges: Sequence[float] = (10, 20, 30, 40, 50)) -> DataFrame:
    """Share of users per band of review activity."""
    return banded_shares(reviewers.select("review_count"), activity_bands(edges))


def rating_histogram(current: DataFrame, edges: Sequence[float] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Share of current reviews per star band."""
    return banded_shares(current.select("stars"), rating_bands(edges))


def approx_review_length_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of text length per star rating.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    cost per group is bounded however many reviews a rating has; its rank
    error is at most 1 / accuracy of the group size.
    """
    q = F.percentile_approx("length_of_review_text", [0.5, 0.9], accuracy)
    return (facts
            .where(F.col("review_star_rating").isNotNull()
                   & F.col("length_of_review_text").isNotNull())
            .groupBy("review_star_rating")
            .agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
            .select("review_star_rating", "reviews",
                    F.col("_q")[0].cast("int").alias("median_length"),
                    F.col("_q")[1].cast("int").alias("p90_length")))
