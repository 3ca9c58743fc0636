"""How restaurants' ratings and users' habits change: eras, bursts and rings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators.components import connected_components
from reviewlab.operators.numbering import number_rows
from reviewlab.sources.staging import stage_table

MIN_FACTS, MIN_GAIN = 10, 10.0


def cut_points(counts: np.ndarray, sums: np.ndarray, min_facts: int = MIN_FACTS,
               min_gain: float = MIN_GAIN) -> list[int]:
    """Places at which a series of daily totals (reviews and sum of stars) is cut into eras.

    A stretch is cut where the two sides' means differ most for their sizes, if the gain is large enough and each
    side keeps ``min_facts`` reviews; both parts are then treated likewise.
    """
    n, s = (np.concatenate(([0], np.cumsum(x))) for x in (counts, sums))
    cuts, waiting = [0], [(0, len(counts))]
    while waiting:
        start, end = waiting.pop()
        at = np.arange(start + 1, end)
        a, b = n[at] - n[start], n[end] - n[at]
        at, a, b = (x[(a >= min_facts) & (b >= min_facts)] for x in (at, a, b))
        if not len(at):
            continue
        difference = (s[at] - s[start]) / a - (s[end] - s[at]) / b
        gains = np.round(a * b / (a + b) * difference**2, 6)
        best = int(np.argmax(gains))
        if gains[best] >= min_gain:
            cuts.append(int(at[best]))
            waiting += [(start, int(at[best])), (int(at[best]), end)]
    return sorted(cuts)


def rating_eras(facts: DataFrame) -> DataFrame:
    """Stretches of each restaurant's history between lasting shifts of its ratings.

    ``facts`` has business_id, day and stars, one row per review. They are summed per day first, so a
    restaurant with very many reviews is one row a day when its history is looked at as a whole.
    """
    daily = (facts.where("day IS NOT NULL AND stars IS NOT NULL").groupBy("business_id", "day")
             .agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars")))
    result = "business_id string, started_on date, ended_on date, reviews long, average_stars double"

    def divide(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        counts, sums = table.column("reviews").to_numpy(), table.column("stars").to_numpy()
        first = np.array(cut_points(counts, sums))
        last = np.append(first[1:], len(counts)) - 1
        reviews = np.add.reduceat(counts, first)
        return pa.table([table.column("business_id").take(first), table.column("day").take(first),
                         table.column("day").take(last), reviews, np.add.reduceat(sums, first) / reviews],
                        ["business_id", "started_on", "ended_on", "reviews", "average_stars"])

    return daily.groupBy("business_id").applyInArrow(divide, result)


def reviewing_bursts(reviews: DataFrame, pause: str = "24 hours") -> DataFrame:
    """Each user's reviews in stretches without a break of more than ``pause``.

    ``reviews`` has user_id, business_id, stars and written_at. Session windows merge what belongs
    together on each task first, so a very active user is not gathered as single reviews.
    """
    known = reviews.where("user_id IS NOT NULL AND written_at IS NOT NULL")
    burst = F.session_window("written_at", pause)
    return (known.groupBy("user_id", burst)
            .agg(F.min("written_at").alias("started_at"), F.max("written_at").alias("ended_at"),
                 F.count("*").alias("reviews"), F.size(F.collect_set("business_id")).cast("long").alias("businesses"),
                 F.avg("stars").alias("average_stars"))
            .drop("session_window"))


def review_rings(spark: SparkSession, reviews: DataFrame, min_common: int = 3) -> DataFrame:
    """Groups of users who reviewed the same businesses in the same weeks.

    ``reviews`` has user_id, business_id and day. A visit is a business and a week. Two users are
    linked if they have ``min_common`` visits in common and these are at least half of all visits of both; links
    connect users to rings. Columns: user_id, ring (its smallest user_id), members, visits.

    The join is exact, and meets popular businesses last. Of two linked users, each has at
    least half of its visits in common with the other, so both have a common one among the rarer half of
    their own. Only these meet, and only between users whose numbers of visits allow a link.
    """
    week = F.date_trunc("week", F.col("day").cast("timestamp")).cast("date")
    visits = (reviews.where("user_id IS NOT NULL AND day IS NOT NULL")
              .select("user_id", F.xxhash64("business_id", week).alias("visit")).distinct())
    visits = stage_table(spark, visits, "visits")
    seen = visits.groupBy("visit").agg(F.count("*").alias("users")).where("users > 1")
    totals = visits.groupBy("user_id").agg(F.count("*").alias("visits")).where(F.col("visits") >= min_common)
    totals = stage_table(spark, totals, "visit-totals")

    needed = F.greatest(F.lit(min_common), F.ceil(F.col("visits") / 2))
    shared = number_rows(spark, visits.join(seen, "visit").join(totals, "user_id"), ["user_id"],
                         ["users", "visit"], "number")
    # A visit that nobody shares takes a place in the order, too, ahead of all others.
    alone = totals.join(shared.groupBy("user_id").count(), "user_id").select(
        "user_id", (F.col("visits") - F.col("count")).alias("alone"))
    rare = (shared.join(alone, "user_id")
            .where(F.col("alone") + F.col("number") <= F.col("visits") - needed + 1)
            .select("visit", "user_id", "visits"))
    rare = stage_table(spark, rare, "rare-visits")
    other = rare.select("visit", F.col("user_id").alias("other_id"), F.col("visits").alias("other_visits"))
    pairs = (rare.join(other, "visit")
             .where("user_id < other_id AND visits <= 2 * other_visits AND other_visits <= 2 * visits")
             .select("user_id", "other_id", "visits", "other_visits").distinct())
    pairs = stage_table(spark, pairs, "possible-links")

    theirs = visits.withColumnRenamed("user_id", "other_id")
    common = (pairs.join(visits, "user_id").join(theirs, ["other_id", "visit"])
              .groupBy("user_id", "other_id", "visits", "other_visits").agg(F.count("*").alias("common")))
    links = common.where((F.col("common") >= min_common)
                         & (2 * F.col("common") >= F.col("visits") + F.col("other_visits") - F.col("common")))
    rings = stage_table(spark, connected_components(
        spark, links.select(F.col("user_id").alias("a"), F.col("other_id").alias("b"))), "rings")
    members = rings.groupBy("component").agg(F.count("*").alias("members"))
    return (rings.join(members, "component").join(totals, F.col("node") == F.col("user_id"))
            .select("user_id", F.col("component").alias("ring"), "members", "visits"))
