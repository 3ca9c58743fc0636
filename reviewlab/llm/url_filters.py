"""Captures of web pages judged by the filter lists in force when each page was fetched.

List entries are dated additions and removals of a host or of a path below a host. They
become validity intervals, and every capture is joined to the entries that cover its URL
and were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.sources.staging import stage_table


def url_location(url: Column) -> Column:
    """``host/path`` in the form that entries use: host in lower case without user and port,
    path without query, fragment and closing slash. Null if there is no host."""
    # The scheme is optional, so that a list entry such as example.com/ads is read alike.
    parts = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?(?:[^/?#@\s]*@)?([^/?#:\s]+)(?::\d*)?([^?#\s]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"\.+$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), "/+$", "")
    return F.when(host != "", F.concat(host, path))


def covering_patterns(location: Column) -> Column:
    """Every entry that could cover a location: its host and the hosts above it, each alone,
    and its host followed by each leading part of the path."""
    host = F.substring_index(location, "/", 1)
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split(location, "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.array_union(hosts, paths)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, since, until) from entries (list_name, pattern, action, dated).

    An ``add`` holds until the next entry for the pattern on that list, or for good (until is
    null). Entries of the same moment count as one, in which ``remove`` prevails. Entries without
    a date, a pattern or a known action are left out.
    """
    dated = (entries.select("list_name", url_location(F.col("pattern")).alias("pattern"),
                            F.lower("action").alias("action"), "dated")
             .where("pattern IS NOT NULL AND dated IS NOT NULL AND action IN ('add', 'remove')")
             .groupBy("list_name", "pattern", "dated").agg(F.max("action").alias("action")))
    following = F.lead("dated").over(Window.partitionBy("list_name", "pattern").orderBy("dated"))
    return (dated.withColumn("until", following).where("action = 'add'")
            .select("list_name", "pattern", F.col("dated").alias("since"), "until"))


def filter_captures(spark: SparkSession, captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture: page_id, url, fetched_at, blocked, lists (sorted names).

    A capture without a readable URL or fetch time is covered by nothing. An entry is active
    from its date on, up to but without the date that ends it. Repeated captures are judged once
    and each keep their row; other columns are ignored.
    """
    # Written first: the join then shuffles both sides, and a popular host's captures can be split.
    intervals = stage_table(spark, validity_intervals(entries), "list-intervals")
    captures = captures.select("page_id", "url", "fetched_at")
    patterns = F.explode(covering_patterns(url_location(F.col("url"))))
    met = (captures.where("fetched_at IS NOT NULL")
           .select("url", "fetched_at", patterns.alias("pattern"))
           .join(intervals, "pattern")
           .where("since <= fetched_at AND (until IS NULL OR fetched_at < until)")
           .groupBy("url", "fetched_at")
           .agg(F.array_sort(F.collect_set("list_name")).alias("lists")))
    met = stage_table(spark, met, "covered-captures")
    return (captures.join(met, ["url", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
                    F.coalesce("lists", F.array().cast("array<string>")).alias("lists")))
