"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reviewlab.sources.staging import stage_table


def _nearest_minimum(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest node among each node and its neighbours, as a written table.

    Written first, so that the join that follows shuffles both of its sides and
    adaptive execution can split the many links of a popular node.
    """
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return stage_table(spark, lowest, "lowest-neighbour")


def _digest(links: DataFrame) -> Row:
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then every node and its smaller
    neighbours do so. Each keeps the components and makes the trees flatter, so
    the number of passes grows with the logarithm of the longest path. No
    group of links is ever gathered in one place. A self-link keeps a node that
    has no other; an empty table gives an empty result.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage_table(spark, links, "links")
    before = _digest(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = _nearest_minimum(spark, both)
        larger = (both.where("b > a").join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        loops = links.where("a = b")
        down = stage_table(spark, larger.union(loops).distinct(), "links")
        lowest = _nearest_minimum(spark, down)
        smaller = (down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .union(lowest.select("a", F.col("low").alias("b"))))
        links = stage_table(spark, smaller.where("a != b").union(loops).distinct(), "links")
        state = _digest(links)
        if state == before:
            break
        before = state
    return (links.union(links.select("b", "b"))
            .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
