"""Mixtures of sources by temperature, realised as whole and partial passes over their documents.

A source's weight is its share of all tokens to the power of an exponent between 1
(proportional) and 0 (equal). The exponent is searched for the flattest mixture that stays
within a limit on entropy or on repetition. Each source's token budget is then spent on
permutations of its documents: as many whole passes as fit, and the first part of another.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.sources.staging import stage_table

BLOCK_BITS = 12
GRID = 32  # exponents tried per search step; one step does the work of five bisections


def token_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    words = F.size(F.split(F.trim(text), r"\s+"))
    return F.when(F.coalesce(F.trim(text), F.lit("")) == "", 0).otherwise(words).cast("long")


def _source_key() -> Column:
    """The source as a key that is never null: null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def mixing_exponent(sources: DataFrame, budget: int | None = None,
                    max_repeats: float | None = None, max_entropy: float | None = None) -> float:
    """Smallest exponent in [0, 1] within the limits; 1 if none is.

    ``sources`` has the tokens of each source. ``max_repeats`` bounds how often a source is
    read, ``max_entropy`` the entropy of the weights in nats. Both grow as the exponent falls.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / F.lit(total)
    low, high = 0.0, 1.0
    for _ in range(5):
        step = (high - low) / GRID
        exponents = [low + i * step for i in range(GRID + 1)]
        tried = (sources.select(share.alias("p"))
                 .select("p", F.explode(F.lit(exponents)).alias("x"))
                 .withColumn("w", F.pow("p", "x"))
                 .groupBy("x").agg(F.sum("w").alias("z"), F.sum(F.col("w") * F.log("w")).alias("wl"),
                                   F.max(F.col("w") / F.col("p")).alias("most"),
                                   F.min(F.col("w") / F.col("p")).alias("least"))
                 .orderBy("x").collect())

        def allowed(r) -> bool:
            repeats = r.most / r.least if budget is None else budget / total * r.most / r.z
            entropy = math.log(r.z) - r.wl / r.z
            return ((max_repeats is None or repeats <= max_repeats)
                    and (max_entropy is None or entropy <= max_entropy))

        first = next((i for i, r in enumerate(tried) if allowed(r)), None)
        if first is None:
            return 1.0
        if first == 0:
            return tried[0].x
        low, high = tried[first - 1].x, tried[first].x
    return high


def source_passes(spark: SparkSession, sized: DataFrame, budget: int | None = None,
                  max_repeats: float | None = 2.0, max_entropy: float | None = None,
                  seed: int = 0) -> DataFrame:
    """Per source: key, weight, whole passes, and the hash up to which one more pass goes.

    ``sized`` holds key, doc_id and tokens.
    """
    sources = sized.groupBy("key").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    sources = stage_table(spark, sources, "source-tokens")
    if sources.isEmpty():
        return sources.selectExpr("key", "0D AS weight", "1L AS passes", "0L AS upto")
    exponent = mixing_exponent(sources, budget, max_repeats, max_entropy)
    sums = sources.select("tokens", F.pow("tokens", F.lit(exponent)).alias("w")).agg(
        F.sum("w").alias("z"), F.max(F.col("tokens") / F.col("w")).alias("most")).first()
    spend = budget if budget is not None else sums.z * sums.most
    weight = F.pow("tokens", F.lit(exponent)) / sums.z
    repeats = weight * spend / F.col("tokens")
    passes = F.floor(repeats + 1e-9)
    plan = stage_table(spark, sources.select(
        "key", weight.alias("weight"), passes.alias("passes"),
        (F.greatest(repeats - passes, F.lit(0.0)) * F.col("tokens")).alias("rest")), "source-plan")

    # The last pass ends in one block of the permutation; only that block is summed row by row.
    drawn = (sized.join(plan, "key").withColumn("place", pass_place(F.col("passes"), seed))
             .select("key", "place", "tokens", "rest")
             .withColumn("block", F.shiftright("place", 64 - BLOCK_BITS)))
    drawn = stage_table(spark, drawn, "last-pass")
    upto_block = Window.partitionBy("key").orderBy("block")
    blocks = (drawn.groupBy("key", "block").agg(F.sum("tokens").alias("tokens"),
                                                F.max("rest").alias("rest"))
              .withColumn("upto", F.sum("tokens").over(upto_block))
              .where("upto > rest AND upto - tokens <= rest")
              .groupBy("key").agg(F.min("block").alias("block"),
                                  F.min(F.col("upto") - F.col("tokens")).alias("before")))
    blocks = stage_table(spark, blocks, "last-blocks")
    upto_row = Window.partitionBy("key").orderBy("place")
    ends = (drawn.join(blocks, ["key", "block"])
            .withColumn("spent", F.col("before") + F.sum("tokens").over(upto_row))
            .where("spent > rest").groupBy("key").agg(F.min("place").alias("upto")))
    return stage_table(spark, plan.join(ends, "key", "left")
                       .select("key", "weight", "passes", F.coalesce("upto", F.lit(-(1 << 63)))
                               .alias("upto")), "source-passes")


def pass_place(number: Column, seed: int) -> Column:
    """Place of a document in the given pass: its leading bits are the block."""
    return F.xxhash64(F.lit(seed), number.cast("long"), F.col("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, budget: int | None = None,
                max_repeats: float | None = 2.0, max_entropy: float | None = None,
                seed: int = 0) -> DataFrame:
    """The documents as often as the mixture reads them, with ``pass`` (from 0) and ``place``.

    Sorting by ``pass`` and ``place`` gives the permutations; equal ids share a place. Without
    a ``budget`` (in tokens) every source is read at least once in full, so that no document
    is lost, and small ones up to ``max_repeats`` times. A partial pass stops before the
    document that would exceed the source's budget. A null source is a source of its own; a
    source without any words is read once. Existing columns of these names are replaced.
    """
    docs = docs.drop("pass", "place")
    sized = stage_table(spark, docs.select(_source_key().alias("key"), "doc_id",
                                           token_count(F.col("text")).alias("tokens")), "doc-tokens")
    plan = source_passes(spark, sized, budget, max_repeats, max_entropy, seed)
    plan = plan.select(F.col("key").alias("_key"), F.col("passes").alias("_passes"),
                       F.col("upto").alias("_upto"))
    whole = F.coalesce("_passes", F.lit(1))
    count = whole + (pass_place(whole, seed) < F.coalesce("_upto", F.lit(-(1 << 63)))).cast("int")
    return (docs.withColumn("_key", _source_key()).join(plan, "_key", "left")
            .withColumn("pass", F.explode(F.filter(F.sequence(F.lit(0).cast("long"), count),
                                                   lambda i: i < count)))
            .withColumn("place", pass_place(F.col("pass"), seed))
            .drop("_key", "_passes", "_upto"))
