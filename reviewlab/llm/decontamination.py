"""Benchmark passages in training text, found through a positional inverted index.

1. Each window of a benchmark item is looked up by its rarest words alone. The index stores where
   the documents have these words: one posting of document and position per occurrence.
2. A posting's offset is its position less the word's place in the item. The words of a copied
   passage share one offset, those of a changed one nearly do. So the postings are intersected
   by document, item and offset, and only places that two words point to are looked at.
3. There the item's windows are compared with the document's own words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.sources.staging import stage_table

WINDOW = 10
NEAR_SHARE = 0.8
RARE_WORDS = 3  # words that each window is looked up by; any two of them find it
SLACK = 4  # how far words of a changed passage may have moved against each other
# Anchors are broadcast; a larger benchmark is searched in several passes of at most this many.
ANCHORS_PER_PASS = 100_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _pieces(text: Column) -> Column:
    """Words in order: runs of ASCII letters and digits and all other non-ASCII characters.

    A text that begins or ends with a separator has an empty piece there.
    """
    return F.split(text, _SEPARATORS)


def _fold(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    pieces = _pieces(text)
    ends = ((F.element_at(pieces, 1) == "").cast("int")
            + ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("int"))
    return F.coalesce(F.size(pieces) - ends, F.lit(0)).cast("long")


def _postings(docs: DataFrame) -> DataFrame:
    """One row per word. The term is lower-cased in full, so it finds every spelling of a word
    that is equal after lower-casing A-Z; the confirmation compares the exact form."""
    # The outer form spares a second split of every text, made only to skip empty arrays.
    return (docs.select("doc_id", F.posexplode_outer(_pieces(F.col("text"))).alias("at", "word"))
            .select("doc_id", "at", F.lower("word").alias("term")))


def item_windows(spark: SparkSession, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Items that have words, once each: entry (a number), item_id, words, need.

    ``need`` words in a row are a leak: a window, or the whole of a shorter item.
    """
    words = F.array_remove(_pieces(_fold(F.col("text"))), "")
    items = items.select("item_id", words.alias("words")).where(F.size("words") > 0).dropDuplicates()
    return stage_table(spark, items.select(F.monotonically_increasing_id().alias("entry"), "item_id", "words",
                                           F.least(F.size("words"), F.lit(window)).alias("need")), "benchmark-items")


def rare_words(spark: SparkSession, docs: DataFrame, items: DataFrame, each: int = RARE_WORDS) -> DataFrame:
    """Places in the items to search from: the ``each`` rarest words of every window.

    Columns: entry, need, term, place. Words that no document has are passed over, as a
    window with such a word can only be met nearby.
    """
    places = items.select("entry", "need", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    places = places.withColumn("term", F.lower("word"))
    terms = stage_table(spark, places.select("term").distinct(), "benchmark-terms")
    counts = None
    for part in _parts(terms, "term"):
        found = (_postings(docs).select("term").join(F.broadcast(part), "term")
                 .groupBy("term").agg(F.count("*").alias("n")))
        counts = found if counts is None else counts.union(found)
    counts = stage_table(spark, counts, "term-counts")

    starts = F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - F.col("need") + 1),
                                  F.least("place", F.col("size") - F.col("need"))))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "place", "term"))), 1, each)
    chosen = (places.join(counts, "term").withColumn("start", starts)
              .groupBy("entry", "need", "start").agg(rarest.alias("rarest"))
              .select("entry", "need", F.explode("rarest").alias("word"))
              .select("entry", "need", "word.term", "word.place").distinct())
    return stage_table(spark, chosen, "rare-words")


def _parts(table: DataFrame, key: str) -> list[DataFrame]:
    """The table in parts small enough to broadcast; one part for nearly every benchmark."""
    n = max(1, math.ceil(table.count() / ANCHORS_PER_PASS))
    return [table if n == 1 else table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i)
            for i in range(n)]


def build_index(spark: SparkSession, docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the postings of ``terms``: term, doc_id and at, the position from 0."""
    index = None
    for part in _parts(terms.select("term").distinct(), "term"):
        rows = _postings(docs).select("term", "doc_id", "at").join(F.broadcast(part), "term")
        index = rows if index is None else index.union(rows)
    return stage_table(spark, index, "postings")


def intersect_postings(index: DataFrame, rare: DataFrame) -> DataFrame:
    """Places in documents that two rare words of an item point to.

    Columns: doc_id, entry, need, the range of their offsets (low, high) and of their places in the
    item (head, tail). Offsets up to ``SLACK`` apart meet, as each counts for two overlapping ranges,
    so a place can be there twice. The rows are dealt by doc_id.
    """
    met = None
    for part in _parts(rare, "term"):
        rows = index.join(F.broadcast(part), "term").select(
            "doc_id", "entry", "need", "place", (F.col("at") - F.col("place")).alias("offset"))
        met = rows if met is None else met.union(rows)
    span = F.floor(F.col("offset") / SLACK)
    # A word alone is enough for an item of one word. Two words of one window are less than a
    # window apart, unless a third one widens the range.
    near = (F.col("tail") > F.col("head")) & ((F.col("tail") - F.col("head") < F.col("need")) | (F.col("n") > 2))
    # Dealt by document before the ranges double them; nothing after this moves them again.
    return (met.repartition("doc_id").withColumn("span", F.explode(F.array(span - 1, span)))
            .groupBy("doc_id", "entry", "need", "span")
            .agg(F.min("offset").alias("low"), F.max("offset").alias("high"),
                 F.min("place").alias("head"), F.max("place").alias("tail"), F.count("*").alias("n"))
            .where((F.col("need") == 1) | near)
            .select("doc_id", "entry", "need", "low", "high", "head", "tail"))


def find_passages(spark: SparkSession, docs: DataFrame, items: DataFrame, places: DataFrame,
                  near_share: float = NEAR_SHARE) -> DataFrame:
    """Compare the items with the documents at ``places``: doc_id, item_id, need, starts.

    ``starts`` are the positions where ``need`` words in a row equal a window of the item. It is empty for
    proximity matches: there at least ``near_share`` of a window's different words occur in any order.
    """
    places = places.groupBy("doc_id").agg(
        F.collect_set(F.struct("entry", "need", "low", "high", "head", "tail")).alias("places"))
    begin = F.greatest(F.col("low") + F.col("head") - F.col("need") + 1, F.lit(0))
    there = F.slice("pieces", F.col("begin") + 1, F.col("high") + F.col("tail") + F.col("need") - F.col("begin"))
    rows = (docs.join(places, "doc_id").select("doc_id", _pieces(F.col("text")).alias("pieces"), "places")
            .select("doc_id", "pieces", F.explode("places").alias("p")).select("doc_id", "pieces", "p.*")
            .withColumn("begin", begin)
            .select("doc_id", "entry", "low", "high", "head", "tail", "begin",
                    F.split(_fold(F.array_join(there, " ")), " ").alias("there"))
            .join(items, "entry"))

    need, width = F.col("need"), F.col("high") - F.col("low")
    windows = F.sequence(F.greatest(F.col("head") - need + 1, F.lit(0)), F.least("tail", F.size("words") - need))

    def words_at(position: Column, n: Column) -> Column:
        return F.slice("there", F.greatest(position - F.col("begin"), F.lit(0)) + 1, n)

    def window_at(start: Column) -> Column:
        return F.slice("words", start + 1, need)

    def copies(offset: Column) -> Column:
        same = F.filter(windows, lambda s: (offset + s >= F.col("begin")) & (words_at(offset + s, need) == window_at(s)))
        return F.transform(same, lambda s: offset + s)

    def resembles(start: Column) -> Column:
        wanted = F.array_distinct(window_at(start))
        return F.size(F.array_intersect(wanted, words_at(F.col("low") + start, need + width))) >= near_share * F.size(wanted)

    starts = F.flatten(F.transform(F.sequence("low", "high"), copies))
    rows = rows.withColumn("starts", starts).where((F.size("starts") > 0) | F.exists(windows, resembles))
    return stage_table(spark, rows.select("doc_id", "item_id", "need", "starts"), "passages")


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame,
                  window: int = WINDOW) -> DataFrame:
    """One row per document with the benchmark words it holds.

    A document word is hit when it lies in a run of ``window`` words that an item has too;
    a shorter item must occur whole. Columns: doc_id, n_words, n_hit, n_items (items with such
    runs), items_sha256 (of their ids, sorted as strings and joined by commas),
    contaminated, n_near_items (items met only by proximity). Null and empty texts have no
    words; items without words match nothing; repeated items count once; an empty table of
    items leaves every document clean. Other columns are ignored. doc_id is taken as unique.
    """
    docs = docs.select("doc_id", "text")
    items = item_windows(spark, items.select("item_id", "text"), window)
    rare = rare_words(spark, docs, items)
    places = intersect_postings(build_index(spark, docs, rare), rare)
    passages = find_passages(spark, docs, items, places).withColumn("exact", F.size("starts") > 0)

    spans = (passages.select("doc_id", "need", F.explode("starts").alias("first"))
             .groupBy("doc_id", "first").agg((F.col("first") + F.max("need") - 1).alias("last")))
    reached = F.expr("max(last) OVER (PARTITION BY doc_id ORDER BY first "
                     "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    new = F.col("last") - F.greatest(F.col("first") - 1, F.coalesce("reached", F.lit(-1)))
    hits = (spans.withColumn("reached", reached).groupBy("doc_id")
            .agg(F.sum(F.greatest(new, F.lit(0))).cast("long").alias("n_hit")))
    ids = F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string"))))
    met = (passages.groupBy("doc_id", "item_id").agg(F.max("exact").alias("exact"))
           .groupBy("doc_id").agg(ids.alias("items"),
                                  F.count_if(~F.col("exact")).alias("n_near_items")))
    none = F.array().cast("array<string>")
    return (docs.select("doc_id", word_count(F.col("text")).alias("n_words"))
            .join(hits, "doc_id", "left").join(met, "doc_id", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", none))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"),
                    F.coalesce("n_near_items", F.lit(0).cast("long")).alias("n_near_items")))
