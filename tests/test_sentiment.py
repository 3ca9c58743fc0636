"""Sentiment rules: required laws on small texts built here, and lookups that
stay exact with a large lexicon."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlab.functions.sentiment import lexicon_map, lexicon_scores, lookup, review_scores
from reviewlab.plans.sentiment import sentiment_without_lexicon
from reviewlab.sources.opinion_words import opinion_lexicon
from reviewlab.sources.tables import load_lexicon, load_table
from tests.conftest import data_dir

# made-up review snippets for this test
TEXTS = ["good", "not good", "very good", "good!", "it was GOOD", "it was good",
         "Good view but TERRIBLE food.", 'Came at noon.\nA "good", quick lunch.', "",
         None, "nothing to see here", "NOT GOOD AT ALL", "Café 😀 was AMAZING!!!"]


def _scores(spark, rule):
    lexicon = load_table(spark, data_dir("sf0.001"), "lexicon")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    rows = rule(df, "text", lexicon).orderBy("i").collect()
    return {TEXTS[r.i]: (r.polarity, r.subjectivity) for r in rows}


def test_review_rule_laws(spark):
    s = _scores(spark, review_scores)
    pol = {k: v[0] for k, v in s.items()}
    assert pol["good"] > 0 > pol["not good"]
    for stronger in ("very good", "good!", "it was GOOD"):
        assert pol[stronger] > pol["it was good"]
    assert pol["Good view but TERRIBLE food."] < 0
    assert pol['Came at noon.\nA "good", quick lunch.'] > 0
    assert s[""] == (0.0, 0.0) and s["nothing to see here"] == (0.0, 0.0)
    assert s[None] == (None, None)
    for p, q in s.values():
        if p is not None:
            assert -1 <= p <= 1 and 0 <= q <= 1


def test_plain_rule_values(spark):
    s = _scores(spark, lexicon_scores)
    good = 1.98  # the lexicon's valence of "good"
    assert abs(s["good"][0] - good / (good * good + 15) ** 0.5) < 1e-12
    neg = -0.5 * good
    assert abs(s["not good"][0] - neg / (neg * neg + 15) ** 0.5) < 1e-12
    assert s["it was GOOD"] == s["it was good"]


def test_distance_of_boosters_and_negations_counts_all_words(spark):
    """Made-up terms and texts: words outside the lexicon are not folded, but still count as distance."""
    lexicon = spark.createDataFrame(
        [("good", 2.0, 0.5, "word"), ("flat", None, None, "word"), ("very", 0.5, None, "booster"),
         ("quite", None, None, "booster"), ("not", None, None, "negation"), ("but", None, None, "contrast"),
         ("x", 3.0, 1.0, None)], "term string, valence double, subjectivity double, kind string")
    sums = {"very good": 2.5, "very x good": 2.475, "very x x good": 2.45, "very x x x good": 2.0,
            "very very quite good": 2.925, "not x x good": -1.48, "not x x x good": 2.0, "flat": 0.0,
            "good but x good but good": 7.0, "GOOD x": 2.733, "GOOD X": 2.0, "GOOD ⓐ": 2.0, "": 0.0, None: None}
    df = spark.createDataFrame([(text,) for text in sums], "text string")
    scored = review_scores(df, "text", lexicon)
    for row in scored.collect():
        s = sums[row.text]
        assert row.polarity is None if s is None else abs(row.polarity - s / (s * s + 15) ** 0.5) < 1e-12, row
    assert "aggregate(filter(transform(regexp_extract_all(" in scored._jdf.queryExecution().optimizedPlan().toString()


def test_large_lexicon_gives_same_scores(spark):
    """Thousands of extra made-up terms change no score of texts without them."""
    lexicon = load_table(spark, data_dir("sf0.001"), "lexicon")
    filler = (spark.range(20000)
              .select(F.concat(F.lit("zzfiller"), F.col("id").cast("string")).alias("term"),
                      F.lit(1.0).alias("valence"), F.lit(0.5).alias("subjectivity"),
                      F.lit("word").alias("kind")))
    big = lexicon.unionByName(filler)
    reviews = load_table(spark, data_dir("sf0.001"), "reviews").select("review_id", "text")
    small_scores = review_scores(reviews, "text", lexicon).select("review_id", "polarity", "subjectivity")
    big_scores = review_scores(reviews, "text", big).select("review_id", "polarity", "subjectivity")
    assert small_scores.exceptAll(big_scores).count() == 0
    assert big_scores.exceptAll(small_scores).count() == 0


def test_terms_are_found_in_an_array_without_a_scan_of_buckets(spark):
    lexicon = opinion_lexicon(spark)
    held = spark.range(1).select(lexicon_map(lexicon).alias("lex"))
    assert held.schema["lex"].dataType.typeName() == "array"
    found = held.crossJoin(lexicon).select("term", lookup(F.col("lex"), F.col("term")).getField("kind").alias("kind"))
    assert found.exceptAll(lexicon.select("term", "kind")).isEmpty()
    texts = spark.createDataFrame([("good",), (None,)], "text string")
    without = review_scores(texts, "text", lexicon.where("false")).collect()
    assert {(r.text, r.polarity, r.subjectivity) for r in without} == {("good", 0.0, 0.0), (None, None, None)}


def test_own_words_keep_the_laws_and_follow_the_stars(spark):
    texts = ["The food was excellent.", "The food was terrible.", "not good", "good", "very good", "line\n\nterrible",
             "", "nothing here", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    score = {r.text: (r.polarity, r.subjectivity) for r in review_scores(df, "text", opinion_lexicon(spark)).collect()}
    assert score[texts[0]][0] > 0 > score[texts[1]][0] and min(score[texts[0]][1], score[texts[1]][1]) > 0
    assert score["not good"][0] < 0 < score["good"][0] < score["very good"][0] and score["line\n\nterrible"][0] < 0
    assert score[""] == score["nothing here"] == (0.0, 0.0) and score[None] == (None, None)
    stars = load_table(spark, data_dir("sf0.01"), "reviews").select("review_id", "stars").distinct()
    mean = {r.stars: r.p for r in sentiment_without_lexicon(spark, data_dir("sf0.01")).join(stars, "review_id")
            .groupBy("stars").agg(F.avg("polarity").alias("p")).collect()}
    assert mean[5.0] - mean[1.0] > 0.3


def test_folder_without_lexicon_gets_the_own_words(spark, tmp_path):
    own = load_lexicon(spark, str(tmp_path))
    assert own.exceptAll(opinion_lexicon(spark)).count() == 0 < own.count() == own.select("term").distinct().count()
    given = load_lexicon(spark, data_dir("sf0.001"))
    assert given.exceptAll(load_table(spark, data_dir("sf0.001"), "lexicon")).count() == 0
