"""Sentiment tables of reviews and review facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlab.functions.sentiment import ReviewRule, lexicon_scores, review_scores


def lexicon_sentiment(current: DataFrame, lexicon: DataFrame, alpha: float = 15.0) -> DataFrame:
    """Polarity and subjectivity of every review by the plain lexicon rule."""
    return lexicon_scores(current.select("review_id", "text"), "text", lexicon, alpha) \
        .select("review_id", "polarity", "subjectivity")


def review_sentiments(facts: DataFrame, lexicon: DataFrame, rule: ReviewRule = ReviewRule()) -> DataFrame:
    """The sentiments table: one row per fact with both scores."""
    base = facts.select("review_id", "user_id", "review_text", "length_of_review_text")
    return review_scores(base, "review_text", lexicon, rule)


def attach_sentiments(facts: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Facts with the scores of a stored sentiments table, instead of scoring them again."""
    return facts.join(sentiments.select("review_id", "polarity", "subjectivity"), "review_id")


def with_sentiment(facts: DataFrame, lexicon: DataFrame, rule: ReviewRule = ReviewRule()) -> DataFrame:
    """Facts with polarity and subjectivity appended.

    Scoring is row-local, so attaching the sentiments table by review_id is
    the same as computing the scores on the fact rows themselves; this avoids
    a join of two review-sized tables.
    """
    return review_scores(facts, "review_text", lexicon, rule)
