"""Sentiment jobs: plain lexicon scores and the sentiments table of facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.functions.sentiment import ReviewRule, review_scores
from reviewlab.operators import sentiment as ops
from reviewlab.plans.base import CURRENT_REVIEWS_CTE, current_reviews_of, facts_of
from reviewlab.sources.opinion_words import opinion_lexicon
from reviewlab.sources.tables import load_lexicon


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current review's polarity and subjectivity by the plain rule."""
    return ops.lexicon_sentiment(current_reviews_of(spark, data_dir),
                                 load_lexicon(spark, data_dir))


def review_sentiments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The sentiments table of the review facts."""
    df = ops.review_sentiments(facts_of(spark, data_dir), load_lexicon(spark, data_dir))
    if out:
        df.write.mode("overwrite").parquet(out)
    return df


def review_sentiments_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current review's scores by the richer rule, with plain mean subjectivity."""
    current = current_reviews_of(spark, data_dir).select("review_id", "text")
    scored = review_scores(current, "text", load_lexicon(spark, data_dir),
                           ReviewRule(boosted_subjectivity=False))
    return scored.select("review_id", "polarity", "subjectivity")


def sentiment_without_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current review's scores by the richer rule and the library's own opinion words."""
    current = current_reviews_of(spark, data_dir).select("review_id", "text")
    return review_scores(current, "text", opinion_lexicon(spark)).select("review_id", "polarity", "subjectivity")


# --- Reference SQL (DuckDB) --------------------------------------------------

# Tokens with their 1-based positions, looked up in the lexicon; a word is
# negated when a negation sits in the three positions before it.
LEXICON_SENTIMENT_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
split AS (
  SELECT review_id, regexp_extract_all(text, '[\\p{L}'']+') AS toks FROM current_reviews),
tokens AS (
  SELECT review_id, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos FROM split),
looked AS (
  SELECT t.review_id, t.pos, l.kind, l.valence, l.subjectivity
  FROM tokens t LEFT JOIN lexicon l ON l.term = lower(t.tok)),
marked AS (
  SELECT *, max(CASE WHEN kind = 'negation' THEN 1 ELSE 0 END) OVER (
           PARTITION BY review_id ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negated
  FROM looked),
sums AS (
  SELECT review_id,
         coalesce(sum(valence * CASE WHEN negated = 1 THEN -0.5 ELSE 1 END), 0) AS s,
         coalesce(avg(subjectivity), 0) AS subj
  FROM marked WHERE kind = 'word' GROUP BY review_id)
SELECT r.review_id,
       CASE WHEN r.text IS NULL THEN NULL
            ELSE coalesce(s.s / sqrt(s.s * s.s + 15), 0e0) END AS polarity,
       CASE WHEN r.text IS NULL THEN NULL ELSE coalesce(s.subj, 0e0) END AS subjectivity
FROM current_reviews r LEFT JOIN sums s ON s.review_id = r.review_id
"""

# Boosters and negations are looked up one, two and three tokens back.
REVIEW_SENTIMENTS_EXACT_SQL = "WITH " + CURRENT_REVIEWS_CTE + """,
split AS (
  SELECT review_id, regexp_extract_all(text, '[\\p{L}'']+') AS toks FROM current_reviews),
tokens AS (
  SELECT review_id, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos FROM split),
looked AS (
  SELECT t.*, l.kind, coalesce(l.valence, 0) AS v, l.subjectivity,
         CASE WHEN l.kind = 'booster' THEN coalesce(l.valence, 0) ELSE 0 END AS boost,
         coalesce(l.kind = 'negation', false) AS negates
  FROM tokens t LEFT JOIN lexicon l ON l.term = lower(t.tok)),
placed AS (
  SELECT *, coalesce(lag(boost, 1) OVER w, 0) + 0.95e0 * coalesce(lag(boost, 2) OVER w, 0)
            + 0.9e0 * coalesce(lag(boost, 3) OVER w, 0) AS boosts,
         coalesce(lag(negates, 1) OVER w, false) OR coalesce(lag(negates, 2) OVER w, false)
           OR coalesce(lag(negates, 3) OVER w, false) AS negated,
         min(CASE WHEN kind = 'contrast' THEN pos END) OVER (PARTITION BY review_id) AS turn,
         bool_or(regexp_matches(tok, '\\p{Ll}')) OVER (PARTITION BY review_id) AS mixed
  FROM looked WINDOW w AS (PARTITION BY review_id ORDER BY pos)),
sums AS (
  SELECT review_id, coalesce(avg(subjectivity), 0) AS subj,
         sum((v + sign(v) * (boosts + CASE WHEN mixed AND NOT regexp_matches(tok, '\\p{Ll}')
                                           THEN 0.733e0 ELSE 0 END))
             * CASE WHEN negated THEN -0.74e0 ELSE 1 END
             * CASE WHEN turn IS NULL THEN 1 WHEN pos < turn THEN 0.5e0 ELSE 1.5e0 END) AS total
  FROM placed WHERE kind = 'word' GROUP BY review_id),
marked AS (
  SELECT r.review_id, r.text, coalesce(subj, 0e0) AS subj,
         CASE WHEN abs(total) > 1e-9 THEN total ELSE 0e0 END AS s,
         least(4, length(r.text) - length(replace(r.text, '!', ''))) AS bangs
  FROM current_reviews r LEFT JOIN sums ON sums.review_id = r.review_id),
final AS (SELECT *, s + 0.292e0 * sign(s) * bangs AS t FROM marked)
SELECT review_id, CASE WHEN text IS NOT NULL THEN t / sqrt(t * t + 15) END AS polarity,
       CASE WHEN text IS NOT NULL THEN subj END AS subjectivity
FROM final
"""
