"""Evaluation jobs over scored rating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.functions.ratings import snap_half_star as _half, snap_whole_star as _whole
from reviewlab.operators import metrics as ops
from reviewlab.sources.tables import load_table


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rating_predictions")


def snap_half_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions with their half-star snap."""
    return ops.with_snapped(_predictions(spark, data_dir), _half)


def snap_whole_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions with their whole-star snap."""
    return ops.with_snapped(_predictions(spark, data_dir), _whole)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """r2 and rmse per model, raw and snapped."""
    return ops.regression_metrics(_predictions(spark, data_dir))


def classification_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 per model."""
    return ops.classification_f1(_predictions(spark, data_dir))


def half_star_range_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.half_star_range_accuracy(_predictions(spark, data_dir))


def whole_star_range_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.whole_star_range_accuracy(_predictions(spark, data_dir))


# --- Reference SQL (DuckDB) --------------------------------------------------

_HALF = ("CASE WHEN round(prediction * 2) / 2 < 0 THEN 0e0 WHEN round(prediction * 2) / 2 > 5 "
         "THEN 5e0 ELSE round(prediction * 2) / 2 END")
_CLAMP = "CASE WHEN prediction < 1 THEN 1e0 WHEN prediction > 5 THEN 5e0 ELSE prediction END"
_WHOLE = "round(" + _CLAMP + ")"

SNAP_HALF_STAR_SQL = ("SELECT model, review_id, label, prediction, " + _HALF
                      + " AS snapped FROM rating_predictions")

SNAP_WHOLE_STAR_SQL = ("SELECT model, review_id, label, prediction, " + _WHOLE
                       + " AS snapped FROM rating_predictions")

REGRESSION_METRICS_SQL = """
WITH s AS (
  SELECT model, label, prediction,
         CASE WHEN model = 'gbt_pair' THEN """ + _WHOLE + """ ELSE """ + _HALF + """ END AS snapped
  FROM rating_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL),
m AS (SELECT model, avg(label) AS ybar FROM s GROUP BY model)
SELECT s.model, count(*) AS rows,
  1 - sum((prediction - label) ^ 2) / nullif(sum((label - ybar) ^ 2), 0) AS r2,
  sqrt(avg((prediction - label) ^ 2)) AS rmse,
  1 - sum((snapped - label) ^ 2) / nullif(sum((label - ybar) ^ 2), 0) AS r2_snapped,
  sqrt(avg((snapped - label) ^ 2)) AS rmse_snapped
FROM s JOIN m ON s.model = m.model GROUP BY s.model
"""

CLASSIFICATION_F1_SQL = """
WITH s AS (
  SELECT model, label,
         CASE WHEN model = 'mlp_review' THEN prediction ELSE """ + _WHOLE + """ END AS c
  FROM rating_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL),
classes AS (SELECT DISTINCT model, label AS k FROM s),
per AS (
  SELECT cl.model, cl.k,
         (SELECT count(*) FROM s WHERE s.model = cl.model AND s.label = cl.k) AS labelled,
         (SELECT count(*) FROM s WHERE s.model = cl.model AND s.c = cl.k) AS predicted,
         (SELECT count(*) FROM s WHERE s.model = cl.model AND s.label = cl.k AND s.c = cl.k) AS hit
  FROM classes cl),
f AS (
  SELECT model, labelled,
         CASE WHEN predicted = 0 THEN 0e0 ELSE hit / predicted END AS p,
         hit / labelled AS r
  FROM per)
SELECT model, CAST(sum(labelled) AS BIGINT) AS rows,
       sum(labelled * CASE WHEN p + r = 0 THEN 0e0 ELSE 2 * p * r / (p + r) END) / sum(labelled) AS f1
FROM f GROUP BY model
"""

_Q = "CASE WHEN prediction < 1 THEN 1e0 WHEN prediction > 5 THEN 5e0 ELSE prediction END"

HALF_STAR_RANGE_ACCURACY_SQL = """
SELECT model, count(*) AS rows,
  avg(CASE WHEN label = floor(2 * (""" + _Q + """)) / 2 OR label = ceil(2 * (""" + _Q + """)) / 2
      THEN 1e0 ELSE 0e0 END) AS accuracy
FROM rating_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY model
"""

WHOLE_STAR_RANGE_ACCURACY_SQL = """
SELECT model, count(*) AS rows,
  avg(CASE WHEN label = floor(""" + _Q + """) OR label = ceil(""" + _Q + """)
      THEN 1e0 ELSE 0e0 END) AS accuracy
FROM rating_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY model
"""
