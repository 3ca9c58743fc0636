"""Snapping and evaluation of rating predictions.

Every metric is one grouped aggregation (or two over a confusion table whose
size is bounded by models x classes x classes), so evaluation scales with the
scored rows and never collects predictions on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.ratings import clamp, snap_half_star, snap_whole_star

# Models whose raw output is a class index used as it stands.
CLASSIFIER_MODELS = ("mlp_review",)
# Models predicting a user's rating of a business; they snap to whole stars.
PAIR_MODELS = ("gbt_pair",)


def with_snapped(df: DataFrame, snap: Callable[[Column], Column],
                 prediction: str = "prediction") -> DataFrame:
    """Append ``snapped`` = snap(prediction); other columns unchanged."""
    return df.withColumn("snapped", snap(F.col(prediction)))


def snap_for_model(model: Column, prediction: Column) -> Column:
    """Whole-star snap for pair models, half-star snap for the others."""
    return F.when(model.isin(*PAIR_MODELS), snap_whole_star(prediction)) \
            .otherwise(snap_half_star(prediction))


def _scored(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def regression_aggs(label: Column, prediction: Column, suffix: str = "") -> list[Column]:
    """r2 = 1 - SSE / SST and rmse = sqrt(SSE / n) as aggregate columns.

    SST is n times the population variance of the label (Welford-stable), so
    r2 is null when the label is constant.
    """
    err = (prediction - label) * (prediction - label)
    sse = F.sum(err)
    n = F.count(F.lit(1))
    return [
        (1 - F.try_divide(sse, F.var_pop(label) * n)).alias("r2" + suffix),
        F.sqrt(F.try_divide(sse, n)).alias("rmse" + suffix),
    ]


def regression_metrics(df: DataFrame, by: Sequence[str] = ("model",), label: str = "label",
                       prediction: str = "prediction",
                       snap: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Per group: rows, r2 and rmse of raw and of snapped predictions."""
    scored = _scored(df, label, prediction)
    if snap is None:
        snapped = snap_for_model(F.col("model"), F.col(prediction))
    else:
        snapped = snap(scored)
    scored = scored.withColumn("_snapped", snapped)
    y, p = F.col(label), F.col(prediction)
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 *regression_aggs(y, p),
                 *regression_aggs(y, F.col("_snapped"), "_snapped")))


def predicted_class(model: Column, prediction: Column) -> Column:
    """The class of a prediction: classifiers as they are, regressors snapped
    to a whole star after clamping to [1, 5]."""
    return F.when(model.isin(*CLASSIFIER_MODELS), prediction) \
            .otherwise(snap_whole_star(prediction))


def weighted_f1(df: DataFrame, by: Sequence[str], label: str, predicted: str) -> DataFrame:
    """Support-weighted F1 per group.

    A confusion table (group, label, predicted, n) is aggregated first; each
    cell then contributes to its label class and its predicted class, and a
    second small aggregation gives per-class precision, recall and F1.
    Classes that are only ever predicted carry no weight.
    """
    by = list(by)
    cells = (df.groupBy(*by, F.col(label).alias("_y"), F.col(predicted).alias("_p"))
             .agg(F.count(F.lit(1)).alias("_n")))
    roles = F.array(
        F.struct(F.col("_y").alias("c"), F.col("_n").alias("labelled"),
                 F.when(F.col("_y") == F.col("_p"), F.col("_n")).otherwise(F.lit(0)).alias("hit"),
                 F.lit(0).cast("bigint").alias("predicted")),
        F.struct(F.col("_p").alias("c"), F.lit(0).cast("bigint").alias("labelled"),
                 F.lit(0).cast("bigint").alias("hit"), F.col("_n").alias("predicted")))
    per_class = (cells.select(*by, F.inline(roles))
                 .groupBy(*by, "c")
                 .agg(F.sum("labelled").alias("labelled"), F.sum("hit").alias("hit"),
                      F.sum("predicted").alias("predicted"))
                 .where(F.col("labelled") > 0))
    precision = F.coalesce(F.try_divide(F.col("hit"), F.col("predicted")), F.lit(0.0))
    recall = F.col("hit") / F.col("labelled")
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return (per_class.withColumn("_f1", f1)
            .groupBy(*by)
            .agg(F.sum("labelled").alias("rows"),
                 F.sum(F.col("labelled") * F.col("_f1")).alias("_weighted"))
            .select(*by, "rows", (F.col("_weighted") / F.col("rows")).alias("f1")))


def classification_f1(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support-weighted F1 of each model's predicted star class."""
    scored = _scored(df, label, prediction).withColumn(
        "_class", predicted_class(F.col("model"), F.col(prediction)))
    return weighted_f1(scored, ["model"], label, "_class")


def half_star_bounds(prediction: Column) -> tuple[Column, Column]:
    q = clamp(prediction, 1.0, 5.0)
    return F.floor(q * 2) / 2, F.ceil(q * 2) / 2


def whole_star_bounds(prediction: Column) -> tuple[Column, Column]:
    q = clamp(prediction, 1.0, 5.0)
    return F.floor(q).cast("double"), F.ceil(q).cast("double")


def range_hit(label: Column, bounds: tuple[Column, Column]) -> Column:
    lo, hi = bounds
    return ((label == lo) | (label == hi)).cast("double")


def range_accuracy(df: DataFrame, bounds: Callable[[Column], tuple[Column, Column]],
                   by: Sequence[str] = ("model",), label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Share of rows whose label is one of the two bounds of the clamped
    prediction."""
    scored = _scored(df, label, prediction)
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(range_hit(F.col(label), bounds(F.col(prediction)))).alias("accuracy")))


def half_star_range_accuracy(df: DataFrame, **kw) -> DataFrame:
    return range_accuracy(df, half_star_bounds, **kw)


def whole_star_range_accuracy(df: DataFrame, **kw) -> DataFrame:
    return range_accuracy(df, whole_star_bounds, **kw)
