"""Star-rating models: one trainer for every preset, MLlib underneath.

A trainer drops rows with a null feature or label (and counts them), splits
the rest 75/25 by a seeded hash of the review id, fits a
``Pipeline([VectorAssembler, estimator])`` on the training side, scores the
validation side and reports its metrics as a one-row DataFrame. The training
rows are cached around the fit, because MLlib's iterative solvers scan them
many times, and released afterwards.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.functions.ratings import snap_half_star, snap_whole_star
from reviewlab.operators.metrics import (half_star_bounds, range_hit, regression_aggs,
                                         weighted_f1, whole_star_bounds)
from reviewlab.operators.sampling import DEFAULT_SEED, is_complete, train_validation_split

log = logging.getLogger(__name__)

REVIEW_FEATURES = ["review_count", "average_user_rating", "business_star_rating",
                   "length_of_review_text", "polarity", "subjectivity"]
PAIR_FEATURES = ["business_star_rating", "avg_user_rating", "avg_user_polarity",
                 "avg_user_subjectivity", "avg_business_polarity", "avg_business_subjectivity"]
LABEL = "review_star_rating"


def linear(seed: int) -> LinearRegression:
    """Unregularised least squares."""
    return LinearRegression(regParam=0.0, elasticNetParam=0.0)


def tree(seed: int) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(maxDepth=5, maxBins=32, seed=seed)


def forest(seed: int) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=20, maxDepth=5, seed=seed)


def gbt(seed: int) -> GBTRegressor:
    return GBTRegressor(maxIter=20, maxDepth=5, stepSize=0.1, lossType="squared", seed=seed)


def logistic(seed: int) -> LogisticRegression:
    return LogisticRegression(family="multinomial")


def perceptron(layers: list[int]) -> Callable[[int], MultilayerPerceptronClassifier]:
    def make(seed: int) -> MultilayerPerceptronClassifier:
        return MultilayerPerceptronClassifier(layers=layers, seed=seed)
    return make


@dataclass
class Preset:
    """What to fit and how to judge it."""
    features: list[str]
    estimator: Callable[[int], object]
    evaluation: str = "regression"          # "regression", "class_regression" or "f1"
    snap: Callable[[Column], Column] | None = snap_half_star
    range_bounds: Callable[[Column], tuple[Column, Column]] | None = None
    classifier: bool = False
    scale: bool = False
    extra: dict = field(default_factory=dict)


PRESETS: dict[str, Preset] = {
    "review_linear": Preset(REVIEW_FEATURES, linear),
    "review_tree": Preset(REVIEW_FEATURES, tree),
    "review_forest": Preset(REVIEW_FEATURES, forest),
    "review_gbt": Preset(REVIEW_FEATURES, gbt),
    "review_logistic": Preset(REVIEW_FEATURES, logistic, "class_regression", None, classifier=True),
    "review_mlp": Preset(REVIEW_FEATURES, perceptron([6, 60, 11]), "f1", None, classifier=True,
                         scale=True),
    "pair_gbt": Preset(PAIR_FEATURES, gbt, snap=snap_whole_star, range_bounds=half_star_bounds),
    "balanced_gbt": Preset(PAIR_FEATURES, gbt, snap=snap_whole_star, range_bounds=whole_star_bounds),
    "pair_mlp": Preset(PAIR_FEATURES, perceptron([6, 60, 40, 6]), "f1", None, classifier=True,
                       scale=True),
}


class FractionalLabelError(ValueError):
    """A class label is not a whole number."""


def reject_fractional_labels(df: DataFrame, label: str = LABEL) -> None:
    """Fail before fitting when a class label is not a whole number."""
    bad = df.where(F.col(label).isNotNull() & (F.col(label) != F.floor(F.col(label)))).limit(1).count()
    if bad:
        raise FractionalLabelError(f"{label} holds fractional class labels")


def build_pipeline(preset: Preset, seed: int) -> Pipeline:
    stages = [VectorAssembler(inputCols=preset.features, outputCol="raw_features" if preset.scale
                              else "features")]
    if preset.scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features"))
    estimator = preset.estimator(seed)
    estimator.setFeaturesCol("features").setLabelCol(LABEL)
    stages.append(estimator)
    return Pipeline(stages=stages)


# The perceptrons see raw counts and lengths in the thousands next to scores
# in [-1, 1]; standardising the inputs lets the solver converge. The scaler
# is a pipeline stage, so a saved model scales new rows the same way.


def prepare_split(df: DataFrame, features: list[str], fraction: float, seed: int) -> DataFrame:
    """Mark incomplete rows and the seeded side of every complete row."""
    return train_validation_split(
        df.withColumn("_complete", is_complete([*features, LABEL])), "review_id", fraction, seed)


def split_counts(marked: DataFrame) -> Column:
    """One struct of row counts, as a scalar subquery over the marked input."""
    return marked.select(F.struct(
        F.count(F.when(~F.col("_complete"), 1)).alias("rows_dropped"),
        F.count(F.when(F.col("_complete") & (F.col("side") == "train"), 1)).alias("rows_train"),
        F.count(F.when(F.col("_complete") & (F.col("side") == "validation"), 1)).alias("rows_validation"),
    )).scalar()


def evaluate(preset: Preset, predictions: DataFrame) -> list[Column]:
    y, p = F.col(LABEL), F.col("prediction")
    if preset.evaluation == "f1":
        return []
    aggs = regression_aggs(y, p)
    if preset.snap is not None:
        aggs += regression_aggs(y, preset.snap(p), "_snapped")
    if preset.range_bounds is not None:
        aggs.append(F.avg(range_hit(y, preset.range_bounds(p))).alias("range_accuracy"))
    return aggs


def fit_and_evaluate(df: DataFrame, preset: Preset, seed: int = DEFAULT_SEED,
                     fraction: float = 0.75, model_path: str | None = None,
                     marked: DataFrame | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit ``preset`` on the seeded training side of ``df`` and return the
    model and a one-row metrics DataFrame computed on the validation side."""
    if preset.classifier:
        reject_fractional_labels(df)
    marked = marked if marked is not None else prepare_split(df, preset.features, fraction, seed)
    train = marked.where(F.col("_complete") & (F.col("side") == "train")).cache()
    try:
        model = build_pipeline(preset, seed).fit(train)
    finally:
        train.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    validation = marked.where(F.col("_complete") & (F.col("side") == "validation"))
    predictions = model.transform(validation)
    counts = split_counts(marked)
    names = ["rows_dropped", "rows_train", "rows_validation"]
    if preset.evaluation == "f1":
        scored = weighted_f1(predictions.withColumn("_g", F.lit(1)), ["_g"], LABEL, "prediction")
        metrics = scored.select(*[counts.getField(n).alias(n) for n in names], "f1")
    else:
        metrics = predictions.agg(*evaluate(preset, predictions))
        metrics = metrics.select(*[counts.getField(n).alias(n) for n in names], *metrics.columns)
    return model, metrics


def predict_ratings(model: PipelineModel, df: DataFrame, features: list[str],
                    key: str = "review_id") -> DataFrame:
    """Score every row with no null feature: key and the raw prediction."""
    complete = df.where(is_complete(features))
    log.warning("left out %d rows with a null feature", df.where(~is_complete(features)).count())
    return model.transform(complete).select(key, F.col("prediction").cast("double"))


def backtest(rows: DataFrame, features: list[str], seed: int, model_path: str) -> DataFrame:
    """Fit boosted trees on all years but the first and the latest, and judge them on the latest.

    Rows of the first year have no history to learn from.
    """
    first, last = rows.select(F.min("review_year")).scalar(), rows.select(F.max("review_year")).scalar()
    train = rows.where((F.col("review_year") > first) & (F.col("review_year") < last)).cache()
    try:
        stages = [VectorAssembler(inputCols=features, outputCol="features"), gbt(seed).setLabelCol(LABEL)]
        model = Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()
    model.write().overwrite().save(model_path)
    known = train.select(F.struct(F.count("*").alias("n"), F.avg(LABEL).alias("mean"))).scalar()
    y = F.col(LABEL)
    return (model.transform(rows.where(F.col("review_year") == last))
            .withColumn("_known", known)
            .agg(F.max("review_year").alias("test_year"), F.max("_known.n").alias("rows_train"),
                 F.count("*").alias("rows_test"), *regression_aggs(y, F.col("prediction")),
                 F.sqrt(F.avg(F.pow(y - F.col("_known.mean"), 2))).alias("rmse_baseline")))
