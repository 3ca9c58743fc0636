"""Model trainers on small rows built here: learn a planted signal, predict
the same after save and load, and reject fractional class labels."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel

from reviewlab.operators import models


def _planted(spark, n=400, fractional=False):
    rnd = random.Random(1)
    rows = []
    for i in range(n):
        ur = rnd.uniform(1, 5)
        br = rnd.uniform(1, 5)
        pol = rnd.uniform(-1, 1)
        stars = float(max(1, min(5, round((ur + br) / 2 + pol))))
        if fractional and i == 0:
            stars = 2.5
        rows.append((f"r{i}", rnd.randint(0, 500), ur, br, rnd.randint(0, 3000), pol,
                     rnd.uniform(0, 1), stars))
    # one incomplete row, which every trainer must drop and count
    rows.append(("r_missing", 5, None, 3.0, 10, 0.1, 0.2, 4.0))
    return spark.createDataFrame(rows, "review_id string, review_count long, "
                                 "average_user_rating double, business_star_rating double, "
                                 "length_of_review_text int, polarity double, subjectivity double, "
                                 "review_star_rating double")


@pytest.mark.parametrize("preset", ["review_linear", "review_gbt"])
def test_regressor_beats_constant_and_round_trips(spark, tmp_folder, preset):
    df = _planted(spark)
    path = f"{tmp_folder}/{preset}"
    model, metrics = models.fit_and_evaluate(df, models.PRESETS[preset], seed=3, model_path=path)
    m = metrics.collect()[0]
    assert m["rows_dropped"] == 1
    assert m["rows_train"] + m["rows_validation"] + m["rows_dropped"] == df.count()
    assert m["r2"] > 0.3 and m["rmse"] >= 0
    again = models.predict_ratings(PipelineModel.load(path), df, models.REVIEW_FEATURES)
    first = models.predict_ratings(model, df.repartition(5), models.REVIEW_FEATURES)
    assert sorted(again.collect()) == sorted(first.collect())
    assert again.count() == df.count() - 1


def test_classifier_rejects_fractional_labels(spark):
    with pytest.raises(models.FractionalLabelError):
        models.fit_and_evaluate(_planted(spark, 50, fractional=True), models.PRESETS["review_logistic"])


def test_perceptron_f1_in_range(spark):
    _, metrics = models.fit_and_evaluate(_planted(spark), models.PRESETS["review_mlp"], seed=3)
    f1 = metrics.collect()[0]["f1"]
    assert 0.2 < f1 <= 1.0
