"""Language of each text, with a confidence below which it should be rejected."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from reviewlab.llm.subword_classifier import SubwordModel, train, training_sample
from reviewlab.llm.text_hashing import small_batches

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 600


def language_model(spark: SparkSession, docs: DataFrame,
                   rows_per_language: int = ROWS_PER_LANGUAGE) -> SubwordModel:
    """Learn the languages in ``docs.lang`` from at most ``rows_per_language`` texts of each."""
    labels = docs.selectExpr("doc_id", "lang AS label")
    return train(training_sample(spark, docs, labels, rows_per_language))


def predict_language(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``rejected`` to the documents.

    Texts that are null or have no letter are ``und`` with score 0 and rejected. Others get the
    likeliest learned language, and are rejected if the score is below the model's least
    confidence. A model that has learned no language calls all texts ``und`` with score 0, and rejects only
    those without letters. Every row is kept; existing columns of these names are replaced; an
    empty table gives an empty result.
    """
    docs = docs.drop("lang_pred", "score", "rejected")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max_bytes=1 << 20):
            column = batch.column("text")
            letters = np.array([any(map(str.isalpha, text or "")) for text in column.to_pylist()])
            names, score = UNDETERMINED, np.zeros(batch.num_rows)
            if model.labels:
                sure = model.probabilities(column)
                names = np.array(model.labels, object)[sure.argmax(axis=1)]
                score = np.where(letters, sure.max(axis=1), 0.0)
            yield pa.record_batch(
                [*batch.columns, pa.array(np.where(letters, names, UNDETERMINED), pa.string()),
                 pa.array(score), pa.array(~letters | (score < model.least_confidence))],
                [*batch.schema.names, "lang_pred", "score", "rejected"])

    new = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
           StructField("rejected", BooleanType())]
    return docs.mapInArrow(predict, StructType(docs.schema.fields + new))
