"""Quality score of each text, learned from labelled examples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from reviewlab.llm.subword_classifier import SubwordModel, train, training_sample
from reviewlab.llm.text_hashing import small_batches

ROWS_PER_LABEL = 1000  # up to a thousand, Spark ranks within each task before it shuffles


def quality_model(spark: SparkSession, docs: DataFrame, labels: DataFrame,
                  rows_per_label: int = ROWS_PER_LABEL) -> SubwordModel:
    """Learn ``labels.quality`` (1 good, 0 poor) from at most ``rows_per_label`` texts of each.

    Both labels get as many examples, so 0.5 is the even point of a score. Unlabelled
    documents and null labels teach nothing.
    """
    labels = labels.selectExpr("doc_id", "CAST(quality AS int) AS label")
    return train(training_sample(spark, docs, labels, rows_per_label))


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to the documents.

    Null and empty texts are scored by the model's bias alone. A model that has only seen one label
    gives every text its score, 0 or 1, and one that has seen none gives 0.5. Every row is kept; an existing
    ``score`` column is replaced; an empty table gives an empty result.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max_bytes=1 << 20):
            if len(model.labels) < 2:
                sure = np.full(batch.num_rows, float(model.labels[0]) if model.labels else 0.5)
            else:
                sure = model.probabilities(batch.column("text"))[:, model.labels.index(1)]
            yield pa.record_batch([*batch.columns, pa.array(sure)], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
