"""Corpus preparation from raw documents to training shards.

Each stage takes the documents that the one before kept and returns documents again; the last
adds each document's shard.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.decontamination import contamination
from reviewlab.llm.language import language_model, predict_language
from reviewlab.llm.mixing import mix_sources
from reviewlab.llm.near_duplicates import near_duplicates
from reviewlab.llm.sharding import assign_shards
from reviewlab.sources.staging import stage_table
from reviewlab.sources.tables import load_table


READ_COLUMNS = ("doc_id", "text", "lang", "source")


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ids are not in ``dropped``, which is written first so that its size is known."""
    return docs.join(stage_table(spark, dropped.select("doc_id"), "dropped"), "doc_id", "left_anti")


def _keeping(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``step`` leaves. Columns that no step reads go by numbers meanwhile, so that
    none of them clashes with one that the step makes."""
    aside = {c: c if c in READ_COLUMNS else f"own column {i}" for i, c in enumerate(docs.columns)}
    return step(docs.withColumnsRenamed(aside)).select(*[F.col(name).alias(c) for c, name in aside.items()])


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays in doubt."""
    model = language_model(spark, docs)
    return _keeping(docs, lambda d: predict_language(d, model).where("NOT rejected"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, linked from a similarity of 0.8 on."""
    dropped = near_duplicates(spark, docs, percent=80).where("NOT kept")
    return _without(spark, docs, dropped).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = contamination(spark, docs, load_table(spark, sf_dir, "benchmark"))
    return _without(spark, docs, found.where("contaminated")).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read small sources up to twice, so that large ones weigh less; no document is lost."""
    return _keeping(docs, lambda d: mix_sources(spark, d, max_repeats=2.0))


def write_ready_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document one of sixteen shards of near-equal bytes, in place of any earlier ``shard``."""
    return assign_shards(spark, docs, shards=16)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", balance_sources),
    ("sharding", write_ready_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table; each result is written before the next stage reads it."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(spark, stage(spark, docs, sf_dir), name)
    return docs
