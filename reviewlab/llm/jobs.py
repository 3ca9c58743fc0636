"""Jobs over the documents of a data folder, one operator each with its usual settings.

Each takes ``(spark, data_dir)`` and covers every document with its whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.backoff_scores import backoff_scores
from reviewlab.llm.decontamination import contamination
from reviewlab.llm.fingerprints import build_lexicon, compare_fingerprints
from reviewlab.llm.language import language_model, predict_language
from reviewlab.llm.license_texts import find_licenses, known_licenses
from reviewlab.llm.mixing import mix_sources
from reviewlab.llm.near_duplicates import near_duplicates
from reviewlab.llm.quality import quality_model, score_quality
from reviewlab.llm.sharding import assign_shards, number_slots, stored_size
from reviewlab.llm.simhash_duplicates import simhash_duplicates
from reviewlab.llm.subword_classifier import not_in_fold
from reviewlab.sources.tables import load_table, load_tables


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the corpus's own word pairs predict each document."""
    return backoff_scores(load_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark."""
    docs, items = load_tables(spark, data_dir, "documents", "benchmark")
    return contamination(spark, docs, items)


def license_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are the text of a known licence."""
    return find_licenses(load_table(spark, data_dir, "documents"), known_licenses(spark))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score per document; a fifth of the documents is held out from learning."""
    docs, labels = load_tables(spark, data_dir, "documents", "labels")
    learned = not_in_fold(F.col("doc_id"), folds=5, fold=0)
    model = quality_model(spark, docs, labels.where(learned))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learned).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in each pass of a mixture that reads small sources up to twice."""
    mixed = mix_sources(spark, load_table(spark, data_dir, "documents"), max_repeats=2.0)
    return mixed.select("doc_id", "source", "pass", "place")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, with each document's place in its shard."""
    sharded = assign_shards(spark, load_table(spark, data_dir, "documents"), shards=16)
    rows = sharded.select("doc_id", "shard", stored_size(F.col("text")).alias("size"),
                          F.crc32("text").alias("text_crc32"))
    return number_slots(spark, rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among the documents, and which one of each group to keep."""
    return near_duplicates(spark, load_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language per document; a quarter of the documents is held out from learning."""
    docs = load_table(spark, data_dir, "documents")
    learned = not_in_fold(F.col("doc_id"), folds=4, fold=2)
    model = language_model(spark, docs.where(learned))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learned).alias("held_out"), "lang_pred", "score", "rejected")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the documents, and how well they survive an edit of a third of the text."""
    docs = load_table(spark, data_dir, "documents")
    return compare_fingerprints(spark, docs, build_lexicon(docs))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    return simhash_duplicates(spark, load_table(spark, data_dir, "documents"))
