"""The whole corpus pipeline on small made-up documents, and classifiers with little to learn from."""

from __future__ import annotations

import pytest

import corpus_pipeline
from reviewlab.llm.language import language_model, predict_language
from reviewlab.llm.quality import quality_model, score_quality

SCHEMA = ("doc_id long, text string, lang string, source string, score string, place string, rejected string, "
          "_passes string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sixty texts in two languages, with a near-copy, a benchmark passage and a text without letters."""
    path = str(tmp_path_factory.mktemp("corpus"))
    parts = {"aa": "the king sat with his queen near that old stone wall number", "bb": "eau douce où ré oie très île été numéro"}
    texts = [" ".join(f"{w}{i}" if k % 3 else w for k, w in enumerate(parts[("aa", "bb")[i % 2]].split() * 3)) for i in range(60)]
    passage = " ".join(f"secret{i}" for i in range(12))
    texts += [texts[0] + " end", f"{texts[1]} more words {passage}", "123 456", None]
    rows = [(i, t, ("aa", "bb")[i % 2], ("web", "web", "book")[i % 3], f"s{i}", f"p{i}", "r", "q") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect_and_keep_all_columns(spark, folder):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in found} == set(range(60))
    assert all(tuple(r)[:-1] == tuple(docs[r.doc_id]) and 0 <= r.shard < 16 for r in found)
    assert len(found) > 60  # the smaller source is read more than once


def test_empty_documents_give_an_empty_result(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_classifiers_without_or_with_one_label(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")
    found = predict_language(docs, language_model(spark, unlabelled)).groupBy("lang_pred", "score", "rejected").count()
    assert sorted(map(tuple, found.collect())) == [("und", 0.0, False, 62), ("und", 0.0, True, 2)]
    for labels, score in ((0,), 0.0), ((1,), 1.0), ((), 0.5):
        given = docs.selectExpr("doc_id", f"{labels[0] if labels else 'NULL'} AS quality")
        assert {r.score for r in score_quality(docs, quality_model(spark, docs, given)).collect()} == {score}
