"""CSV folders and JSON-lines exports round-trip rows exactly."""

from __future__ import annotations

import uuid

import pytest

from reviewlab import schemas
from reviewlab.plans import io
from reviewlab.plans.base import facts_of
from reviewlab.sources import csv, exports
from reviewlab.sources.tables import load_table
from tests.conftest import data_dir


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facts_round_trip(spark, tmp_folder, folder):
    path = f"{tmp_folder}/facts-{uuid.uuid4().hex}"
    back = io.export_facts_csv(spark, data_dir(folder), out=path)
    _same_multiset(back, facts_of(spark, data_dir(folder)))


def test_edge_text_round_trips(spark, tmp_folder):
    # made-up texts for this test: edge spaces, CR/LF, quotes, null and empty
    texts = [None, "", "  edge  ", 'He said "hi",\nthen\r\nleft', "😀 café", "\\N", '""', "\r"]
    rows = [(f"u{i}", i, 1.0, 2.0, i, "A, B", 3.0, f"r{i}", f"b{i}", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.FACTS)
    path = f"{tmp_folder}/edge-{uuid.uuid4().hex}"
    csv.write_table(df, path, compression=None)
    _same_multiset(csv.read_table(spark, path, schemas.FACTS), df)
    with pytest.raises(Exception):
        csv.write_table(df, path, mode="errorifexists")


def test_json_exports_round_trip(spark, tmp_folder):
    base = f"{tmp_folder}/json-{uuid.uuid4().hex}"
    sources = {"business": "businesses", "user": "reviewers", "review": "reviews"}
    paths = {}
    for entity, table in sources.items():
        paths[entity] = f"{base}/{entity}"
        exports.write_entities(load_table(spark, data_dir("odd"), table), paths[entity])
    counts = {r.entity: (r.rows, r.null_ids)
              for r in exports.ingest_exports(spark, paths, f"{base}/typed").collect()}
    for entity, table in sources.items():
        src = load_table(spark, data_dir("odd"), table)
        loaded = spark.read.parquet(f"{base}/typed/{entity}")
        _same_multiset(loaded.select(*src.columns), src)
        assert counts[entity][0] == src.count()


@pytest.mark.parametrize("line", ['[{"user_id": "a"}, {"user_id": "b"}]', '{"user_id": "a"', "null", "7"])
def test_lines_that_are_not_one_object_fail(spark, tmp_folder, line):
    # made-up lines for this test
    path = f"{tmp_folder}/lines-{uuid.uuid4().hex}"
    spark.createDataFrame([('{"user_id": "ok"}',), ("",), (line,)], "value string").write.text(path)
    with pytest.raises(Exception):
        exports.read_entities(spark, path, "user").collect()
