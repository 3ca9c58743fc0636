"""Hard negatives equal a search of all pairs, on made-up vectors with ties and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlab.llm import hard_negatives as module
from reviewlab.llm.hard_negatives import hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string, rank string"


def _all_pairs(rows, is_anchor):
    usable = {}
    for i, label, vector in rows:
        if None in (i, label, vector) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * x) for x in vector]
        usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    found = []
    for a in filter(is_anchor, usable):
        label, own = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, lab) for i, (lab, v) in usable.items())
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            hard = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [8192, 90])
def test_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "GROUP_ANCHORS", block_rows // 4)
    monkeypatch.setattr(module, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    vectors = (centres[rng.integers(0, 4, 400)] + rng.normal(size=(400, 6)) * 0.4).round(1)
    vectors[100:220] = vectors[100]  # one vector that many rows share
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None, [1.0] * 6), (405, 1, None), (410, 1, [1.0, None]), (415, 1, [math.nan] * 6),
             (420, 1, [math.inf] * 6), (425, 1, []), (430, 2, [1.0, 2.0]), (5, 0, [9.0] * 6), (7, 1, rows[7][2])]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = hard_negatives(spark, df, F.col("id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == _all_pairs(rows, lambda i: i % 5 == 0)
    assert len(found) > 500


def test_no_rows_no_anchors_and_a_single_label(spark):
    rows = spark.createDataFrame([(i, 1, [1.0, float(i)], "x", "y") for i in range(10)], SCHEMA)
    assert hard_negatives(spark, rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(spark, rows, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(spark, rows, F.lit(True)).count() == 0
