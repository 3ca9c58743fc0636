"""Column functions against plain Python versions of the same rules, on
generated inputs that include odd white space and case."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlab.functions.ratings import snap_half_star, snap_whole_star
from reviewlab.functions.text import code_points, tag_list

# Unicode White_Space, the characters a tag is stripped of at either end.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def python_tags(s: str) -> list[str]:
    return [piece.strip(WHITE_SPACE).lower() for piece in s.split(",")]


pieces = st.text(alphabet=st.sampled_from(list("abcXYZ &é") + list(WHITE_SPACE) + [","]), max_size=30)


@settings(max_examples=50, deadline=None)
@given(st.lists(pieces, min_size=40, max_size=40))
def test_tag_list_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(tag_list("s").alias("t")).collect()]
    assert got == [python_tags(v) for v in values]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=30, max_size=30))
def test_code_points_match_python_len(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.n for r in df.select(code_points("s").alias("n")).collect()]
    assert got == [len(v) for v in values]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.floats(min_value=-3, max_value=8, allow_nan=False), min_size=50, max_size=50))
def test_snapping_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    rows = df.select("p", snap_half_star(F.col("p")).alias("h"), snap_whole_star(F.col("p")).alias("w"),
                     snap_half_star(snap_half_star(F.col("p"))).alias("hh"),
                     snap_whole_star(snap_whole_star(F.col("p"))).alias("ww")).collect()
    for r in rows:
        assert 0 <= r.h <= 5 and (r.h * 2).is_integer() and r.hh == r.h
        assert r.w in (1, 2, 3, 4, 5) and r.ww == r.w
        half_up = math.floor(r.p * 2 + 0.5) / 2 if r.p >= 0 else -math.floor(-r.p * 2 + 0.5) / 2
        assert r.h == min(max(half_up, 0.0), 5.0)
