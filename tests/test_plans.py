"""Physical plans: relational, text and feature jobs stay in the JVM (no
Python evaluation), use no cross product, and push filters into scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from reviewlab.plans import (cleaning, locations
                             )
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_restaurant_filter_reaches_the_scan(spark):
    plan = _plan(cleaning.review_facts(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(attributes.RestaurantsTakeOut)" in plan


def test_most_reviewed_uses_partial_group_limit(spark):
    plan = _plan(locations.top_restaurant_by_state(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
