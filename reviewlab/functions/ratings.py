"""Turning raw model outputs into valid star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(col: Column, low: float, high: float) -> Column:
    """Bound a value to [low, high]; null stays null (unlike least/greatest)."""
    return (F.when(col < low, F.lit(float(low)))
            .when(col > high, F.lit(float(high)))
            .otherwise(col))


def snap_half_star(col: Column) -> Column:
    """Nearest half star (halves away from zero), then clamped to [0, 5]."""
    return clamp(F.round(col * 2, 0) / 2, 0.0, 5.0)


def snap_whole_star(col: Column) -> Column:
    """Clamped to [1, 5] first, then rounded to a whole star (halves up)."""
    return F.round(clamp(col, 1.0, 5.0), 0)
