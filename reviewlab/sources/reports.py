"""Small ordered reports, written as one CSV file with a header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_report(df: DataFrame, path: str, order: Sequence[Column | str] = (),
                 mode: str = "overwrite") -> None:
    """Write a small result as a single ordered CSV part with a header.

    Only for reports whose size is bounded by the number of groups (tags,
    states, days); large tables go through :func:`reviewlab.sources.csv.write_table`.
    """
    one = df.coalesce(1)
    if order:
        one = one.sortWithinPartitions(*order)
    one.write.mode(mode).csv(path, header=True, escape='"', nullValue="",
                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
