"""Calendar keys parsed from text time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def day_of(col: Column | str) -> Column:
    """The text before the first space, read as a yyyy-MM-dd date.

    Null, empty or otherwise unparseable text gives null, so such rows form
    one null group instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.substring_index(c, " ", 1), DAY_FORMAT)


def year_of(col: Column | str) -> Column:
    """Calendar year of :func:`day_of`, as an int."""
    return F.year(day_of(col))


def strict_timestamp(col: Column | str) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` into a timestamp, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
