"""String expressions: Unicode stripping, code-point length, tag splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab, line feed, vertical tab, form feed, carriage
# return, next line (U+0085) and every space/line/paragraph separator, which
# covers the no-break and other non-ASCII spaces.
UNICODE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_EDGE_SPACE = f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$"


def strip_unicode_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII)."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or only Unicode white space."""
    return strip_unicode_space(col) == F.lit("")


def code_points(col: Column | str) -> Column:
    """Number of Unicode code points; an emoji counts once. Null stays null."""
    return F.char_length(_col(col))


def tag_list(categories: Column | str) -> Column:
    """Split a comma-separated tag string into cleaned tags.

    Every piece is stripped of surrounding Unicode white space and
    lower-cased. Empty pieces and repeats are kept; null gives null.
    """
    return F.transform(F.split(_col(categories), ",", -1),
                       lambda t: F.lower(strip_unicode_space(t)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
