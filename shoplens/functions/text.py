"""Text expressions: names, normalised keys and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, as trimmed from emails, categories and statuses.
_EDGE_SPACE = r"^\s+|\s+$"
# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """``first last``; null when either part is null."""
    f = F.col(first) if isinstance(first, str) else first
    l = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), l)


def strip_edges(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalized_key(col: Column | str) -> Column:
    """Surrounding white space removed and lower-cased; null stays null."""
    return F.lower(strip_edges(col))


def words(col: Column | str) -> Column:
    """Array of the lower-cased letter runs of a text (digits, punctuation and emoji split)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)
