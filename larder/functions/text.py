"""Text cleaning for join keys and labels.

``trim`` here means U+0020 spaces only: tabs and other white space stay, so an address
typed with a leading tab does not match a place. Case folding uses Spark's Unicode
``lower``/``upper``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove U+0020 spaces at both ends (no other white space)."""
    return F.trim(_col(c))


def lower_key(c) -> Column:
    """Space-trimmed, lower-cased key."""
    return F.lower(trim_spaces(c))


def upper_key(c) -> Column:
    """Space-trimmed, upper-cased key."""
    return F.upper(trim_spaces(c))


def full_name(first, last) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def normalise_phrase(c) -> Column:
    """Lower-cased text with white-space runs collapsed to one space and trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"\s+", " "))
