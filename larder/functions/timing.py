"""Time arithmetic on zone-less timestamps, and exact one-decimal means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the second first, so 00.9 to 01.1 counts as 1.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970 of a zone-less timestamp, whatever the session time zone."""
    since = _col(ts).cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.floor(since.cast("interval second").cast("decimal(20,6)")).cast("bigint")


def mean_1dp(total: str, count: str) -> Column:
    """Mean of non-negative integers, rounded half up to one decimal, computed exactly.

    ``total`` and ``count`` are column names holding an integer sum and a row count.
    ``round(sum / n, 1)`` on doubles can miss a tie; ``(20*sum + n) div (2*n) / 10`` on
    exact decimals cannot. NULL when the count is 0 or NULL.
    """
    s = f"CAST(`{total}` AS DECIMAL(38,0))"
    n = f"CAST(`{count}` AS DECIMAL(38,0))"
    return F.expr(f"CASE WHEN {n} > 0 THEN CAST(({s} * 20 + {n}) div ({n} * 2) AS DOUBLE) / 10 END")
