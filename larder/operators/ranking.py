"""Ranking, top-n per group and rank pivots.

Rank filters are written as ``rank_col <= literal`` right after the window, which lets
Catalyst plan ``WindowGroupLimit`` on both sides of the shuffle: each map task keeps
only its local top rows per group, so even a group holding a third of all rows sends
only a handful of rows through the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    if isinstance(cs, (str, Column)):
        cs = [cs]
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_n_per_group(df: DataFrame, by, order, n: int, number_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order`` (no ties)."""
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    return df.withColumn(number_col, F.row_number().over(w)).where(F.col(number_col) <= n)


def top_one_per_group(df: DataFrame, by, order) -> DataFrame:
    """The single best row per group, without the number column."""
    return top_n_per_group(df, by, order, 1, "_top").drop("_top")


def rank_with_ties(df: DataFrame, by, order, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` (ties share a rank, gaps follow) is at most ``n``."""
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def pivot_ranked(rank_col: str, value_col: str, slots: Sequence[int], names: Sequence[str]) -> list[Column]:
    """Aggregate columns ``max(CASE WHEN rank = slot THEN value END)``, one per slot."""
    return [F.max(F.when(F.col(rank_col) == s, F.col(value_col))).alias(name) for s, name in zip(slots, names)]


def list_in_order(value: str, order: Sequence[str], sep: str = ", ") -> Column:
    """Group values as text joined by ``sep`` in ``order``; repeats kept, NULLs skipped.

    ``value`` and ``order`` are column names (order entries may add ``DESC``).
    """
    keys = ", ".join(order)
    return F.expr(f"listagg(CAST(`{value}` AS STRING), '{sep}') WITHIN GROUP (ORDER BY {keys})")


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as one ``TakeOrderedAndProject``)."""
    return df.orderBy(*_cols(order)).limit(k)
