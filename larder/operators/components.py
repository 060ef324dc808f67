"""Connected groups of ids from links between them.

Each round hangs every id's larger neighbours under its smallest one, and then every id and
its smaller neighbours under the smallest of those. Chains shorten quickly this way and end as
stars around their smallest id. A round aggregates and joins by id, so no group, however large,
is ever gathered in one place. Rounds are checkpointed, which survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_root


def _under_smallest(neighbours: DataFrame) -> DataFrame:
    """``neighbours`` (``id``, ``near``) with ``top``, the smallest of an id and its neighbours."""
    tops = neighbours.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("top"))
    return neighbours.join(tops, "id")


def _edges(pairs: DataFrame, high: str, low: str) -> DataFrame:
    return pairs.where(F.col(high) > F.col(low)).select(F.col(high).alias("id"), F.col(low).alias("near"))


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id reachable) for every id with a link to another one.

    ``links`` has ``id`` and ``other``, in either order and with repeats; NULLs link nothing.
    """
    ensure_checkpoint_root(links.sparkSession)
    known = links.where(F.col("id").isNotNull() & F.col("other").isNotNull())
    ends = known.select(F.greatest("id", "other").alias("high"), F.least("id", "other").alias("low"))
    edges = _edges(ends, "high", "low").distinct().checkpoint()
    mark = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "near").cast("decimal(38,0)"))).first()
        if state == mark:
            return edges.withColumnRenamed("near", "root")
        mark = state
        both = edges.unionByName(edges.select(F.col("near").alias("id"), F.col("id").alias("near")))
        hung = _edges(_under_smallest(both).where(F.col("near") > F.col("id")), "near", "top").distinct()
        small = _under_smallest(hung)
        tops = small.select("id", F.col("top").alias("near")).unionByName(_edges(small, "near", "top"))
        edges = tops.distinct().checkpoint()
