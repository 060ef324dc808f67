"""Ranks over a whole table without sorting it in one task.

Rows are first counted per distinct value, so that ties cost nothing. The values are then
split into ranges at approximate quantiles. A window adds up the counts within each range and
the totals of the lower ranges come on top. The ranks are exact wherever the splits lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges for one window each: at a billion distinct values a task orders about 16 million.
RANGES = 64


def rows_below(df: DataFrame, value: str, out: str = "below", ranges: int = RANGES) -> DataFrame:
    """Each distinct ``value`` with the number of rows that have a strictly lower one.

    NULL is one value, lower than all others.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    shares = [i / ranges for i in range(1, ranges)]
    splits = counts.agg(F.percentile_approx(value, shares, 100 * ranges).alias("at")).first()["at"] or []
    passed = F.filter(F.array(*(F.lit(s) for s in sorted(set(splits)))), lambda split: split <= F.col(value))
    ranged = counts.withColumn("_range", F.size(passed))
    totals = ranged.groupBy("_range").agg(F.sum("_rows").alias("_total"))
    lower = totals.select(F.col("_range").alias("_lower"), "_total")
    offsets = (
        totals.select("_range")
        .join(F.broadcast(lower), F.col("_lower") < F.col("_range"), "left")
        .groupBy("_range")
        .agg(F.coalesce(F.sum("_total"), F.lit(0)).alias("_before"))
    )
    earlier = Window.partitionBy("_range").orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    return ranged.withColumn(out, within).join(F.broadcast(offsets), "_range").select(
        value, (F.col(out) + F.col("_before")).alias(out)
    )


def add_score(df: DataFrame, value: str, out: str, rows: int, best: int = 5) -> DataFrame:
    """Add a score from 1 to ``best`` by the share of the ``rows`` rows with a lower ``value``.

    Equal values share a score. NULL is the lowest value.
    """
    below = rows_below(df, value, "_below").withColumnRenamed(value, "_value")
    score = F.expr(f"1 + ({best} * _below) div {max(rows, 1)}").cast("int")
    return df.join(below, F.col(value).eqNullSafe(F.col("_value"))).withColumn(out, score).drop("_value", "_below")
