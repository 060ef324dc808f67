"""Session figures for any range of days, from small stored summaries of each day.

Distinct sessions do not add up over days, and neither do percentiles. Sketches do: a day keeps
a HyperLogLog sketch of its sessions and a KLL sketch of the durations of the sessions that
began on it, each some tens of kilobytes however busy the day. The sketches of a range are
merged in a moment, while the log is read once to make them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.clickstream import session_durations
from larder.sources import default_table_root, load, publish_and_read

# 2**16 registers: a standard error of 0.4% in the number of sessions.
SESSION_REGISTERS = 16
# Ranks of merged sketches are off by about a quarter of a percent.
DURATION_ITEMS = 1024
SHARES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def daily_summaries(events: DataFrame) -> DataFrame:
    """Per day with a session: sketches of its sessions and of the durations that began then.

    ``began`` counts the sessions whose first event in the whole log falls on the day; where
    there are none, ``durations`` is NULL.
    """
    seen = (
        events.where(F.col("session_id").isNotNull())
        .groupBy(F.to_date("event_timestamp").alias("day"))
        .agg(F.hll_sketch_agg("session_id", SESSION_REGISTERS).alias("sessions"))
    )
    began = (
        session_durations(events)
        .groupBy(F.to_date("first_event").alias("day"))
        .agg(F.count(F.lit(1)).alias("began"), F.kll_sketch_agg_bigint("duration_seconds", DURATION_ITEMS).alias("durations"))
    )
    return seen.join(began, "day", "left").select("day", "sessions", F.coalesce("began", F.lit(0)).alias("began"), "durations")


def range_report(summaries: DataFrame, lengths: Sequence[int] = (7, 30)) -> DataFrame:
    """Sessions and duration percentiles of the ``lengths`` days up to every summarised day.

    Days without a summary add nothing. Percentiles are NULL if no session began in the range.
    """
    days = F.explode(F.array(*(F.lit(n) for n in lengths))).alias("days")
    ends = F.explode(F.expr("sequence(day, date_add(day, days - 1))")).alias("last_day")
    merged = (
        summaries.select("*", days)
        .select("*", ends)
        .join(summaries.select(F.col("day").alias("last_day")), "last_day", "left_semi")
        .groupBy("last_day", "days")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_sessions"),
            F.sum("began").alias("began"),
            F.kll_merge_agg_bigint("durations", DURATION_ITEMS).alias("durations"),
        )
    )
    quantiles = (
        F.when(F.col("began") > 0, F.kll_sketch_get_quantile_bigint("durations", F.lit(share))).alias(name)
        for name, share in SHARES.items()
    )
    return merged.select("last_day", "days", "approx_sessions", *quantiles)


def publish_session_range_report(spark: SparkSession, base: str, table_root: str) -> DataFrame:
    """Store the daily summaries as table ``daily_sessions`` and report from that table alone."""
    summaries = daily_summaries(load(spark, base, "website_activity"))
    return range_report(publish_and_read(summaries, table_root, "daily_sessions"))


def save_session_range_report(spark: SparkSession, base: str) -> DataFrame:
    return publish_session_range_report(spark, base, default_table_root(spark))
