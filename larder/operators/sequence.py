"""Ordered computations within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(session)`` sends every row of a session to one task; an
automated session holding a tenth (or a third) of all events would then run on a
single core. These operators split each group into *buckets* along its order (a time
bucket such as the minute of the timestamp, or a range of ids), and combine two small
pieces of work:

1. per (group, bucket) a one-row summary (row count, extreme values), rolled over the
   buckets of the group with a window over the *summary* table, which has one row per
   bucket rather than one per event;
2. the ordered computation inside each (group, bucket), a window whose partitions are
   bounded by the bucket width, not by the group size.

The bucket expression must be monotone in the ordering (a coarsening of it), so that
bucket order and row order agree. Groups may be NULL; a NULL group is one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.functions.timing import epoch_seconds

BUCKET_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
# Stands for a NULL key beside its NULL mark, and sorts a NULL bucket first.
LOWEST = -(1 << 31)


def _cols(cs) -> list[str]:
    return [cs] if isinstance(cs, str) else list(cs)


def _keyed(df: DataFrame, group: Sequence[str], bucket: Column) -> tuple[DataFrame, list[str]]:
    """Add ``_bucket`` and keys that stand for ``group`` without NULLs; return the frame and the keys.

    A NULL-safe join hashes other expressions than a window over the same columns, which
    costs a second shuffle of all rows. Plain keys without NULLs share one.
    """
    keyed = df.withColumn("_bucket", bucket)
    names = {"_bucket": "_bucket"} | {c: f"_key_{i}" for i, c in enumerate(group)}
    types = {c: keyed.schema[c].dataType for c in names}
    lowest = {c: F.lit("") if isinstance(t, StringType) else F.lit(LOWEST).cast(t) for c, t in types.items()}
    marks = {f"_null_{i}": F.isnull(c) for i, c in enumerate(group)}
    filled = {name: F.coalesce(F.col(c), lowest[c]) for c, name in names.items()}
    return keyed.withColumns(marks | filled), [*marks, *(names[c] for c in group)]


def time_bucket(ts: str, unit: str = "minute") -> Column:
    """A coarsening of a timestamp usable as a bucket (``minute``, ``hour``, ``day``).

    It counts units since 1970 on the zone-less clock, so clock changes don't matter.
    """
    return F.floor(epoch_seconds(ts) / BUCKET_SECONDS[unit]).cast("bigint")


def id_bucket(id_col: str, width: int = 1 << 20) -> Column:
    """Ranges of ``width`` consecutive ids, as a bucket for id-ordered computations."""
    return F.floor(F.col(id_col) / F.lit(width)).cast("long")


def number_within(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], bucket: Column, out: str = "position"
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order`` (ties broken arbitrarily).

    ``bucket`` must be a coarsening of the first ordering key.
    """
    g = _cols(group)
    b, keys = _keyed(df, g, bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    j = b.join(offsets, [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return j.withColumn(out, (F.col("_before") + F.row_number().over(inside)).cast("int")).drop(*keys, "_bucket", "_before")


def running_extent(
    df: DataFrame,
    group: str | Sequence[str],
    order: str,
    value: str,
    bucket: Column,
    lowest: str = "running_min",
    highest: str = "running_max",
) -> DataFrame:
    """Smallest and largest ``value`` over rows of the group whose ``order`` is at most the row's own.

    Rows with equal ``order`` are peers and see each other (a RANGE frame).
    """
    g = _cols(group)
    b, keys = _keyed(df, g, bucket)
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.min(value).alias("_bmin"), F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        *keys, "_bucket", F.min("_bmin").over(earlier).alias("_pmin"), F.max("_bmax").over(earlier).alias("_pmax")
    )
    j = b.join(prefix, [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        j.withColumn(lowest, F.least(F.col("_pmin"), F.min(value).over(inside)))
        .withColumn(highest, F.greatest(F.col("_pmax"), F.max(value).over(inside)))
        .drop(*keys, "_bucket", "_pmin", "_pmax")
    )


def next_in_order(
    df: DataFrame, group: str | Sequence[str], order: Sequence[str], value: str, bucket: Column, out: str = "next_value"
) -> DataFrame:
    """``value`` of the following row of the same group in ``order`` (NULL for the last row).

    ``order`` lists column names, all ascending, that order rows strictly.
    """
    g = _cols(group)
    b, keys = _keyed(df, g, bucket)
    key = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    firsts = b.groupBy(*keys, "_bucket").agg(F.min(key).alias("_first"))
    following = Window.partitionBy(*keys).orderBy("_bucket")
    carry = firsts.select(*keys, "_bucket", F.lead("_first").over(following)["_v"].alias("_carry"))
    j = b.join(carry, [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return j.withColumn(out, F.coalesce(F.lead(value).over(inside), F.col("_carry"))).drop(*keys, "_bucket", "_carry")


def split_on_gaps(
    df: DataFrame,
    group: str | Sequence[str],
    ts: str,
    gap_seconds: int,
    bucket: Column | None,
    out: str = "visit",
    end: str | None = None,
) -> DataFrame:
    """Number runs of rows separated by more than ``gap_seconds`` of silence, 1, 2, ... per group.

    A row starts a new run when the time since the previous row of its group (in ``ts``
    order) exceeds the gap; equal timestamps never split. Rows that last from ``ts`` to ``end``
    are silent from their end on; they must not overlap.

    With ``bucket`` None the rows are shuffled once and one task takes each group whole, which
    suits rows that are few in every group, such as summaries of half-hours.
    """
    end = end or ts
    g = _cols(group)
    longest = F.expr(f"INTERVAL '{gap_seconds}' SECOND")
    if bucket is None:
        whole = Window.partitionBy(*g).orderBy(ts)
        before = F.lag(end).over(whole)
        apart = before.isNull() | (F.col(ts).cast("timestamp_ntz") - before.cast("timestamp_ntz") > longest)
        running = whole.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn("_start", F.when(apart, 1).otherwise(0)).withColumn(out, F.sum("_start").over(running).cast("int")).drop("_start")
    b, keys = _keyed(df, g, bucket)
    order_b = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max(end).alias("_bmax"))
    prev_max = per_bucket.select(*keys, "_bucket", F.lag("_bmax").over(order_b).alias("_prev_bucket_max"))
    j = b.join(prev_max, [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    prev = F.coalesce(F.lag(end).over(inside), F.col("_prev_bucket_max"))
    gap = F.col(ts).cast("timestamp_ntz") - prev.cast("timestamp_ntz")
    starts = j.withColumn("_start", F.when(prev.isNull() | (gap > longest), 1).otherwise(0))
    starts = starts.drop("_prev_bucket_max")
    per_bucket_starts = starts.groupBy(*keys, "_bucket").agg(F.sum("_start").alias("_s"))
    earlier = order_b.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket_starts.select(*keys, "_bucket", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_runs_before"))
    k = starts.join(offsets, [*keys, "_bucket"])
    running = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return k.withColumn(out, (F.col("_runs_before") + F.sum("_start").over(running)).cast("int")).drop(
        *keys, "_bucket", "_start", "_runs_before"
    )
