"""Structured Streaming versions of the clickstream jobs.

The activity log is read as a file stream (new Parquet files are new events). Every
query first keeps each ``event_id`` once with a streaming ``dropDuplicates`` whose state
holds every id seen, so a copy is dropped however late or out of order it arrives. On a
large cluster, run these queries with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on local disk
and checkpoints it incrementally.

Results leave each micro-batch through ``foreachBatch`` writers that are idempotent per
batch id: every batch writes a new, never-overwritten version folder named after its
batch id, and readers take one complete version per batch. A query stopped at any point
and restarted from its checkpoint replays the unfinished batch into a fresh folder; the
replay has the same content, so no output row is lost or repeated.

- ``start_dedupe_activity``       clean events, appended (file sink, exactly once)
- ``start_recipe_view_counts``    views per recipe, snapshot after every batch
- ``start_session_summary``       per-session first/last time and events, snapshot
- ``start_events_per_minute``     events and views per minute window, snapshot
- ``start_active_sessions_sliding`` distinct sessions per 10-minute window sliding by 5
- ``start_payload_validation``    quarantine and parsed clean events, appended
- ``start_session_metrics``       corrected session metrics over all events so far, from
  a few facts kept per session
- ``start_visits``                visits split at idle gaps; a batch is merged into the
  stored visits, and past events are not read again
- ``start_late_events``           deliveries behind the stream's event-time high-water mark
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.payload import event_kind, field_whole_number, parse
from larder.functions.timing import mean_1dp, seconds_between
from larder.operators.sequence import running_extent
from larder.plans import clickstream
from larder.sources import default_table_root, schema_of, table_path

SOURCE_TABLE = "website_activity"


# ---------------------------------------------------------------------------
# Source


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream accepts: folders and globs as they are, one file as a glob."""
    if any(ch in path for ch in "*?[{"):
        return path
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{p.getParent().toString()}/{{{p.getName()}}}"
    return path


def activity_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The activity log as a stream, with its declared schema."""
    reader = spark.readStream.schema(schema_of(SOURCE_TABLE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def deduplicated(events: DataFrame) -> DataFrame:
    """Each event id once. The state keeps every id seen, so no late event is dropped."""
    return events.dropDuplicates(["event_id"])


def _kinds(events: DataFrame) -> DataFrame:
    v = parse("event_details")
    return events.withColumn("_v", v).withColumns(
        {"kind": event_kind("_v"), "recipe_id": field_whole_number("_v", "recipe_id")}
    ).drop("_v")


# ---------------------------------------------------------------------------
# Versioned outputs, one folder per batch id


def _version(epoch: int) -> str:
    return f"v{epoch:012d}-{uuid.uuid4().hex[:8]}"


def _complete_versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Batch id -> one complete version folder of that batch."""
    p, fs = _hadoop_path(spark, table_dir)
    if not fs.exists(p):
        return {}
    jvm = spark.sparkContext._jvm
    found: dict[int, str] = {}
    for status in fs.listStatus(p):
        child = status.getPath()
        name = child.getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            epoch = int(name[1:13])
            found.setdefault(epoch, child.toString())
    return found


def _write_version(df: DataFrame, table_dir: str, epoch: int) -> None:
    if epoch in _complete_versions(df.sparkSession, table_dir):
        # A replayed batch still has to run whole: the stream's own state is saved by running it.
        df.write.format("noop").mode("overwrite").save()
        return
    df.write.mode("errorifexists").parquet(f"{table_dir}/{_version(epoch)}")


def read_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (optionally of a batch before ``before``), or None."""
    versions = _complete_versions(spark, table_dir)
    epochs = sorted(e for e in versions if before is None or e < before)
    return spark.read.parquet(versions[epochs[-1]]) if epochs else None


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batches appended so far, one version per batch id."""
    versions = _complete_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[versions[e] for e in sorted(versions)])


def snapshot_writer(table_dir: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each batch's full result as a new version."""

    def write(batch: DataFrame, epoch: int) -> None:
        _write_version(finish(batch) if finish else batch, table_dir, epoch)

    return write


# ---------------------------------------------------------------------------
# Queries. Each returns the started StreamingQuery; outputs live under ``out_dir``.


def _start(df: DataFrame, checkpoint: str, mode: str, sink, trigger_once: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if trigger_once else w
    return w.start()


def start_dedupe_activity(
    events: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Append each event once to a Parquet table (file sink, exactly once)."""
    w = (
        deduplicated(events)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    return (w.trigger(availableNow=True) if trigger_once else w).start()


def start_recipe_view_counts(events: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running views per recipe id over de-duplicated view events."""
    views = _kinds(deduplicated(events)).where((F.col("kind") == "view_recipe") & F.col("recipe_id").isNotNull())
    counts = views.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("views"))
    return _start(counts, checkpoint, "complete", snapshot_writer(out_dir), trigger_once)


def _session_finish(batch: DataFrame) -> DataFrame:
    return batch.withColumn("duration_seconds", seconds_between("first_event", "last_event"))


def start_session_summary(events: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Per-session events, first and last time; late events update their session."""
    d = deduplicated(events).where(F.col("session_id").isNotNull())
    s = d.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    return _start(s, checkpoint, "complete", snapshot_writer(out_dir, _session_finish), trigger_once)


def _window_finish(batch: DataFrame) -> DataFrame:
    cols = [c for c in batch.columns if c != "window"]
    return batch.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        *cols,
    )


def start_events_per_minute(events: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Events and recipe views per one-minute window of event time, late events included."""
    k = _kinds(deduplicated(events))
    per_minute = k.groupBy(F.window("event_timestamp", "1 minute")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("kind") == "view_recipe").alias("views")
    )
    return _start(per_minute, checkpoint, "complete", snapshot_writer(out_dir, _window_finish), trigger_once)


def start_active_sessions_sliding(
    events: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True, length: str = "10 minutes", slide: str = "5 minutes"
) -> StreamingQuery:
    """Distinct sessions per sliding window: (window, session) pairs de-duplicated, then counted."""
    pairs = (
        events.where(F.col("session_id").isNotNull())
        .select(F.window("event_timestamp", length, slide).alias("window"), "session_id")
        .dropDuplicates(["window", "session_id"])
    )
    counts = pairs.groupBy("window").agg(F.count(F.lit(1)).alias("sessions"))
    return _start(counts, checkpoint, "complete", snapshot_writer(out_dir, _window_finish), trigger_once)


def start_payload_validation(events: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Route each new event once: bad payloads to ``quarantine``, parsed good ones to ``clean``."""

    def route(batch: DataFrame, epoch: int) -> None:
        checked = clickstream.checked(batch).persist()
        _write_version(clickstream.rejected(checked), f"{out_dir}/quarantine", epoch)
        _write_version(clickstream.parsed_fields(checked.where("_valid")), f"{out_dir}/clean", epoch)
        checked.unpersist()

    return _start(deduplicated(events), checkpoint, "append", route, trigger_once)


CLEAN_SCHEMA = "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_details string"


def _with_previous(fresh: DataFrame, table_dir: str, epoch: int) -> DataFrame:
    """``fresh`` rows after those of the last snapshot before ``epoch``."""
    previous = read_snapshot(fresh.sparkSession, table_dir, before=epoch)
    return fresh if previous is None else previous.unionByName(fresh)


def _first_steps(steps: DataFrame) -> DataFrame:
    """Each session's first recipe view and the searches before it; all searches while it has no view."""
    at = F.struct("event_timestamp", "event_id")
    views = steps.where(F.col("kind") == "view_recipe").groupBy("session_id").agg(F.min(at).alias("view"))
    open_or_early = F.col("view").isNull() | (at <= F.col("view"))
    return steps.join(views, "session_id", "left").where(open_or_early).drop("view")


def _metrics(spans: DataFrame, steps: DataFrame) -> DataFrame:
    """One row: sessions, their mean duration and their mean searches before the first view."""
    whole = "decimal(38,0)"
    durations = spans.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(seconds_between("first_event", "last_event").cast(whole)).alias("_ds"),
    )
    viewers = steps.groupBy("session_id").agg(
        F.count_if(F.col("kind") == "search").alias("searches"), F.max(F.col("kind") == "view_recipe").alias("views")
    )
    searches = viewers.where("views").agg(F.sum(F.col("searches").cast(whole)).alias("_ss"), F.count(F.lit(1)).alias("_sn"))
    return durations.crossJoin(searches).select(
        "sessions",
        mean_1dp("_ds", "sessions").alias("avg_session_duration"),
        mean_1dp("_ss", "_sn").alias("avg_searches_to_recipe_view"),
    )


def start_session_metrics(events: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """The corrected session metrics over all events seen so far, after every batch.

    Past events are not read again. Each session keeps its first and last time, its first
    recipe view and the searches before that view, which late events can only add to or cut.
    """
    spans_dir, steps_dir = f"{out_dir}/spans", f"{out_dir}/steps"

    def update(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # Kept, so that the batch is read and parsed once for both tables.
        k = _kinds(batch.where(F.col("session_id").isNotNull())).select("event_id", "session_id", "event_timestamp", "kind").persist()
        fresh = k.select("session_id", F.col("event_timestamp").alias("first_event"), F.col("event_timestamp").alias("last_event"))
        spans = _with_previous(fresh, spans_dir, epoch).groupBy("session_id").agg(
            F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event")
        )
        _write_version(spans, spans_dir, epoch)
        steps = k.where(F.col("kind").isin("search", "view_recipe"))
        _write_version(_first_steps(_with_previous(steps, steps_dir, epoch)), steps_dir, epoch)
        k.unpersist()
        _write_version(_metrics(read_snapshot(spark, spans_dir), read_snapshot(spark, steps_dir)), f"{out_dir}/result", epoch)

    return _start(deduplicated(events), checkpoint, "append", update, trigger_once)


def join_visits(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Visits made of pieces of visits: pieces of a session at most ``gap_seconds`` apart are one.

    Pieces from one batch lie more than the gap apart, so a session has few of them.
    """
    by_start = Window.partitionBy("session_id").orderBy("visit_start", "visit_end")
    reached = F.max("visit_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col("visit_start") - reached > F.expr(f"INTERVAL '{gap_seconds}' SECOND"))
    numbered = pieces.withColumn("_new", apart.cast("int")).withColumn(
        "visit", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("session_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events")
    )


def start_visits(
    events: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True, gap_seconds: int = clickstream.VISIT_GAP_SECONDS
) -> StreamingQuery:
    """Visits split at idle gaps. New events extend, add or join stored visits; past events are not read again."""

    def update(batch: DataFrame, epoch: int) -> None:
        fresh = clickstream.inactivity_sessions(batch, gap_seconds, copies=False)
        _write_version(join_visits(_with_previous(fresh, f"{out_dir}/sessions", epoch), gap_seconds), f"{out_dir}/sessions", epoch)

    # Payloads are left out before copies are dropped, because that step shuffles every column.
    timed = events.select("event_id", "session_id", "event_timestamp")
    return _start(deduplicated(timed), checkpoint, "append", update, trigger_once)


LATE_EVENT_COLUMNS = (
    "event_id bigint, session_id string, event_timestamp timestamp_ntz, high_water timestamp_ntz, "
    "lateness_seconds bigint, late boolean"
)
ROWS_PER_BLOCK = 1 << 20


def start_late_events(
    events: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True, allowed_seconds: int = 3600
) -> StreamingQuery:
    """Flag deliveries whose event time is more than ``allowed_seconds`` behind the high-water mark.

    The mark is the latest event time delivered so far, in the order of files (by the time
    they were written) and of rows within a file. ``events`` must read files directly. The
    mark at the end of a batch is stored, so a replayed batch sees the same one.
    """
    file_time = F.lpad(F.unix_micros("_metadata.file_modification_time").cast("string"), 20, "0")
    row = F.col("_metadata.row_index")
    block = F.lpad(F.floor(row / ROWS_PER_BLOCK).cast("string"), 12, "0")
    delivered = events.select(
        "event_id",
        "session_id",
        "event_timestamp",
        F.concat_ws("|", file_time, "_metadata.file_path", block).alias("block"),
        row.alias("row"),
    )

    def flag(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        previous = read_snapshot(spark, f"{out_dir}/high_water", before=epoch)
        mark = previous if previous is not None else spark.createDataFrame([(None,)], "mark timestamp_ntz")
        so_far = running_extent(batch, [], "row", "event_timestamp", F.col("block"), "_low", "_high").crossJoin(F.broadcast(mark))
        rows = so_far.withColumn("high_water", F.greatest("mark", "_high"))
        rows = rows.withColumn("lateness_seconds", F.timestamp_diff("SECOND", F.col("event_timestamp"), F.col("high_water")))
        late = F.coalesce(F.col("lateness_seconds") > F.lit(allowed_seconds), F.lit(False))
        arrival = F.struct(F.lit(epoch).cast("bigint").alias("batch"), "block", "row")
        out = rows.select(
            "event_id", "session_id", "event_timestamp", "high_water", "lateness_seconds", late.alias("late"), arrival.alias("arrival")
        )
        _write_version(out, f"{out_dir}/flags", epoch)
        new_mark = batch.agg(F.max("event_timestamp").alias("_m")).crossJoin(mark).select(F.greatest("_m", "mark").alias("mark"))
        _write_version(new_mark, f"{out_dir}/high_water", epoch)

    return _start(delivered, checkpoint, "append", flag, trigger_once)


def read_late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every event once, judged by its first delivery."""
    arrival = "arrival struct<batch: bigint, block: string, row: bigint>"
    flags = read_appended(spark, f"{out_dir}/flags", f"{LATE_EVENT_COLUMNS}, {arrival}")
    columns = [c for c in flags.columns if c not in ("event_id", "arrival")]
    first = flags.groupBy("event_id").agg(F.min_by(F.struct(*columns), "arrival").alias("first"))
    return first.select("event_id", "first.*")


# ---------------------------------------------------------------------------
# Run a stream over a folder of stored tables to the end of its input; return the result.


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = f"{default_table_root(spark)}/streams/{name}-{uuid.uuid4().hex[:8]}"
    return f"{root}/out", f"{root}/checkpoint"


def _drain(spark: SparkSession, base: str, name: str, start) -> str:
    out, checkpoint = _run_dirs(spark, name)
    query = start(activity_stream(spark, table_path(base, SOURCE_TABLE)), out, checkpoint)
    query.awaitTermination()
    return out


def run_stream_dedupe_activity(spark, base):
    out = _drain(spark, base, "dedupe_activity", start_dedupe_activity)
    return spark.read.parquet(out).select(*clickstream.EVENT_COLUMNS)


def run_stream_recipe_view_counts(spark, base):
    return read_snapshot(spark, _drain(spark, base, "recipe_view_counts", start_recipe_view_counts))


def run_stream_session_summary(spark, base):
    out = _drain(spark, base, "session_summary", start_session_summary)
    return read_snapshot(spark, out).select("session_id", "events", "first_event", "last_event", "duration_seconds")


def run_stream_events_per_minute(spark, base):
    out = _drain(spark, base, "events_per_minute", start_events_per_minute)
    return read_snapshot(spark, out).select("window_start", "window_end", "events", "views")


def run_stream_active_sessions_sliding(spark, base):
    out = _drain(spark, base, "active_sessions_sliding", start_active_sessions_sliding)
    return read_snapshot(spark, out).select("window_start", "window_end", "sessions")


def run_stream_payload_validation(spark, base):
    out = _drain(spark, base, "payload_validation", start_payload_validation)
    return read_appended(
        spark, f"{out}/quarantine", CLEAN_SCHEMA + ", reason string"
    )


def run_stream_session_metrics(spark, base):
    return read_snapshot(spark, f"{_drain(spark, base, 'session_metrics', start_session_metrics)}/result")


def run_stream_visits(spark, base):
    out = _drain(spark, base, "visits", start_visits)
    return read_snapshot(spark, f"{out}/sessions").select("session_id", "visit", "visit_start", "visit_end", "events")


def run_stream_late_events(spark, base):
    return read_late_events(spark, _drain(spark, base, "late_events", start_late_events))
