import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder import streaming
from larder.plans import clickstream, plain_sql
from larder.sources import load
from support import normalise, sql_rows


def _split_source(base, parts=4, seed=11):
    """Copy the activity log into ``parts`` files of shuffled rows, for arrival in turns."""
    table = pq.read_table(os.path.join(base, "website_activity.parquet"))
    order = np.random.default_rng(seed).permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    return [table.take(c) for c in chunks]


def _run_in_two_steps(spark, base, start, parts=4):
    src = tempfile.mkdtemp(prefix="larder-stream-src-")
    work = tempfile.mkdtemp(prefix="larder-stream-out-")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    chunks = _split_source(base, parts)
    for i, chunk in enumerate(chunks[: parts // 2]):
        pq.write_table(chunk, os.path.join(src, f"part-{i}.parquet"))
    start(streaming.activity_stream(spark, src, max_files_per_trigger=1), out, checkpoint).awaitTermination()
    # a restart from the checkpoint picks up only the files that arrived since
    for i, chunk in enumerate(chunks[parts // 2 :], start=parts // 2):
        pq.write_table(chunk, os.path.join(src, f"part-{i}.parquet"))
    start(streaming.activity_stream(spark, src, max_files_per_trigger=1), out, checkpoint).awaitTermination()
    return out


def _same(got_df, want_rows):
    assert normalise([tuple(r) for r in got_df.collect()]) == normalise(want_rows)


def test_dedupe_survives_restart(spark, sf01):
    out = _run_in_two_steps(spark, sf01, streaming.start_dedupe_activity)
    got = spark.read.parquet(out).select(*clickstream.EVENT_COLUMNS)
    _same(got, sql_rows(sf01, plain_sql("larder.streaming", "stream_dedupe_activity")))


def test_payload_validation_clean_side_has_every_valid_event_once(spark, sf01):
    out = _run_in_two_steps(spark, sf01, streaming.start_payload_validation)
    clean = streaming.read_appended(
        spark,
        out + "/clean",
        "event_id bigint, session_id string, event_timestamp timestamp_ntz, valid boolean, event string, page string, query string, recipe_id bigint",
    )
    want = clickstream.payload_fields(load(spark, sf01, "website_activity")).where(F.col("valid"))
    assert clean.count() == clean.select("event_id").distinct().count() == want.count()
    assert clean.exceptAll(want).count() == 0


def _first_deliveries(rows, allowed=3600):
    """Event id -> (seconds behind the latest earlier time, late), one delivery after the other."""
    mark, found = None, {}
    for event_id, at in rows:
        mark = at if mark is None else max(mark, at)
        behind = int((mark - at).total_seconds())
        found.setdefault(event_id, (behind, behind > allowed))
    return found


def test_late_events_of_a_single_file_match_a_pass_in_row_order(spark, sf001):
    stored = pq.read_table(f"{sf001}/website_activity.parquet", columns=["event_id", "event_timestamp"]).to_pydict()
    want = _first_deliveries(zip(stored["event_id"], stored["event_timestamp"]))
    got = {r.event_id: (r.lateness_seconds, r.late) for r in streaming.run_stream_late_events(spark, sf001).collect()}
    assert got == want and any(late for _, late in want.values())


def test_late_events_survive_a_restart(spark, sf001):
    flags = streaming.read_late_events(spark, _run_in_two_steps(spark, sf001, streaming.start_late_events))
    events = load(spark, sf001, "website_activity")
    assert flags.count() == events.select("event_id").distinct().count()
    assert flags.where("late <> (lateness_seconds > 3600)").count() == 0
    assert flags.where("late").count() > 0
