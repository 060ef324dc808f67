"""Range figures from daily sketches compared with exact counts over the log."""

import bisect
import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import ranges
from larder.plans.clickstream import session_durations
from larder.sources import load, read_latest


def assert_close(rows, seen, began):
    """``seen``: (day, session) pairs; ``began``: (day, seconds) of every session."""
    for last_day, days, sessions, *quantiles in rows:
        inside = lambda day: last_day - dt.timedelta(days=days) < day <= last_day
        exact = len({s for day, s in seen if inside(day)})
        assert abs(sessions - exact) <= max(1, 0.02 * exact)
        durations = sorted(seconds for day, seconds in began if inside(day))
        n = len(durations)
        for share, value in zip((0.5, 0.9, 0.99), quantiles):
            if not n:
                assert value is None
                continue
            low, high = bisect.bisect_left(durations, value) + 1, bisect.bisect_right(durations, value)
            assert low <= high and low - 0.01 * n - 1 <= share * n <= high + 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_ranges_from_the_stored_table(spark, request, which, scratch_dir):
    base, root = request.getfixturevalue(which), f"{scratch_dir}/ranges-{which}"
    events = load(spark, base, "website_activity")
    rows = [tuple(r) for r in ranges.publish_session_range_report(spark, base, root).collect()]
    seen = {tuple(r) for r in events.where("session_id is not null").select(F.to_date("event_timestamp"), "session_id").collect()}
    began = [tuple(r) for r in session_durations(events).select(F.to_date("first_event"), "duration_seconds").collect()]
    assert sorted(r[:2] for r in rows) == sorted((day, n) for day in {d for d, _ in seen} for n in (7, 30))
    assert_close(rows, seen, began)
    other = ranges.range_report(read_latest(spark, root, "daily_sessions"), (1, 3, 400)).collect()
    assert len(other) == 3 * len({d for d, _ in seen})
    assert_close([tuple(r) for r in other], seen, began)


def test_days_on_which_no_session_began(spark):
    first, last = dt.datetime(2026, 6, 1, 23), dt.datetime(2026, 6, 5, 1)
    events = spark.createDataFrame(
        [(1, "s", first, None), (2, "s", last, None), (3, None, last + dt.timedelta(days=9), None)],
        "event_id long, session_id string, event_timestamp timestamp_ntz, event_details string",
    )
    rows = ranges.range_report(ranges.daily_summaries(events), (1, 7)).orderBy("last_day", "days").collect()
    whole = int((last - first).total_seconds())
    assert [tuple(r) for r in rows] == [
        (first.date(), 1, 1, whole, whole, whole),
        (first.date(), 7, 1, whole, whole, whole),
        (last.date(), 1, 1, None, None, None),
        (last.date(), 7, 1, whole, whole, whole),
    ]
