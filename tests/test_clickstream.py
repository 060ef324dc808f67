import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions.timing import seconds_between
from larder.plans import clickstream
from larder.operators.sequence import id_bucket, number_within, running_extent, split_on_gaps, time_bucket
from support import sql_rows

JOBS = [
    "event_positions",
    "first_view_positions",
    "running_session_span",
    "recipe_view_counts",
    "most_viewed_recipe",
    "unique_sessions",
    "dedupe_activity",
    "payload_fields",
    "malformed_payloads",
    "event_type_counts",
    "daily_activity",
    "session_durations",
    "top_sessions_by_events",
    "searches_before_first_view",
    "session_metrics_corrected",
    "session_funnel",
    "recipe_view_totals",
    "recipe_save_rate",
    "popular_searches",
    "next_viewed_recipes",
    "inactivity_sessions",
    "recipe_view_paths",
]


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_details string")


T0 = dt.datetime(2026, 6, 1, 12, 0, 0)


def _t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_positions_with_copies_and_null_session(spark):
    rows = [
        (3, "s", _t(10), "{}"),
        (3, "s", _t(10), "{}"),
        (1, "s", _t(10), "{}"),
        (2, "s", _t(5), "{}"),
        (9, None, _t(1), "{}"),
        (8, None, _t(2), "{}"),
    ]
    got = number_within(
        _events(spark, rows), "session_id", [F.col("event_timestamp"), F.col("event_id")], time_bucket("event_timestamp", "second"), "p"
    )
    out = sorted((r.session_id or "", r.event_id, r.p) for r in got.collect())
    assert out == [("", 8, 2), ("", 9, 1), ("s", 1, 2), ("s", 2, 1), ("s", 3, 3), ("s", 3, 4)]


def test_running_extent_across_id_buckets(spark):
    rows = [(i, "s", _t((i * 37) % 11), "{}") for i in range(1, 40)] + [(5, "s", _t((5 * 37) % 11), "{}")]
    df = _events(spark, rows)
    got = running_extent(df, "session_id", "event_id", "event_timestamp", id_bucket("event_id", 4), "lo", "hi")
    want = running_extent(df, "session_id", "event_id", "event_timestamp", F.lit(0), "lo", "hi")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    by_id = {r.event_id: (r.lo, r.hi) for r in got.collect()}
    ts = {i: _t((i * 37) % 11) for i in range(1, 40)}
    for i in range(1, 40):
        seen = [ts[j] for j in ts if j <= i]
        assert by_id[i] == (min(seen), max(seen))


def test_gap_split_crosses_buckets(spark):
    # gaps: 10 min, 31 min, exactly 30 min, 2 h
    offsets = [0, 600, 600 + 1860, 600 + 1860 + 1800, 600 + 1860 + 1800 + 7200]
    rows = [(i, "s", _t(o), "{}") for i, o in enumerate(offsets)] + [(99, "s", _t(600), "{}")]
    got = split_on_gaps(_events(spark, rows), "session_id", "event_timestamp", 1800, time_bucket("event_timestamp", "minute"))
    visits = {r.event_id: r.visit for r in got.collect()}
    assert visits == {0: 1, 1: 1, 99: 1, 2: 2, 3: 2, 4: 3}


def test_rows_that_last_are_silent_from_their_end_on(spark):
    pieces = spark.createDataFrame(
        [("s", _t(0), _t(1500)), ("s", _t(3300), _t(3400)), ("s", _t(5201), _t(5201))], "id string, start timestamp_ntz, stop timestamp_ntz"
    )
    got = split_on_gaps(pieces, "id", "start", 1800, time_bucket("start"), end="stop")
    assert sorted((r.start, r.visit) for r in got.collect()) == [(_t(0), 1), (_t(3300), 1), (_t(5201), 2)]


def test_gap_split_of_whole_groups_equals_that_of_buckets(spark):
    rows = [(i, "ab"[i % 2], _t((i * i * 97) % 40000), "{}") for i in range(60)]
    whole, by_minute = (
        split_on_gaps(_events(spark, rows), "session_id", "event_timestamp", 600, bucket) for bucket in (None, time_bucket("event_timestamp"))
    )
    got = sorted(map(tuple, whole.collect()))
    assert got == sorted(map(tuple, by_minute.collect())) and len({r[-1] for r in got}) > 5


def test_visits_shuffle_events_once_and_their_pieces_once(spark):
    visits = clickstream.inactivity_sessions(_events(spark, [(1, "s", _t(0), "{}")]))
    assert visits._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("gap,visits", [(0, [2, 1, 1, 1]), (1, [3, 1, 1]), (600, [4, 1]), (1800, [5])])
def test_visits_for_any_gap_count_copies_once(spark, gap, visits):
    rows = [(i, "s", _t(at), "{}") for i, at in enumerate([599, 599, 600, 1199, 1800])] + [(2, "s", _t(600), "{}")]
    got = clickstream.inactivity_sessions(_events(spark, rows), gap).orderBy("visit").collect()
    assert [r.events for r in got] == visits and [r.visit for r in got] == list(range(1, len(visits) + 1))


def test_escaped_event_names_are_still_counted(spark):
    # made-up payloads: plain, escaped, in capitals, of another kind
    texts = ['{"event":"view_recipe"}', '{"event":"view\\u005frecipe"}', '{"event":"VIEW_RECIPE"}', '{"event":"login"}', None]
    events = _events(spark, [(i, "s", _t(i), text) for i, text in enumerate(texts)])
    assert sorted(r.event_id for r in clickstream.kinds(events, "view_recipe").collect()) == [0, 1, 2]


def test_checked_events_are_either_rejected_or_parsed(spark):
    # made-up payloads: usable, missing, broken
    events = _events(spark, [(1, "s", _t(0), '{"event":"login"}'), (2, "s", _t(0), None), (3, "s", _t(0), '{"event":')])
    checked = clickstream.checked(events)
    assert {r.event_id: r.reason for r in clickstream.rejected(checked).collect()} == {2: "missing", 3: "invalid"}
    assert {r.event_id: r.event for r in clickstream.parsed_fields(checked).where("valid").collect()} == {1: "login"}


def test_session_metrics_rounding_is_exact(spark):
    # made-up events: one session, spans 0 and 1 second, so the mean is exactly 0.5
    rows = [(1, "s", _t(0), '{"event":"search"}'), (2, "s", dt.datetime(2026, 6, 1, 12, 0, 1, 500000), '{"event":"view_recipe"}')]
    out = clickstream.session_metrics(_events(spark, rows)).collect()[0]
    assert out.avg_session_duration == 0.5
    assert out.avg_searches_to_recipe_view == 2.0


def test_empty_log_gives_one_row_of_nulls(spark):
    empty = _events(spark, [])
    assert clickstream.session_metrics(empty).collect()[0] == (None, None)
    assert clickstream.session_metrics_corrected(empty).collect()[0] == (0, None, None)
    assert clickstream.unique_sessions(empty).collect()[0][0] == 0


def test_approx_unique_sessions_within_two_percent(spark, sf01):
    exact = clickstream.run_unique_sessions(spark, sf01).collect()[0][0]
    approx = clickstream.run_approx_unique_sessions(spark, sf01).collect()[0][0]
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_daily_sessions_within_two_percent(spark, sf01):
    exact = {r.day: r.sessions for r in clickstream.run_daily_activity(spark, sf01).collect() if r.sessions}
    approx = {r.day: r.approx_sessions for r in clickstream.run_approx_daily_sessions(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.02 * n


def test_duration_quantiles_are_close_ranks(spark, sf01):
    durations = sorted(r.duration_seconds for r in clickstream.run_session_durations(spark, sf01).collect())
    n = len(durations)
    got = clickstream.run_approx_session_duration_quantiles(spark, sf01).collect()[0]
    for q, value in zip((0.5, 0.9, 0.99), got):
        ranks = [i + 1 for i, d in enumerate(durations) if d == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_recipes_match_true_counts(spark, sf01):
    truth = {r[0]: r[1] for r in sql_rows(sf01, clickstream.sql("recipe_view_totals"))}
    total = sum(truth.values())
    got = clickstream.run_approx_top_recipes(spark, sf01).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    tenth = sorted(truth.values(), reverse=True)[9]
    for r in got:
        assert abs(r.approx_views - truth[r.recipe_id]) <= 0.001 * total
    must = {k for k, v in truth.items() if v > tenth + 0.002 * total}
    assert must <= {r.recipe_id for r in got}


def test_invalid_recipe_payloads_set_aside(spark, sf01):
    from larder.sources import load

    bad = clickstream.invalid_recipe_payloads(load(spark, sf01, "website_activity")).collect()
    assert bad and all(r.json_payload is not None for r in bad)
    ok = {r.json_payload for r in clickstream.run_recipe_view_counts(spark, sf01).collect() if r.recipe_id is not None}
    assert not ok & {r.json_payload for r in bad}


def _session_of(spark, payloads):
    """Events of one made-up session, a minute apart."""
    rows = [(i, "s", dt.datetime(2026, 7, 1, 12, i), text) for i, text in enumerate(payloads)]
    return spark.createDataFrame(rows, "event_id long, session_id string, event_timestamp timestamp_ntz, event_details string")


def test_payload_must_be_one_json_object(spark):
    # Payloads made up for this test, most of them broken on purpose.
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},0', '{"a":1},null', '{"a":1', "[1]", "", None, '{"a":1,"a":2}']
    valid = {r.event_id: r.valid for r in clickstream.payload_fields(_session_of(spark, texts)).collect()}
    assert [valid[i] for i in range(len(texts))] == [True, True] + [False] * 9


def test_recipe_id_keeps_its_literal_digits(spark):
    texts = ['{"event":"view_recipe","recipe_id":%s}' % n for n in ("7.50", "7.0", "1e2", "12", '"7"', "null")]
    got = {r.json_payload: r.recipe_id for r in clickstream.recipe_view_counts(_session_of(spark, texts)).collect()}
    assert [got[t] for t in texts] == ["7.50", "7.0", "1e2", "12", "7", None]


def test_positions_do_not_depend_on_the_session_zone(spark):
    # In New York the clock jumps from 02:00 to 03:00 on this day.
    times = [dt.datetime(2026, 3, 8, 1, 59), dt.datetime(2026, 3, 8, 2, 45), dt.datetime(2026, 3, 8, 3, 10)]
    rows = [(i, "s", at, None) for i, at in enumerate(times)]
    events = spark.createDataFrame(rows, "event_id long, session_id string, event_timestamp timestamp_ntz, event_details string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.event_id: r.event_position for r in clickstream.event_positions(events).collect()}
        gaps = events.selectExpr("min(event_timestamp) a", "max(event_timestamp) b").select(seconds_between("a", "b")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {0: 1, 1: 2, 2: 3}
    assert gaps == 71 * 60


def test_view_totals_shuffle_no_payloads(spark, sf001):
    plan = clickstream.run_recipe_view_totals(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Aggregate") :].split("\n")
    aggregates = [line for line in below if "Aggregate" in line]
    assert aggregates and not any("event_details" in line for line in aggregates)


@pytest.mark.parametrize(
    "text, is_object, recipe_id",
    [
        ('{"recipe_id": 7.50}', True, "7.50"),
        ('{"x": {"recipe_id": 7.0}, "recipe_id": 7.00}', True, "7.00"),
        ('{"recipe_id": 7.00, "x": [{"recipe_id": 7.0}]}', True, "7.00"),
        ('{"a": "recipe_id", "b": "\\"recipe_id\\": 3.0", "recipe_id": 3}', True, "3"),
        ('{"recipe_id": "07"}', True, "07"),
        ('{"recipe_id": null}', True, None),
        ('{"Recipe_id": 5}', True, None),
        ('{"recipe_id": 1}]', False, None),
        ('{"recipe_id": 1}] junk', False, None),
        ('{"recipe_id": 1}, 2', False, None),
        ('{"recipe_id": 1} {"b": 2}', False, None),
        ('{"recipe_id": 1', False, None),
        ('["recipe_id"]', False, None),
        ("", False, None),
        (None, False, None),
    ],
)
def test_payload_is_one_whole_object_and_numbers_keep_their_digits(spark, text, is_object, recipe_id):
    from larder.functions.payload import is_object_text, literal_text

    row = spark.createDataFrame([(text,)], "t string").select(
        is_object_text("t").alias("ok"), literal_text("t", "recipe_id").alias("id")
    ).first()
    assert (row.ok, row.id) == (is_object, recipe_id)
