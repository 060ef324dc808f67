"""Hand-sized cases for report behaviours that look like slips but define the answers.

All names, places and events below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import clickstream, orders, places, tastes

CITY = "city_name string, state_abbr string, geo_location struct<lat: double, lon: double>"
SUP = "supplier_id bigint, supplier_name string, supplier_city string, supplier_state string"
ADDR = "address_id bigint, customer_id bigint, customer_city string, customer_state string"
CUST = "customer_id bigint, first_name string, last_name string, email string"
SURVEY = "customer_id bigint, tag_id bigint, is_active boolean"
EVENTS = "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_details string"


def _cities(spark, rows):
    return spark.createDataFrame(rows, CITY)


def test_padded_supplier_city_finds_no_place(spark):
    cities = _cities(spark, [("SPRINGFIELD", "IL", (39.8, -89.6))])
    suppliers = spark.createDataFrame([(1, "a", " springfield", "il"), (2, "b", "Springfield", "IL")], SUP)
    got = places.geocode_suppliers(suppliers, cities).collect()
    assert [r.supplier_id for r in got] == [2]


def test_name_with_two_points_takes_the_closer_one(spark):
    cities = _cities(spark, [("TWIN", "TX", (30.0, -97.0)), ("TWIN", "TX", (35.0, -97.0)), ("HUB", "TX", (34.9, -97.0))])
    customers = spark.createDataFrame([(1, "Ann", "Lee", "a@x")], CUST)
    addresses = spark.createDataFrame([(10, 1, " twin ", "tx")], ADDR)
    suppliers = spark.createDataFrame([(5, "s", "hub", "tx")], SUP)
    row = places.nearest_supplier(customers, addresses, suppliers, cities).collect()[0]
    assert row.supplier_id == 5 and row.distance_in_miles < 10


def test_rounded_distance_ties_go_to_the_lower_supplier(spark):
    cities = _cities(spark, [("HOME", "KS", (38.0, -98.0)), ("EAST", "KS", (38.0, -97.9)), ("WEST", "KS", (38.0, -98.1))])
    customers = spark.createDataFrame([(1, "Ann", "Lee", "a@x")], CUST)
    addresses = spark.createDataFrame([(10, 1, "home", "ks")], ADDR)
    suppliers = spark.createDataFrame([(9, "e", "east", "ks"), (4, "w", "west", "ks")], SUP)
    row = places.nearest_supplier(customers, addresses, suppliers, cities).collect()[0]
    assert row.supplier_id == 4


def test_missing_point_gives_null_distance_and_lowest_supplier(spark):
    cities = _cities(spark, [("VOID", "NM", None), ("HUB", "NM", (35.0, -106.0))])
    customers = spark.createDataFrame([(1, "Ann", "Lee", "a@x")], CUST)
    addresses = spark.createDataFrame([(10, 1, "void", "nm")], ADDR)
    suppliers = spark.createDataFrame([(7, "s", "hub", "nm"), (3, "t", "HUB", "NM")], SUP)
    row = places.nearest_supplier(customers, addresses, suppliers, cities).collect()[0]
    assert row.distance_in_miles is None and row.supplier_id == 3


def test_repeated_city_rows_repeat_affected_customers_and_inactive_ones_vanish(spark):
    cities = _cities(
        spark,
        [
            ("OAKLAND", "CA", (37.8, -122.3)),
            ("OAKLAND", "CA", (37.8, -122.3)),
            ("CHICAGO", "IL", (41.9, -87.6)),
            ("GARY", "IN", (41.6, -87.3)),
        ],
    )
    customers = spark.createDataFrame([(1, "Ann", "Lee", "a@x"), (2, "Bo", None, "b@x")], CUST)
    addresses = spark.createDataFrame([(10, 1, " Oakland", "ca "), (11, 2, "oakland", "CA")], ADDR)
    survey = spark.createDataFrame([(1, 5, True), (1, 5, True), (2, 6, False), (2, 7, None)], SURVEY)
    rows = places.affected_customers(spark, addresses, customers, cities, survey).collect()
    assert len(rows) == 2 and {r.customer_name for r in rows} == {"Ann Lee"}
    assert all(r.food_pref_count == 2 and r.chicago_distance_miles > 1000 for r in rows)


def test_missing_anchor_empties_affected_report(spark):
    cities = _cities(spark, [("OAKLAND", "CA", (37.8, -122.3)), ("CHICAGO", "IL", (41.9, -87.6))])
    customers = spark.createDataFrame([(1, "Ann", "Lee", "a@x")], CUST)
    addresses = spark.createDataFrame([(10, 1, "oakland", "ca")], ADDR)
    survey = spark.createDataFrame([(1, 5, True)], SURVEY)
    assert places.affected_customers(spark, addresses, customers, cities, survey).count() == 0


def test_inactive_answers_still_rank_in_preferences(spark):
    survey = spark.createDataFrame([(1, 1, False), (1, 2, None), (1, 3, True), (1, 4, True)], SURVEY)
    tags = spark.createDataFrame([(1, "b"), (2, "A"), (3, "a"), (4, "c")], "tag_id bigint, tag_property string")
    ranked = sorted((r.rank, r.tag_property) for r in tastes.ranked_customer_tags(survey, tags).collect())
    # code-point order puts upper case first
    assert ranked == [(1, "A"), (2, "a"), (3, "b")]


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


T = dt.datetime(2026, 7, 1, 9, 0, 0)


def test_view_metric_is_mean_position_of_every_view(spark):
    rows = [
        (1, "s", T, '{"event":"search"}'),
        (2, "s", T + dt.timedelta(seconds=5), '{"event":"view_recipe","recipe_id":"1"}'),
        (2, "s", T + dt.timedelta(seconds=5), '{"event":"view_recipe","recipe_id":"1"}'),
        (3, "s", T + dt.timedelta(seconds=9), '{"event":"VIEW_RECIPE","recipe_id":"2"}'),
    ]
    out = clickstream.session_metrics(_events(spark, rows)).collect()[0]
    # views at positions 2, 3 (copy, whose event's smallest view position is 2) and 4
    assert out.avg_searches_to_recipe_view == round((2 + 2 + 4) / 3, 1)


def test_running_span_follows_id_order_not_time(spark):
    rows = [(1, "s", T + dt.timedelta(seconds=60), "{}"), (2, "s", T, "{}"), (3, "s", T + dt.timedelta(seconds=30), "{}")]
    spans = {r.event_id: r.span_seconds for r in clickstream.running_session_span(_events(spark, rows)).collect()}
    assert spans == {1: 0, 2: 60, 3: 60}


def test_view_pattern_underscore_matches_any_character(spark):
    rows = [(1, "s", T, '{"event":"viewXrecipe"}'), (2, "s", T, '{"event":"view_recipe"}'), (3, "s", T, None)]
    got = {r.event_id for r in clickstream.first_view_positions(_events(spark, rows)).collect()}
    assert got == {1, 2}


def test_recipe_counts_group_by_exact_payload_text(spark):
    rows = [
        (1, "s", T, '{"event":"view_recipe","recipe_id":"7"}'),
        (2, "s", T, '{"event": "view_recipe", "recipe_id": 7}'),
        (3, "s", T, '{"event":"view_recipe","recipe_id":null}'),
        (4, "s", T, '{"event":"view_recipe","recipe_id":"7'),
    ]
    got = {r.json_payload: (r.recipe_id, r.recipe_views) for r in clickstream.recipe_view_counts(_events(spark, rows)).collect()}
    assert got['{"event":"view_recipe","recipe_id":"7"}'] == ("7", 1)
    assert got['{"event": "view_recipe", "recipe_id": 7}'] == ("7", 1)
    assert got['{"event":"view_recipe","recipe_id":null}'] == (None, 0)
    assert got['{"event":"view_recipe","recipe_id":"7'] == (None, 0)


def test_corrected_summary_takes_each_slot_from_one_line(spark):
    d = dt.date(2020, 1, 1)
    schema = "c_custkey bigint, c_mktsegment string"
    customer = spark.createDataFrame([(1, "automobile")], schema)
    orders_df = spark.createDataFrame(
        [(10, 1, d, "1-urgent")], "o_orderkey bigint, o_custkey bigint, o_orderdate date, o_orderpriority string"
    )
    lines = spark.createDataFrame(
        [(10, 100, 5.0, 9.0), (10, 101, 1.0, 9.0), (10, 102, 2.0, 3.0), (10, 103, 2.0, 1.0)],
        "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
    ).select(
        "l_orderkey", "l_partkey", F.col("l_quantity").cast("decimal(12,2)"), F.col("l_extendedprice").cast("decimal(12,2)")
    )
    row = orders.urgent_order_top_parts_corrected(customer, orders_df, lines).collect()[0]
    assert (row.part_1_key, row.part_2_key, row.part_3_key) == (100, 101, 102)
    assert float(row.part_1_quantity) == 5.0 and float(row.total_spent) == 21.0
    assert row.order_numbers == "10, 10, 10"


@pytest.mark.parametrize(
    "job,needs",
    [
        (orders.run_urgent_order_top_parts, ["WindowGroupLimit", "TakeOrderedAndProject"]),
        (places.run_nearest_supplier, ["WindowGroupLimit"]),
        (tastes.run_customer_top_preferences, ["WindowGroupLimit"]),
        (places.run_affected_customers, []),
        (clickstream.run_session_metrics, []),
        (clickstream.run_recipe_view_counts, []),
    ],
)
def test_headline_plans_stay_in_the_jvm(spark, sf001, job, needs):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert node not in plan
    full = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    for node in needs:
        assert node in full
