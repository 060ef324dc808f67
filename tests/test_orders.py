import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.plans import orders
from support import assert_same_rows

JOBS = [
    ("urgent_order_top_parts_corrected", orders.run_urgent_order_top_parts_corrected),
    ("costliest_lines_per_customer", orders.run_costliest_lines_per_customer),
    ("spend_by_segment_priority", orders.run_spend_by_segment_priority),
    ("customer_value_scores", orders.run_customer_value_scores),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_plain_sql(spark, request, which, name, job):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, orders.sql(name))


def test_top_parts_sorted_by_latest_date(spark, sf01):
    rows = orders.run_urgent_order_top_parts(spark, sf01).collect()
    assert len(rows) == 100
    dates = [r.last_order_date for r in rows]
    assert dates == sorted(dates, reverse=True)


def test_top_parts_schema(spark, sf001):
    df = orders.run_urgent_order_top_parts(spark, sf001)
    types = dict(df.dtypes)
    assert types["total_spent"] == "decimal(22,2)"
    assert types["part_1_total_cost"] == "decimal(12,2)"
    assert types["last_order_date"] == "date"
    assert df.count() == 17


def _lines(spark, rows):
    schema = "customer_key bigint, order_key bigint, order_date date, part_key bigint, part_quantity decimal(12,2), part_price decimal(12,2)"
    return spark.createDataFrame(rows, schema)


def test_ties_share_rank_and_leave_gaps(spark):
    d = dt.date(2020, 1, 1)
    lines = _lines(
        spark,
        [
            (1, 10, d, 100, Decimal("1.00"), Decimal("9.00")),
            (1, 11, d, 101, Decimal("2.00"), Decimal("9.00")),
            (1, 12, d, 102, Decimal("3.00"), Decimal("5.00")),
            (1, 13, d, 103, Decimal("4.00"), None),
        ],
    )
    out = orders.summarize_ranked_lines(orders.price_ranked(lines)).collect()[0]
    # Two lines tie at rank 1, so rank 2 is empty and the third line holds rank 3.
    assert out.part_1_key == 101 and out.part_1_quantity == Decimal("2.00")
    assert out.part_2_key is None and out.part_3_key is None
    assert out.order_numbers == "10, 11, 12"
    assert out.total_spent == Decimal("23.00")


def test_slot_three_repeats_rank_two(spark):
    d = dt.date(2020, 1, 1)
    lines = _lines(
        spark,
        [
            (1, 10, d, 100, Decimal("1.00"), Decimal("9.00")),
            (1, 11, d, 101, Decimal("2.00"), Decimal("8.00")),
            (1, 12, d, 102, Decimal("3.00"), Decimal("7.00")),
            (1, 12, d, 102, Decimal("3.00"), Decimal("7.00")),
        ],
    )
    out = orders.summarize_ranked_lines(orders.price_ranked(lines)).collect()[0]
    assert out.part_3_key == out.part_2_key == 101
    assert out.order_numbers == "10, 11, 12, 12"
    assert out.total_spent == Decimal("31.00")


def test_rank_filter_is_pushed_below_the_shuffle(spark, sf001):
    plan = orders.run_urgent_order_top_parts_all(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf001):
    df = orders.run_urgent_automobile_lines(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(o_orderpriority)" in plan or "IsNotNull(o_orderpriority)" in plan
    assert df.where(F.col("part_price").isNull()).count() == 0


def test_rows_below_are_exact_wherever_ranges_split(spark):
    import random

    from larder.operators.ranks import add_score, rows_below

    pick = random.Random(6)
    values = [None] * 7 + [pick.choice([1, 1, 1, pick.randint(-50, 900)]) for _ in range(900)]
    table = spark.createDataFrame([(v,) for v in values], "value int")
    below = {v: sum(w is None or w < v for w in values) if v is not None else 0 for v in set(values)}
    for ranges in (1, 2, 7, 64):
        assert {r.value: r.below for r in rows_below(table, "value", ranges=ranges).collect()} == below
    scored = add_score(table, "value", "score", len(values)).collect()
    assert sorted((str(r.value), r.score) for r in scored) == sorted((str(v), 1 + 5 * below[v] // len(values)) for v in values)
    assert rows_below(table.where("false"), "value").count() == 0
