"""Order-line analytics: the urgent automobile-order summary and its building blocks.

Flow of the summary::

    customer --(segment)--+
                          +--> urgent lines --(rank by price, ties share)--> ranks 1..3
    orders --(priority)---+            |                                         |
    lineitem ---------------(order key)+                           group by customer
                                                                  (date, list, total,
                                                                   part slots) -> top 100

The segment and priority filters sit on the two smaller tables, so Catalyst pushes them
under the joins and the runtime Bloom filter prunes order lines before their shuffle.
The price rank is filtered by a literal, so each map task keeps only its local top ranks
per customer (``WindowGroupLimit``); a customer holding most of the lines cannot
overload one reducer. The summary is one hash aggregate per customer on the already
customer-partitioned rows, and the final cut is a single ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.ranking import list_in_order, pivot_ranked, rank_with_ties, top_k
from larder.operators.ranks import add_score
from larder.plans import plain_sql
from larder.session import stored
from larder.sources import default_table_root, load_customer, load_lineitem, load_orders, publish_and_read

SEGMENT = "AUTOMOBILE"
PRIORITY = "1-URGENT"

LINE_COLUMNS = ["customer_key", "order_key", "order_date", "part_key", "part_quantity", "part_price"]
SUMMARY_COLUMNS = [
    "customer_key",
    "last_order_date",
    "order_numbers",
    "total_spent",
    *[f"part_{i}_{m}" for i in (1, 2, 3) for m in ("key", "quantity", "total_cost")],
]


def sql(name: str) -> str:
    return plain_sql(__name__, name)


def order_lines(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Every order line with its order's customer and date (repeated lines kept)."""
    o = orders.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderdate").alias("order_date"),
    )
    line = lineitem.select(
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_quantity").alias("part_quantity"),
        F.col("l_extendedprice").alias("part_price"),
    )
    return o.join(line, "order_key").select(*LINE_COLUMNS)


def urgent_automobile_lines(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    segment: str = SEGMENT,
    priority: str = PRIORITY,
) -> DataFrame:
    """Lines of orders with the given priority placed by customers of the given segment.

    Both tests compare the upper-cased stored text with the parameter; NULL never matches.
    """
    c = customer.where(F.upper("c_mktsegment") == F.lit(segment)).select(F.col("c_custkey").alias("o_custkey"))
    o = orders.where(F.upper("o_orderpriority") == F.lit(priority)).join(c, "o_custkey")
    return order_lines(o, lineitem)


def price_ranked(lines: DataFrame, n: int = 3) -> DataFrame:
    """Lines ranked per customer by price, highest first, ties sharing a rank; ranks <= n."""
    order = [F.col("part_price").desc_nulls_last()]
    return rank_with_ties(lines, "customer_key", order, n, "price_ranking").withColumn(
        "price_ranking", F.col("price_ranking").cast("int")
    )


def summarize_ranked_lines(ranked: DataFrame, slots: Sequence[int] = (1, 2, 2)) -> DataFrame:
    """One row per customer over the kept lines.

    Slot ``i`` takes the largest part key, quantity and price among lines of rank
    ``slots[i-1]``, each maximised separately. The default repeats rank 2 in slot 3,
    which is how the urgent-order summary is defined.
    """
    aggs = [
        F.max("order_date").alias("last_order_date"),
        list_in_order("order_key", ["price_ranking", "order_key"]).alias("order_numbers"),
        F.sum("part_price").cast("decimal(22,2)").alias("total_spent"),
    ]
    for i, rank in enumerate(slots, start=1):
        aggs += pivot_ranked(
            "price_ranking",
            "part_key",
            [rank],
            [f"part_{i}_key"],
        )
        aggs += pivot_ranked("price_ranking", "part_quantity", [rank], [f"part_{i}_quantity"])
        aggs += pivot_ranked("price_ranking", "part_price", [rank], [f"part_{i}_total_cost"])
    return ranked.groupBy("customer_key").agg(*aggs).select(*SUMMARY_COLUMNS)


def latest_customers(summary: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the latest order date, ties to the lower key, latest first."""
    return top_k(summary, [F.col("last_order_date").desc_nulls_last(), F.col("customer_key").asc()], limit)


def urgent_order_top_parts_all(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, **filters) -> DataFrame:
    """The per-customer summary of urgent lines ranked 1 to 3 by price, every customer."""
    return summarize_ranked_lines(price_ranked(urgent_automobile_lines(customer, orders, lineitem, **filters)))


def urgent_order_top_parts(
    customer: DataFrame, orders: DataFrame, lineitem: DataFrame, limit: int = 100, **filters
) -> DataFrame:
    """The summary for the ``limit`` customers whose latest urgent order is most recent."""
    return latest_customers(urgent_order_top_parts_all(customer, orders, lineitem, **filters), limit)


def first_lines(lines: DataFrame, n: int = 3) -> DataFrame:
    """Per customer, the ``n`` costliest lines with a strict order, numbered 1..n.

    Ties on price fall to order key, part key and quantity; identical repeated lines are
    separate rows, and which copy takes which number cannot change the output.
    """
    w = Window.partitionBy("customer_key").orderBy(
        F.col("part_price").desc_nulls_last(),
        F.col("order_key").asc_nulls_last(),
        F.col("part_key").asc_nulls_last(),
        F.col("part_quantity").asc_nulls_last(),
    )
    return lines.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def urgent_order_top_parts_corrected(
    customer: DataFrame, orders: DataFrame, lineitem: DataFrame, limit: int = 100, **filters
) -> DataFrame:
    """At most three lines per customer, each part slot taken from a single line."""
    kept = first_lines(urgent_automobile_lines(customer, orders, lineitem, **filters), 3)
    aggs = [
        F.max("order_date").alias("last_order_date"),
        list_in_order("order_key", ["rank"]).alias("order_numbers"),
        F.sum("part_price").cast("decimal(22,2)").alias("total_spent"),
    ]
    for i in (1, 2, 3):
        aggs += pivot_ranked("rank", "part_key", [i], [f"part_{i}_key"])
        aggs += pivot_ranked("rank", "part_quantity", [i], [f"part_{i}_quantity"])
        aggs += pivot_ranked("rank", "part_price", [i], [f"part_{i}_total_cost"])
    summary = kept.groupBy("customer_key").agg(*aggs).select(*SUMMARY_COLUMNS)
    return latest_customers(summary, limit)


def costliest_lines_per_customer(orders: DataFrame, lineitem: DataFrame, n: int = 3) -> DataFrame:
    """For every customer, their ``n`` costliest lines of any priority, one row per slot."""
    ranked = first_lines(order_lines(orders, lineitem), n)
    return ranked.select(
        "customer_key",
        "rank",
        "order_key",
        "order_date",
        "part_key",
        "part_quantity",
        F.col("part_price"),
    )


def spend_by_segment_priority(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Order-line spend per upper-cased market segment and order priority.

    Lines are first summed per order (combined before the shuffle), so the joins and the
    distinct counts run over one row per order instead of one per line.
    """
    per_order = lineitem.groupBy(F.col("l_orderkey").alias("order_key")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("l_extendedprice").alias("_spend")
    )
    o = orders.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.upper("o_orderpriority").alias("priority"),
    )
    c = customer.select(F.col("c_custkey").alias("customer_key"), F.upper("c_mktsegment").alias("segment"))
    placed = per_order.join(o, "order_key").join(c, "customer_key")
    return placed.groupBy("segment", "priority").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_spend").cast("decimal(22,2)").alias("spend"),
    )


# ---------------------------------------------------------------------------
# Jobs over stored tables: (spark, folder of Parquet tables) -> DataFrame


def customer_orders(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Every ordering customer's latest order date, number of orders and exact spend.

    Orders without lines count and add nothing to the spend.
    """
    spend = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum("l_extendedprice").alias("order_spend"))
    totals = (
        orders.select("o_orderkey", F.col("o_custkey").alias("customer_key"), "o_orderdate")
        .join(spend, "o_orderkey", "left")
        .groupBy("customer_key")
        .agg(
            F.max("o_orderdate").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("order_spend"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
        )
    )
    return customer.select(F.col("c_custkey").alias("customer_key")).join(totals, "customer_key")


def customer_value_scores(totals: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, number of orders and spend.

    ``totals`` is the result of ``customer_orders``. A score tells which fifth of the customers
    has lower values: 5 means that at least four fifths do. It is read several times, so pass a
    stored or checkpointed table.
    """
    rows = totals.count()
    scored = totals
    for value, name in (("last_order_date", "recency_score"), ("orders", "orders_score"), ("spend", "spend_score")):
        scored = add_score(scored, value, name, rows)
    return scored.select(*totals.columns, "recency_score", "orders_score", "spend_score")


def _inputs(spark: SparkSession, base: str):
    return load_customer(spark, base), load_orders(spark, base), load_lineitem(spark, base)


def run_urgent_order_top_parts(spark: SparkSession, base: str) -> DataFrame:
    return urgent_order_top_parts(*_inputs(spark, base))


def run_urgent_order_top_parts_all(spark: SparkSession, base: str) -> DataFrame:
    return urgent_order_top_parts_all(*_inputs(spark, base))


def publish_urgent_order_top_parts_all(spark: SparkSession, base: str, table_root: str) -> DataFrame:
    """Write the full summary as a table and return it as stored."""
    return publish_and_read(run_urgent_order_top_parts_all(spark, base), table_root, "urgent_order_top_parts_all")


def run_urgent_order_top_parts_corrected(spark: SparkSession, base: str) -> DataFrame:
    return urgent_order_top_parts_corrected(*_inputs(spark, base))


def run_urgent_automobile_lines(spark: SparkSession, base: str) -> DataFrame:
    return urgent_automobile_lines(*_inputs(spark, base))


def run_urgent_line_price_rank(spark: SparkSession, base: str) -> DataFrame:
    return price_ranked(urgent_automobile_lines(*_inputs(spark, base)))


def run_costliest_lines_per_customer(spark: SparkSession, base: str) -> DataFrame:
    return costliest_lines_per_customer(load_orders(spark, base), load_lineitem(spark, base))


def run_customer_value_scores(spark: SparkSession, base: str) -> DataFrame:
    return customer_value_scores(stored(customer_orders(*_inputs(spark, base))))


def run_spend_by_segment_priority(spark: SparkSession, base: str) -> DataFrame:
    return spend_by_segment_priority(*_inputs(spark, base))


# Writing jobs: publish under the session's shared table root and return the stored rows.


def save_urgent_order_top_parts_all(spark, base):
    return publish_urgent_order_top_parts_all(spark, base, default_table_root(spark))
