-- Recency, frequency and spend scores from 1 to 5 of every ordering customer.
WITH spend AS (
    SELECT l_orderkey, sum(CAST(l_extendedprice AS DECIMAL(12, 2))) AS spend
    FROM lineitem
    GROUP BY l_orderkey
),
totals AS (
    SELECT
        c.c_custkey AS customer_key,
        max(CAST(o.o_orderdate AS DATE)) AS last_order_date,
        count(*) AS orders,
        CAST(coalesce(sum(s.spend), 0) AS DECIMAL(22, 2)) AS spend
    FROM customer AS c
    JOIN orders AS o ON o.o_custkey = c.c_custkey
    LEFT JOIN spend AS s ON s.l_orderkey = o.o_orderkey
    GROUP BY c.c_custkey
)
SELECT
    customer_key,
    last_order_date,
    orders,
    spend,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS orders_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM totals
