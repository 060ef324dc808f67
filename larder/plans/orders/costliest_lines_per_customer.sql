-- Every customer's three costliest order lines of any priority, one row per slot.
WITH lines AS (
    SELECT o.o_custkey AS customer_key, o.o_orderkey AS order_key,
           CAST(o.o_orderdate AS DATE) AS order_date, l.l_partkey AS part_key,
           CAST(l.l_quantity AS DECIMAL(12,2)) AS part_quantity,
           CAST(l.l_extendedprice AS DECIMAL(12,2)) AS part_price
    FROM orders AS o
    JOIN lineitem AS l ON o.o_orderkey = l.l_orderkey
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY customer_key
                   ORDER BY part_price DESC NULLS LAST, order_key, part_key, part_quantity) AS INTEGER) AS rank
    FROM lines
)
SELECT customer_key, rank, order_key, order_date, part_key, part_quantity, part_price
FROM ranked
WHERE rank <= 3
