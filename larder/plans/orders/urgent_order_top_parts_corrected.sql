-- At most three lines per customer in a strict price order, each slot from one line; latest 100.
WITH lines AS (
    SELECT c.c_custkey AS customer_key, o.o_orderkey AS order_key,
           CAST(o.o_orderdate AS DATE) AS order_date, l.l_partkey AS part_key,
           CAST(l.l_quantity AS DECIMAL(12,2)) AS part_quantity,
           CAST(l.l_extendedprice AS DECIMAL(12,2)) AS part_price
    FROM customer AS c
    JOIN orders AS o ON c.c_custkey = o.o_custkey
    JOIN lineitem AS l ON o.o_orderkey = l.l_orderkey
    WHERE upper(o.o_orderpriority) = '1-URGENT' AND upper(c.c_mktsegment) = 'AUTOMOBILE'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_key
                                 ORDER BY part_price DESC NULLS LAST, order_key, part_key, part_quantity) AS rn
    FROM lines
)
SELECT customer_key,
       max(order_date) AS last_order_date,
       string_agg(CAST(order_key AS VARCHAR), ', ' ORDER BY rn) AS order_numbers,
       CAST(sum(part_price) AS DECIMAL(22,2)) AS total_spent,
       max(CASE WHEN rn = 1 THEN part_key END) AS part_1_key,
       max(CASE WHEN rn = 1 THEN part_quantity END) AS part_1_quantity,
       max(CASE WHEN rn = 1 THEN part_price END) AS part_1_total_cost,
       max(CASE WHEN rn = 2 THEN part_key END) AS part_2_key,
       max(CASE WHEN rn = 2 THEN part_quantity END) AS part_2_quantity,
       max(CASE WHEN rn = 2 THEN part_price END) AS part_2_total_cost,
       max(CASE WHEN rn = 3 THEN part_key END) AS part_3_key,
       max(CASE WHEN rn = 3 THEN part_quantity END) AS part_3_quantity,
       max(CASE WHEN rn = 3 THEN part_price END) AS part_3_total_cost
FROM ranked
WHERE rn <= 3
GROUP BY customer_key
ORDER BY last_order_date DESC, customer_key
LIMIT 100
