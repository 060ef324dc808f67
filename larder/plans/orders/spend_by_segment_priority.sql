-- Order-line spend per upper-cased market segment and order priority.
SELECT upper(c.c_mktsegment) AS segment,
       upper(o.o_orderpriority) AS priority,
       count(DISTINCT c.c_custkey) AS customers,
       count(DISTINCT o.o_orderkey) AS orders,
       count(*) AS lines,
       CAST(sum(CAST(l.l_extendedprice AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS spend
FROM lineitem AS l
JOIN orders AS o ON l.l_orderkey = o.o_orderkey
JOIN customer AS c ON o.o_custkey = c.c_custkey
GROUP BY 1, 2
