-- Customers holding standing answers for both tags of each pair.
WITH s AS (SELECT DISTINCT customer_id, tag_id FROM customer_survey WHERE is_active)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS customers
FROM s AS a JOIN s AS b ON a.customer_id = b.customer_id AND a.tag_id < b.tag_id
GROUP BY 1, 2
