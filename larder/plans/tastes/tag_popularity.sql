-- Per tag: standing answers, customers giving them, recipes carrying the label.
WITH tags AS (SELECT DISTINCT recipe_id, tag FROM (SELECT recipe_id, unnest(tag_list) AS tag FROM recipe) WHERE tag IS NOT NULL),
a AS (SELECT tag_id, count(*) AS n, count(DISTINCT customer_id) AS c FROM customer_survey WHERE is_active GROUP BY tag_id),
r AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag)
SELECT t.tag_id, t.tag_property, coalesce(a.n, 0) AS active_answers, coalesce(a.c, 0) AS customers,
       coalesce(r.n, 0) AS recipes
FROM recipe_tags AS t LEFT JOIN a ON a.tag_id = t.tag_id LEFT JOIN r ON r.tag = t.tag_property
