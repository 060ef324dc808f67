-- The recipe id text with the most views over payload variants; ties to the smallest id.
WITH t AS (
    SELECT event_details, count(*) AS n FROM website_activity WHERE event_details ILIKE '%recipe%' GROUP BY event_details
), r AS (
    SELECT n, CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM t
)
SELECT recipe_id, sum(n) AS recipe_views FROM r WHERE recipe_id IS NOT NULL
GROUP BY recipe_id ORDER BY recipe_views DESC, recipe_id LIMIT 1
