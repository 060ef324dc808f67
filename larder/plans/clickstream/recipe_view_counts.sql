-- Per distinct payload text mentioning recipe: its recipe id and how many rows carry one.
WITH t AS (
    SELECT event_details, count(*) AS n FROM website_activity WHERE event_details ILIKE '%recipe%' GROUP BY event_details
), r AS (
    SELECT event_details, n,
           CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END AS recipe_id
    FROM t
)
SELECT event_details AS json_payload, recipe_id, CASE WHEN recipe_id IS NOT NULL THEN n ELSE 0 END AS recipe_views FROM r
