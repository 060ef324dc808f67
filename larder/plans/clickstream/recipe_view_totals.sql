-- Views per recipe id, viewing sessions, and whether the recipe exists.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
)
SELECT recipe_id, count(*) AS views, count(DISTINCT session_id) AS sessions,
       recipe_id IN (SELECT recipe_id FROM recipe) AS known
FROM k WHERE kind = 'view_recipe' AND recipe_id IS NOT NULL GROUP BY recipe_id
