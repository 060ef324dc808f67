-- Per recipe id: views, saves and saves per view.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
), c AS (
    SELECT recipe_id, count(*) FILTER (WHERE kind = 'view_recipe') AS views,
           count(*) FILTER (WHERE kind = 'save_recipe') AS saves
    FROM k WHERE kind IN ('view_recipe', 'save_recipe') AND recipe_id IS NOT NULL GROUP BY recipe_id
)
SELECT recipe_id, views, saves, CASE WHEN views > 0 THEN CAST(saves AS DOUBLE) / views END AS save_rate FROM c
