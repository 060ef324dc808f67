-- Per recipe, the five recipes most often viewed next in the same session.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
), v AS (
    SELECT recipe_id, lead(recipe_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS to_recipe_id
    FROM k WHERE kind = 'view_recipe' AND recipe_id IS NOT NULL AND session_id IS NOT NULL
), c AS (
    SELECT recipe_id AS from_recipe_id, to_recipe_id, count(*) AS transitions
    FROM v WHERE to_recipe_id IS NOT NULL AND to_recipe_id <> recipe_id GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY from_recipe_id ORDER BY transitions DESC, to_recipe_id) AS INTEGER) AS rank
    FROM c
)
SELECT from_recipe_id, rank, to_recipe_id, transitions FROM r WHERE rank <= 5
