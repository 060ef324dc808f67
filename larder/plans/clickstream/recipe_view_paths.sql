-- The twenty most common runs of three consecutive recipe views within a session.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
), v AS (
    SELECT session_id, recipe_id AS recipe_1,
           lead(recipe_id, 1) OVER w AS recipe_2, lead(recipe_id, 2) OVER w AS recipe_3
    FROM k WHERE kind = 'view_recipe' AND recipe_id IS NOT NULL AND session_id IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id)
), p AS (
    SELECT recipe_1, recipe_2, recipe_3, count(*) AS paths, count(DISTINCT session_id) AS sessions
    FROM v WHERE recipe_3 IS NOT NULL GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY paths DESC, recipe_1, recipe_2, recipe_3) AS INTEGER) AS rank,
       recipe_1, recipe_2, recipe_3, paths, sessions
FROM p ORDER BY paths DESC, recipe_1, recipe_2, recipe_3 LIMIT 20
