-- Sessions that search, view, save, and save after their first view.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
), n AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS pos
    FROM k WHERE session_id IS NOT NULL
), per AS (
    SELECT session_id,
           min(pos) FILTER (WHERE kind = 'view_recipe') AS first_view,
           max(pos) FILTER (WHERE kind = 'save_recipe') AS last_save,
           bool_or(kind = 'search') AS has_search
    FROM n GROUP BY session_id
)
SELECT count(*) AS sessions,
       count(*) FILTER (WHERE has_search) AS with_search,
       count(*) FILTER (WHERE first_view IS NOT NULL) AS with_view,
       count(*) FILTER (WHERE last_save IS NOT NULL) AS with_save,
       count(*) FILTER (WHERE last_save > first_view) AS view_then_save
FROM per
