-- Per day: events, sessions, recipe views and searches.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
)
SELECT CAST(event_timestamp AS DATE) AS day, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE kind = 'view_recipe') AS views, count(*) FILTER (WHERE kind = 'search') AS searches
FROM k GROUP BY 1
