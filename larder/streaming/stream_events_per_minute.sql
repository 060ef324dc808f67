-- Events and recipe views per minute of event time (the stream's final snapshot).
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
)
SELECT date_trunc('minute', event_timestamp) AS window_start,
       date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS events, count(*) FILTER (WHERE kind = 'view_recipe') AS views
FROM k GROUP BY 1, 2
