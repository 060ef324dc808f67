-- Events and distinct sessions per lower-cased event kind.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
)
SELECT kind AS event_kind, count(*) AS events, count(DISTINCT session_id) AS sessions FROM k GROUP BY kind
