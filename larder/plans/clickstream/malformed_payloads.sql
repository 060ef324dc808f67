-- De-duplicated events whose payload is missing or not a JSON object.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), r AS (
    SELECT *, CASE WHEN event_details IS NULL THEN 'missing'
                   WHEN NOT coalesce((CASE WHEN json_valid(event_details) THEN json_type(event_details) = 'OBJECT' END), false) THEN 'invalid' END AS reason
    FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
