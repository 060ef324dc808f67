-- De-duplicated events with typed payload fields; all NULL unless the payload is a JSON object.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), f AS (SELECT *, coalesce((CASE WHEN json_valid(event_details) THEN json_type(event_details) = 'OBJECT' END), false) AS valid FROM d)
SELECT event_id, session_id, event_timestamp, valid,
       CASE WHEN valid THEN json_extract_string(event_details, '$.event') END AS event,
       CASE WHEN valid THEN json_extract_string(event_details, '$.page') END AS page,
       CASE WHEN valid THEN json_extract_string(event_details, '$.query') END AS query,
       CASE WHEN valid THEN TRY_CAST(trim(json_extract_string(event_details, '$.recipe_id')) AS BIGINT) END AS recipe_id
FROM f
