-- Per non-NULL session: events, first and last time, whole seconds between.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity)
SELECT session_id, count(*) AS events, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       date_diff('second', date_trunc('second', min(event_timestamp)), date_trunc('second', max(event_timestamp))) AS duration_seconds
FROM d WHERE session_id IS NOT NULL GROUP BY session_id
