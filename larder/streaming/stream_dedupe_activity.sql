-- Each event id once (the stream's final output).
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity)
SELECT * FROM d
