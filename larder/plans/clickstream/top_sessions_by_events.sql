-- The twenty sessions with the most distinct events.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), c AS (SELECT session_id, count(*) AS events FROM d WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, session_id) AS INTEGER) AS rank, session_id, events
FROM c ORDER BY events DESC, session_id LIMIT 20
