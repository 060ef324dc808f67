-- Per row, earliest and latest time among its session's rows with an id at most its own.
WITH span AS (
    SELECT event_id, session_id,
           min(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_id) AS first_session_event,
           max(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_id) AS last_session_event
    FROM website_activity
)
SELECT event_id, session_id, first_session_event, last_session_event,
       date_diff('second', date_trunc('second', first_session_event), date_trunc('second', last_session_event)) AS span_seconds
FROM span
