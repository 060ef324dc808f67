-- Every delivered row numbered within its session by timestamp, then event id.
WITH pos AS (
    SELECT event_id, session_id, event_timestamp, event_details,
           CAST(row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS INTEGER) AS event_position
    FROM website_activity
)
SELECT event_id, session_id, event_timestamp, event_position FROM pos
