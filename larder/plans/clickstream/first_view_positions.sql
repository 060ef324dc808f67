-- Per recipe-view row, the smallest position among view rows with its event id.
WITH pos AS (
    SELECT event_id, session_id, event_timestamp, event_details,
           CAST(row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS INTEGER) AS event_position
    FROM website_activity
)
SELECT event_id, session_id, CAST(min(event_position) OVER (PARTITION BY event_id) AS INTEGER) AS first_view_pos
FROM pos WHERE event_details ILIKE '%view_recipe%'
