-- Distinct sessions per ten-minute window sliding by five minutes (the stream's final snapshot).
WITH b AS (
    SELECT session_id, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS s FROM website_activity WHERE session_id IS NOT NULL
), w AS (
    SELECT session_id, s AS window_start FROM b
    UNION ALL
    SELECT session_id, s - INTERVAL 5 MINUTE AS window_start FROM b
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(DISTINCT session_id) AS sessions
FROM w GROUP BY window_start
