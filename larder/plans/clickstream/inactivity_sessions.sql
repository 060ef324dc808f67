-- Visits: runs of a session's events without a silence longer than thirty minutes.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity),
t AS (
    SELECT session_id, event_timestamp, count(*) AS n FROM d WHERE session_id IS NOT NULL GROUP BY 1, 2
), g AS (
    SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                     OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
    FROM t
    WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp)
), v AS (
    SELECT *, CAST(sum(start) OVER (PARTITION BY session_id ORDER BY event_timestamp
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS visit
    FROM g
)
SELECT session_id, visit, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
       CAST(sum(n) AS BIGINT) AS events
FROM v GROUP BY session_id, visit
