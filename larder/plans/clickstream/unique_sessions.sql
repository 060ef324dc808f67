-- Distinct non-NULL session ids.
SELECT count(DISTINCT session_id) AS total_unique_sessions FROM website_activity
