-- Per session with a recipe view: position of the first view and searches before it.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
), n AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS pos
    FROM k WHERE session_id IS NOT NULL
), per AS (
    SELECT session_id,
           min(pos) FILTER (WHERE kind = 'view_recipe') AS first_view,
           max(pos) FILTER (WHERE kind = 'save_recipe') AS last_save,
           bool_or(kind = 'search') AS has_search
    FROM n GROUP BY session_id
), fv AS (
    SELECT n.session_id, CAST(p.first_view AS INTEGER) AS first_view_position,
           count(*) FILTER (WHERE n.kind = 'search' AND n.pos < p.first_view) AS searches_before
    FROM n JOIN per AS p ON n.session_id = p.session_id
    WHERE p.first_view IS NOT NULL
    GROUP BY n.session_id, p.first_view
)
SELECT session_id, first_view_position, searches_before FROM fv
