-- The hundred most frequent normalised search phrases.
WITH d AS (SELECT DISTINCT event_id, session_id, event_timestamp, event_details FROM website_activity), k AS (
    SELECT *,
           lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.event') END) AS kind,
           TRY_CAST(trim(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.recipe_id') END)
                    AS BIGINT) AS recipe_id
    FROM d
), q AS (
    SELECT session_id,
           trim(regexp_replace(lower(CASE WHEN json_valid(event_details) THEN json_extract_string(event_details, '$.query') END), '[ \t\n\r\f\v]+', ' ', 'g')) AS phrase
    FROM k WHERE kind = 'search' AND (CASE WHEN json_valid(event_details) THEN json_type(event_details, '$.query') END) = 'VARCHAR'
), c AS (
    SELECT phrase, count(*) AS searches, count(DISTINCT session_id) AS sessions FROM q WHERE phrase <> '' GROUP BY phrase
)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, phrase) AS INTEGER) AS rank, phrase, searches, sessions
FROM c ORDER BY searches DESC, phrase LIMIT 100
