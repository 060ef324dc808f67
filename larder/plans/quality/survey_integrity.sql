-- Survey answers naming a missing customer, a missing tag, or both.
WITH r AS (
    SELECT s.*, s.customer_id NOT IN (SELECT customer_id FROM customer_data) AS no_c,
           s.tag_id NOT IN (SELECT tag_id FROM recipe_tags) AS no_t
    FROM customer_survey AS s
)
SELECT customer_id, tag_id, is_active,
       CASE WHEN no_c AND no_t THEN 'unknown_customer_and_tag' WHEN no_c THEN 'unknown_customer' ELSE 'unknown_tag' END
       AS reason
FROM r WHERE no_c OR no_t
