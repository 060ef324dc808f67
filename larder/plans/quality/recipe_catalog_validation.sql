-- Recipes with no usable tag or an implausible preparation time, one row per reason.
WITH r AS (
    SELECT recipe_id, recipe_name, minutes,
           tag_list IS NULL OR (SELECT count(x) FROM unnest(tag_list) AS u(x)) = 0 AS no_tags,
           minutes IS NULL OR minutes <= 0 OR minutes > 10080 AS bad_minutes
    FROM recipe
)
SELECT recipe_id, recipe_name, minutes, 'no_tags' AS reason FROM r WHERE no_tags
UNION ALL
SELECT recipe_id, recipe_name, minutes, 'bad_minutes' AS reason FROM r WHERE bad_minutes
