-- Distinct (recipe, cleaned tag) pairs and whether the tag catalogue has the tag.
WITH pairs AS (
    SELECT DISTINCT recipe_id, lower(trim(tag, ' ')) AS tag FROM (SELECT recipe_id, unnest(tag_list) AS tag FROM recipe)
    WHERE tag IS NOT NULL AND lower(trim(tag, ' ')) <> ''
)
SELECT recipe_id, tag, tag IN (SELECT lower(trim(tag_property, ' ')) FROM recipe_tags) AS in_catalog FROM pairs
