-- Per stored tag label: recipes carrying it and the lowest recipe id.
WITH tags AS (SELECT DISTINCT recipe_id, tag FROM (SELECT recipe_id, unnest(tag_list) AS tag FROM recipe) WHERE tag IS NOT NULL)
SELECT tag, count(*) AS recipes, min(recipe_id) AS first_recipe_id FROM tags GROUP BY tag
