-- Gazetteer names listed more than once, with rows and distinct points (a NULL point counts as one).
SELECT city_name, state_abbr, count(*) AS rows,
       count(DISTINCT geo_location) + max(CASE WHEN geo_location IS NULL THEN 1 ELSE 0 END) AS distinct_points
FROM us_cities
GROUP BY city_name, state_abbr
HAVING count(*) > 1
