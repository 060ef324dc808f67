-- Each distinct (name, state, point) of the gazetteer once.
WITH uc AS (SELECT DISTINCT city_name, state_abbr, geo_location FROM us_cities)
SELECT city_name, state_abbr, geo_location.lat AS lat, geo_location.lon AS lon FROM uc
