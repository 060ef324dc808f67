-- Whole-mile distances from every looked-up address point to the two anchors.
WITH pts AS (
    SELECT ca.address_id, ca.customer_id, ca.customer_city, ca.customer_state,
           c.geo_location.lat AS lat, c.geo_location.lon AS lon
    FROM customer_address AS ca
    LEFT JOIN us_cities AS c ON upper(trim(c.city_name, ' ')) = upper(trim(ca.customer_city, ' ')) AND upper(trim(c.state_abbr, ' ')) = upper(trim(ca.customer_state, ' '))
), chicago AS (
    SELECT geo_location.lat AS c_lat, geo_location.lon AS c_lon FROM us_cities
    WHERE city_name = 'CHICAGO' AND state_abbr = 'IL'
    ORDER BY geo_location.lat NULLS LAST, geo_location.lon NULLS LAST LIMIT 1
), gary AS (
    SELECT geo_location.lat AS g_lat, geo_location.lon AS g_lon FROM us_cities
    WHERE city_name = 'GARY' AND state_abbr = 'IN'
    ORDER BY geo_location.lat NULLS LAST, geo_location.lon NULLS LAST LIMIT 1
)
SELECT address_id, customer_id, lat, lon,
       CAST(round((CASE WHEN (pow(sin((radians(c_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(c_lat)) * pow(sin((radians(c_lon) - radians(lon)) / 2), 2)) IS NULL THEN NULL ELSE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(c_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(c_lat)) * pow(sin((radians(c_lon) - radians(lon)) / 2), 2)))) END) / 1609) AS INTEGER) AS chicago_distance_miles,
       CAST(round((CASE WHEN (pow(sin((radians(g_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(g_lat)) * pow(sin((radians(g_lon) - radians(lon)) / 2), 2)) IS NULL THEN NULL ELSE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(g_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(g_lat)) * pow(sin((radians(g_lon) - radians(lon)) / 2), 2)))) END) / 1609) AS INTEGER) AS gary_distance_miles
FROM pts CROSS JOIN chicago CROSS JOIN gary
