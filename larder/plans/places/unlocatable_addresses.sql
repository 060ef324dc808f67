-- Addresses that cannot be placed, with the reason.
WITH keys AS (
    SELECT lower(trim(city_name, ' ')) AS k_city, lower(trim(state_abbr, ' ')) AS k_state,
           bool_or(geo_location.lat IS NOT NULL AND geo_location.lon IS NOT NULL) AS has_point
    FROM us_cities GROUP BY 1, 2
), tagged AS (
    SELECT ca.*, CASE
        WHEN ca.customer_city IS NULL OR ca.customer_state IS NULL THEN 'missing_place'
        WHEN k.has_point IS NULL THEN 'no_match'
        WHEN NOT k.has_point THEN 'no_point' END AS reason
    FROM customer_address AS ca
    LEFT JOIN keys AS k ON k.k_city = lower(trim(ca.customer_city, ' ')) AND k.k_state = lower(trim(ca.customer_state, ' '))
)
SELECT address_id, customer_id, customer_city, customer_state, reason FROM tagged WHERE reason IS NOT NULL
