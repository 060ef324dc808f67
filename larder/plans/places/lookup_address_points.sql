-- Every address with each matching gazetteer row's point; unmatched addresses keep a NULL point.
WITH pts AS (
    SELECT ca.address_id, ca.customer_id, ca.customer_city, ca.customer_state,
           c.geo_location.lat AS lat, c.geo_location.lon AS lon
    FROM customer_address AS ca
    LEFT JOIN us_cities AS c ON upper(trim(c.city_name, ' ')) = upper(trim(ca.customer_city, ' ')) AND upper(trim(c.state_abbr, ' ')) = upper(trim(ca.customer_state, ' '))
)
SELECT * FROM pts
