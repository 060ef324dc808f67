-- Addresses with trimmed upper-case keys and whether the gazetteer knows the place.
WITH known AS (SELECT DISTINCT upper(trim(city_name, ' ')) AS k_city, upper(trim(state_abbr, ' ')) AS k_state FROM us_cities)
SELECT ca.address_id, ca.customer_id, ca.customer_city, ca.customer_state,
       upper(trim(ca.customer_city, ' ')) AS clean_city, upper(trim(ca.customer_state, ' ')) AS clean_state,
       EXISTS (SELECT 1 FROM known WHERE k_city = upper(trim(ca.customer_city, ' ')) AND k_state = upper(trim(ca.customer_state, ' '))) AS known_place
FROM customer_address AS ca
