-- Distinct addresses and customers per gazetteer (name, state) after cleaning address text.
WITH places AS (SELECT DISTINCT city_name, state_abbr FROM us_cities)
SELECT p.city_name, p.state_abbr, count(DISTINCT ca.address_id) AS addresses, count(DISTINCT ca.customer_id) AS customers
FROM customer_address AS ca
JOIN places AS p ON lower(p.city_name) = lower(trim(ca.customer_city, ' ')) AND lower(p.state_abbr) = lower(trim(ca.customer_state, ' '))
GROUP BY 1, 2
