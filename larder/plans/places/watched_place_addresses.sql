-- Addresses whose cleaned city and state equal a watched pair.
WITH watch(watched_city, watched_state) AS (
    VALUES ('concord', 'ky'), ('georgetown', 'ky'), ('ashland', 'ky'), ('oakland', 'ca'),
           ('pleasant hill', 'ca'), ('arlington', 'tx'), ('brownsville', 'tx')
)
SELECT ca.address_id, ca.customer_id, ca.customer_city, ca.customer_state, w.watched_city, w.watched_state
FROM customer_address AS ca
JOIN watch AS w ON lower(trim(ca.customer_city, ' ')) = w.watched_city AND lower(trim(ca.customer_state, ' ')) = w.watched_state
