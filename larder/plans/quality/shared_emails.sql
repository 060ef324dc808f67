-- Cleaned email addresses held by two or more customers.
WITH e AS (SELECT customer_id, lower(trim(email, ' ')) AS email FROM customer_data WHERE email IS NOT NULL)
SELECT email, count(DISTINCT customer_id) AS customers, min(customer_id) AS first_customer_id
FROM e WHERE email <> '' GROUP BY email HAVING count(DISTINCT customer_id) >= 2
