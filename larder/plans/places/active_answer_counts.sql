-- Standing survey answers per customer, repeats counted.
SELECT customer_id, count(*) AS food_pref_count FROM customer_survey WHERE is_active GROUP BY customer_id
