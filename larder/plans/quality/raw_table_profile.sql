-- Row and NULL counts for every column of the eight raw tables.
SELECT 'us_cities' AS table_name, 'city_name' AS column_name, count(*) AS rows, count(*) - count(city_name) AS nulls FROM us_cities
UNION ALL
SELECT 'us_cities' AS table_name, 'state_abbr' AS column_name, count(*) AS rows, count(*) - count(state_abbr) AS nulls FROM us_cities
UNION ALL
SELECT 'us_cities' AS table_name, 'geo_location' AS column_name, count(*) AS rows, count(*) - count(geo_location) AS nulls FROM us_cities
UNION ALL
SELECT 'recipe_tags' AS table_name, 'tag_id' AS column_name, count(*) AS rows, count(*) - count(tag_id) AS nulls FROM recipe_tags
UNION ALL
SELECT 'recipe_tags' AS table_name, 'tag_property' AS column_name, count(*) AS rows, count(*) - count(tag_property) AS nulls FROM recipe_tags
UNION ALL
SELECT 'supplier_info' AS table_name, 'supplier_id' AS column_name, count(*) AS rows, count(*) - count(supplier_id) AS nulls FROM supplier_info
UNION ALL
SELECT 'supplier_info' AS table_name, 'supplier_name' AS column_name, count(*) AS rows, count(*) - count(supplier_name) AS nulls FROM supplier_info
UNION ALL
SELECT 'supplier_info' AS table_name, 'supplier_city' AS column_name, count(*) AS rows, count(*) - count(supplier_city) AS nulls FROM supplier_info
UNION ALL
SELECT 'supplier_info' AS table_name, 'supplier_state' AS column_name, count(*) AS rows, count(*) - count(supplier_state) AS nulls FROM supplier_info
UNION ALL
SELECT 'customer_data' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls FROM customer_data
UNION ALL
SELECT 'customer_data' AS table_name, 'first_name' AS column_name, count(*) AS rows, count(*) - count(first_name) AS nulls FROM customer_data
UNION ALL
SELECT 'customer_data' AS table_name, 'last_name' AS column_name, count(*) AS rows, count(*) - count(last_name) AS nulls FROM customer_data
UNION ALL
SELECT 'customer_data' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) - count(email) AS nulls FROM customer_data
UNION ALL
SELECT 'customer_address' AS table_name, 'address_id' AS column_name, count(*) AS rows, count(*) - count(address_id) AS nulls FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'customer_city' AS column_name, count(*) AS rows, count(*) - count(customer_city) AS nulls FROM customer_address
UNION ALL
SELECT 'customer_address' AS table_name, 'customer_state' AS column_name, count(*) AS rows, count(*) - count(customer_state) AS nulls FROM customer_address
UNION ALL
SELECT 'customer_survey' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls FROM customer_survey
UNION ALL
SELECT 'customer_survey' AS table_name, 'tag_id' AS column_name, count(*) AS rows, count(*) - count(tag_id) AS nulls FROM customer_survey
UNION ALL
SELECT 'customer_survey' AS table_name, 'is_active' AS column_name, count(*) AS rows, count(*) - count(is_active) AS nulls FROM customer_survey
UNION ALL
SELECT 'recipe' AS table_name, 'recipe_id' AS column_name, count(*) AS rows, count(*) - count(recipe_id) AS nulls FROM recipe
UNION ALL
SELECT 'recipe' AS table_name, 'recipe_name' AS column_name, count(*) AS rows, count(*) - count(recipe_name) AS nulls FROM recipe
UNION ALL
SELECT 'recipe' AS table_name, 'tag_list' AS column_name, count(*) AS rows, count(*) - count(tag_list) AS nulls FROM recipe
UNION ALL
SELECT 'recipe' AS table_name, 'minutes' AS column_name, count(*) AS rows, count(*) - count(minutes) AS nulls FROM recipe
UNION ALL
SELECT 'recipe' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls FROM recipe
UNION ALL
SELECT 'website_activity' AS table_name, 'event_id' AS column_name, count(*) AS rows, count(*) - count(event_id) AS nulls FROM website_activity
UNION ALL
SELECT 'website_activity' AS table_name, 'session_id' AS column_name, count(*) AS rows, count(*) - count(session_id) AS nulls FROM website_activity
UNION ALL
SELECT 'website_activity' AS table_name, 'event_timestamp' AS column_name, count(*) AS rows, count(*) - count(event_timestamp) AS nulls FROM website_activity
UNION ALL
SELECT 'website_activity' AS table_name, 'event_details' AS column_name, count(*) AS rows, count(*) - count(event_details) AS nulls FROM website_activity
