-- Raw values failing their declared cast: dates that are not real YYYY-MM-DD days.
SELECT DISTINCT 'customers' AS table_name, customer_id AS row_key, 'registration_date' AS column_name, registration_date AS value
FROM customers WHERE registration_date IS NOT NULL AND registration_date <> '' AND NOT (regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(registration_date, '%Y-%m-%d') IS NOT NULL)
UNION ALL SELECT DISTINCT 'shop_orders', order_id, 'order_date', order_date FROM shop_orders WHERE order_date IS NOT NULL AND order_date <> '' AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL)
UNION ALL SELECT DISTINCT 'reviews', review_id, 'review_date', review_date FROM reviews WHERE review_date IS NOT NULL AND review_date <> '' AND NOT (regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL)
