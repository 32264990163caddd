-- Every violation of the five tables: keys, emails, required values, ratings, relationships and casts.
SELECT 'customers' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS n_rows
FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'products', 'primary_key', 'product_id', CAST(product_id AS VARCHAR), count(*)
FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL SELECT 'shop_orders', 'primary_key', 'order_id', CAST(order_id AS VARCHAR), count(*)
FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL SELECT 'order_items', 'primary_key', 'order_item_id', CAST(order_item_id AS VARCHAR), count(*)
FROM order_items GROUP BY order_item_id HAVING order_item_id IS NULL OR count(*) > 1
UNION ALL SELECT 'reviews', 'primary_key', 'review_id', CAST(review_id AS VARCHAR), count(*)
FROM reviews GROUP BY review_id HAVING review_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'unique' AS rule, 'email' AS column_name, email AS value, count(*) AS n_rows
FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM customers WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'first_name' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM customers WHERE first_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'last_name' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM customers WHERE last_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'email' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM customers WHERE email IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, 'product_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM products WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, 'product_name' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM products WHERE product_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'products' AS table_name, 'not_null' AS rule, 'price' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM products WHERE price IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null' AS rule, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM shop_orders WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM shop_orders WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_items' AS table_name, 'not_null' AS rule, 'order_item_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE order_item_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_items' AS table_name, 'not_null' AS rule, 'order_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_items' AS table_name, 'not_null' AS rule, 'product_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_items' AS table_name, 'not_null' AS rule, 'quantity' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE quantity IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_items' AS table_name, 'not_null' AS rule, 'unit_price' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE unit_price IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_items' AS table_name, 'not_null' AS rule, 'subtotal' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE subtotal IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'reviews' AS table_name, 'not_null' AS rule, 'review_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM reviews WHERE review_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'reviews' AS table_name, 'not_null' AS rule, 'product_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM reviews WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'reviews' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM reviews WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'reviews' AS table_name, 'not_null' AS rule, 'rating' AS column_name, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM reviews WHERE rating IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'reviews' AS table_name, 'range' AS rule, 'rating' AS column_name, CAST(rating AS VARCHAR) AS value, count(*) AS n_rows
FROM reviews WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5 GROUP BY rating
UNION ALL
SELECT 'shop_orders' AS table_name, 'foreign_key' AS rule, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS n_rows FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'order_items' AS table_name, 'foreign_key' AS rule, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_items' AS table_name, 'foreign_key' AS rule, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'reviews' AS table_name, 'foreign_key' AS rule, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n_rows FROM reviews WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'reviews' AS table_name, 'foreign_key' AS rule, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS n_rows FROM reviews WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'customers', 'cast', 'registration_date', registration_date, count(*) FROM customers WHERE registration_date IS NOT NULL AND registration_date <> '' AND NOT (regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(registration_date, '%Y-%m-%d') IS NOT NULL) GROUP BY registration_date
UNION ALL SELECT 'shop_orders', 'cast', 'order_date', order_date, count(*) FROM shop_orders WHERE order_date IS NOT NULL AND order_date <> '' AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL) GROUP BY order_date
UNION ALL SELECT 'reviews', 'cast', 'review_date', review_date, count(*) FROM reviews WHERE review_date IS NOT NULL AND review_date <> '' AND NOT (regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL) GROUP BY review_date
