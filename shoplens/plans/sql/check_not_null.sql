-- Null counts of required columns and keys.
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
