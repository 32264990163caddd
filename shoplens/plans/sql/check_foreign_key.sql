-- Child keys naming no parent row.
SELECT 'shop_orders' AS table_name, 'foreign_key' AS rule, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS n_rows FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'order_items' AS table_name, 'foreign_key' AS rule, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_items' AS table_name, 'foreign_key' AS rule, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n_rows FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'reviews' AS table_name, 'foreign_key' AS rule, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n_rows FROM reviews WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'reviews' AS table_name, 'foreign_key' AS rule, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS n_rows FROM reviews WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
