-- Key values that are null or held by more than one row, per table.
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
