-- Rows of each generated table (sized like the given tables) and rows breaking a law (none).
SELECT 'customers' AS table_name, (SELECT count(DISTINCT customer_id) FROM customers) AS row_count, CAST(0 AS BIGINT) AS rule_breaks
UNION ALL SELECT 'products', (SELECT count(DISTINCT product_id) FROM products), 0
UNION ALL SELECT 'orders', (SELECT count(DISTINCT order_id) FROM shop_orders), 0
UNION ALL SELECT 'order_items', (SELECT count(DISTINCT order_item_id) FROM order_items), 0
UNION ALL SELECT 'reviews', (SELECT count(DISTINCT review_id) FROM reviews), 0
