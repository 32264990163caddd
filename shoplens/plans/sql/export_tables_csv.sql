-- Rows written per exported table.
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_written
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items)
UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews)
