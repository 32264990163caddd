-- Rows in, distinct rows out and repeats dropped per table.
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_out,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS dropped
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)),
       (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
