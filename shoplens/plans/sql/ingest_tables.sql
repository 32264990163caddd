-- Load manifest: each table loaded or rejected in order, stopping at the first rejected table.
WITH c_bad AS (SELECT
    EXISTS (SELECT 1 FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1)
 OR EXISTS (SELECT 1 FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
 OR EXISTS (SELECT 1 FROM customers WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL)
 OR EXISTS (SELECT 1 FROM customers WHERE registration_date IS NOT NULL AND registration_date <> ''
              AND NOT (regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(registration_date, '%Y-%m-%d') IS NOT NULL)) AS bad),
p_bad AS (SELECT
    EXISTS (SELECT 1 FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1)
 OR EXISTS (SELECT 1 FROM products WHERE product_name IS NULL OR price IS NULL) AS bad),
o_bad AS (SELECT
    EXISTS (SELECT 1 FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1)
 OR EXISTS (SELECT 1 FROM shop_orders WHERE customer_id IS NULL)
 OR EXISTS (SELECT 1 FROM shop_orders WHERE order_date IS NOT NULL AND order_date <> ''
              AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL))
 OR EXISTS (SELECT 1 FROM shop_orders WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS bad),
li_bad AS (SELECT
    EXISTS (SELECT 1 FROM order_items GROUP BY order_item_id HAVING order_item_id IS NULL OR count(*) > 1)
 OR EXISTS (SELECT 1 FROM order_items WHERE order_id IS NULL OR product_id IS NULL OR quantity IS NULL
              OR unit_price IS NULL OR subtotal IS NULL)
 OR EXISTS (SELECT 1 FROM order_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
 OR EXISTS (SELECT 1 FROM order_items WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS bad),
r_bad AS (SELECT
    EXISTS (SELECT 1 FROM reviews GROUP BY review_id HAVING review_id IS NULL OR count(*) > 1)
 OR EXISTS (SELECT 1 FROM reviews WHERE product_id IS NULL OR customer_id IS NULL OR rating IS NULL)
 OR EXISTS (SELECT 1 FROM reviews WHERE rating NOT BETWEEN 1 AND 5)
 OR EXISTS (SELECT 1 FROM reviews WHERE review_date IS NOT NULL AND review_date <> ''
              AND NOT (regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL))
 OR EXISTS (SELECT 1 FROM reviews WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
 OR EXISTS (SELECT 1 FROM reviews WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS bad),
steps AS (
  SELECT 1 AS i, 'customers' AS table_name, (SELECT bad FROM c_bad) AS bad, (SELECT count(*) FROM customers) AS n
  UNION ALL SELECT 2, 'products', (SELECT bad FROM p_bad), (SELECT count(*) FROM products)
  UNION ALL SELECT 3, 'shop_orders', (SELECT bad FROM o_bad), (SELECT count(*) FROM shop_orders)
  UNION ALL SELECT 4, 'order_items', (SELECT bad FROM li_bad), (SELECT count(*) FROM order_items)
  UNION ALL SELECT 5, 'reviews', (SELECT bad FROM r_bad), (SELECT count(*) FROM reviews)
),
ran AS (SELECT *, coalesce(bool_or(bad) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped FROM steps)
SELECT table_name,
       CASE WHEN stopped THEN 'not_run' WHEN bad THEN 'rejected' ELSE 'loaded' END AS status,
       CAST(CASE WHEN NOT stopped AND NOT bad THEN n ELSE 0 END AS BIGINT) AS row_count
FROM ran ORDER BY i
