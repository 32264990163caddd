-- Products whose stock is below their units sold in the 90 days up to 2025-11-13.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), li AS (SELECT DISTINCT * FROM order_items),
u AS (SELECT product_id, sum(quantity) AS recent_units FROM li
      WHERE order_id IN (SELECT order_id FROM d WHERE day BETWEEN DATE '2025-08-16' AND DATE '2025-11-13') GROUP BY 1)
SELECT p.product_id, p.product_name, p.stock_quantity, CAST(u.recent_units AS BIGINT) AS recent_units
FROM products p JOIN u USING (product_id)
WHERE p.stock_quantity IS NOT NULL AND u.recent_units > 0 AND p.stock_quantity < u.recent_units
ORDER BY u.recent_units - p.stock_quantity DESC, p.product_id
