-- Line revenue, orders and units per stored category and order month.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), li AS (SELECT DISTINCT * FROM order_items)
SELECT p.category, strftime(d.day, '%Y-%m') AS month, CAST(sum(CAST(CAST(li.subtotal AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_revenue,
       count(DISTINCT li.order_id) AS orders_count, CAST(sum(li.quantity) AS BIGINT) AS units
FROM li JOIN d ON li.order_id = d.order_id AND d.day IS NOT NULL JOIN products p ON p.product_id = li.product_id
GROUP BY 1, 2 ORDER BY 2, 1 NULLS FIRST
