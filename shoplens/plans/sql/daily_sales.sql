-- Revenue and orders per order day of validly dated current orders.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
)
SELECT day, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS orders_count
FROM d WHERE day IS NOT NULL GROUP BY 1 ORDER BY 1
