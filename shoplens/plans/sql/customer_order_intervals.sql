-- Days between each order and the same customer's previous order.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), s AS (
  SELECT customer_id, order_id, day AS order_date,
         lag(order_id) OVER (PARTITION BY customer_id ORDER BY day, order_id) AS previous_order_id,
         lag(day) OVER (PARTITION BY customer_id ORDER BY day, order_id) AS prev_day
  FROM d WHERE day IS NOT NULL
)
SELECT customer_id, order_id, order_date, previous_order_id, CAST(order_date - prev_day AS INTEGER) AS days_since_previous
FROM s WHERE previous_order_id IS NOT NULL
