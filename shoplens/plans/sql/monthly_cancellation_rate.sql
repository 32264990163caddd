-- Per month: current orders, cancelled orders, cancelled revenue and the cancellation rate.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount,
         coalesce(lower(trim(status)) = 'cancelled', false) AS cancelled
  FROM cur
)
SELECT strftime(day, '%Y-%m') AS month, count(*) AS orders_count, count(*) FILTER (WHERE cancelled) AS cancelled_orders,
       CAST(sum(amount) FILTER (WHERE cancelled) AS DECIMAL(28,2)) AS cancelled_revenue,
       count(*) FILTER (WHERE cancelled) / count(*) AS cancellation_rate
FROM d WHERE day IS NOT NULL GROUP BY 1 ORDER BY 1
