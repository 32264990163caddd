-- Trailing-year revenue and orders per month and canonical status.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), s AS (
  SELECT *, CASE lower(trim(status)) WHEN 'pending' THEN 'Pending' WHEN 'processing' THEN 'Processing'
    WHEN 'shipped' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' END AS cstatus
  FROM d WHERE day >= DATE '2024-11-13'
)
SELECT strftime(day, '%Y-%m') AS month, cstatus AS status, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS orders_count
FROM s GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
