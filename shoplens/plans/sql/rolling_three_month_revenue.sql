-- Revenue and orders over each month and the two calendar months before it.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), m AS (
  SELECT strftime(day, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS orders_count
  FROM d WHERE day IS NOT NULL GROUP BY 1
)
SELECT m.month, CAST(sum(coalesce(p.total_revenue, 0)) AS DECIMAL(28,2)) AS revenue_3m,
       CAST(sum(p.orders_count) AS BIGINT) AS orders_3m, CAST(count(*) AS INTEGER) AS months_present
FROM m JOIN m p ON p.month IN (m.month, strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'),
                               strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 2 MONTH, '%Y-%m'))
GROUP BY m.month ORDER BY m.month
