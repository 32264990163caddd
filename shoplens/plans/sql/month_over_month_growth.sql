-- Each month's revenue against the calendar month before it.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), m AS (
  SELECT strftime(day, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue
  FROM d WHERE day IS NOT NULL GROUP BY 1
)
SELECT m.month, m.total_revenue, p.total_revenue AS previous_revenue,
       CAST(m.total_revenue - p.total_revenue AS DECIMAL(28,2)) AS change,
       CASE WHEN p.total_revenue <> 0 THEN
         CAST(sign(m.total_revenue - p.total_revenue) * ((2 * abs(CAST((m.total_revenue - p.total_revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST(p.total_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(p.total_revenue * 100 AS HUGEINT)))) * sign(p.total_revenue) / 10000.0 AS DECIMAL(18,4)) END AS growth
FROM m LEFT JOIN m p ON p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
ORDER BY m.month
