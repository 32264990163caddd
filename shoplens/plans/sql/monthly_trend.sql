-- Monthly revenue as a bar of at most forty marks scaled to the peak month.
WITH m AS (
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day
  FROM cur
)
SELECT strftime(day, '%Y-%m') AS month, CAST(sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_revenue,
       count(*) AS orders_count
FROM d WHERE day >= DATE '2024-11-13'
GROUP BY 1 ORDER BY 1
), p AS (SELECT max(total_revenue) AS peak FROM m),
b AS (SELECT m.*, CASE WHEN total_revenue IS NOT NULL THEN CAST(greatest(1, (CAST(total_revenue * 100 AS HUGEINT) * 40) // CAST(p.peak * 100 AS HUGEINT)) AS INTEGER) END AS bar_length
      FROM m, p WHERE p.peak > 0)
SELECT month, total_revenue, orders_count, bar_length, repeat('#', bar_length) AS bar,
       '$' || format('{:,.2f}', total_revenue) AS revenue_label
FROM b ORDER BY month
