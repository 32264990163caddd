-- Each sales month's figures at the end of every load month, where they changed.
WITH loads AS (SELECT DISTINCT date_trunc('month', loaded_at) AS k FROM shop_orders),
known AS (
  SELECT k, o.* FROM loads JOIN shop_orders o ON date_trunc('month', o.loaded_at) <= k
  QUALIFY row_number() OVER (PARTITION BY k, order_id ORDER BY loaded_at DESC) = 1
), dated AS (
  SELECT k, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS month,
         coalesce(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)), 0) AS amount
  FROM known
), sums AS (
  SELECT m.month, l.k, coalesce(sum(d.amount), 0) AS revenue, count(d.amount) AS orders
  FROM (SELECT DISTINCT month FROM dated WHERE month IS NOT NULL) m CROSS JOIN loads l
  LEFT JOIN dated d ON d.month = m.month AND d.k = l.k GROUP BY ALL
), changes AS (
  SELECT *, revenue - coalesce(lag(revenue) OVER w, 0) AS dr, orders - coalesce(lag(orders) OVER w, 0) AS dn
  FROM sums WINDOW w AS (PARTITION BY month ORDER BY k)
)
SELECT month, strftime(k, '%Y-%m') AS known_at, CAST(revenue AS DECIMAL(28,2)) AS total_revenue, orders AS orders_count,
       CAST(dr AS DECIMAL(28,2)) AS revenue_change, dn AS orders_change
FROM changes WHERE dr <> 0 OR dn <> 0
