-- Per month: ordering customers and those whose next order follows within 90 days.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), s AS (
  SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day, order_id) AS next_day
  FROM d WHERE day IS NOT NULL
), m AS (
  SELECT customer_id, strftime(day, '%Y-%m') AS month, max(CASE WHEN next_day - day <= 90 THEN 1 ELSE 0 END) AS rep
  FROM s GROUP BY 1, 2
)
SELECT month, count(*) AS customers, CAST(sum(rep) AS BIGINT) AS repeat_customers, sum(rep) / count(*) AS repeat_rate
FROM m GROUP BY 1 ORDER BY 1
