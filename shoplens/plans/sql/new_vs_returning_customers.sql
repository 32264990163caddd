-- New and returning ordering customers per month.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), a AS (SELECT customer_id, strftime(day, '%Y-%m') AS month, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_id, min(month) AS first_month FROM a GROUP BY 1)
SELECT a.month, count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
       count(*) FILTER (WHERE a.month > f.first_month) AS returning_customers,
       CAST(sum(a.n) AS BIGINT) AS orders_count
FROM a JOIN f ON a.customer_id IS NOT DISTINCT FROM f.customer_id GROUP BY 1 ORDER BY 1
