-- Revenue share of the top 1, 10 and 20 percent of customers.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), c AS (SELECT DISTINCT customer_id FROM customers),
per AS (SELECT customer_id, coalesce(sum(amount), 0) AS total_spent FROM d GROUP BY 1),
r AS (SELECT p.*, row_number() OVER (ORDER BY total_spent DESC, customer_id) - 1 AS pos FROM per p JOIN c USING (customer_id)),
t AS (SELECT count(*) AS n, sum(total_spent) AS grand FROM r),
k AS (SELECT unnest([1, 10, 20]) AS top_percent)
SELECT CAST(k.top_percent AS INTEGER) AS top_percent, CAST(ceil(t.n * k.top_percent / 100) AS BIGINT) AS customers_in_top,
       CAST(coalesce((SELECT sum(total_spent) FROM r WHERE pos < ceil(t.n * k.top_percent / 100)), 0) AS DECIMAL(28,2)) AS revenue_in_top,
       CASE WHEN coalesce(t.grand, 0) <> 0 THEN CAST(coalesce((SELECT sum(total_spent) FROM r WHERE pos < ceil(t.n * k.top_percent / 100)), 0) AS DOUBLE) / CAST(t.grand AS DOUBLE) END AS revenue_share
FROM k, t ORDER BY 1
