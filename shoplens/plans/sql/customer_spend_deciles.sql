-- Ten near-equal spend groups of ordering customers.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), c AS (SELECT DISTINCT customer_id FROM customers),
per AS (SELECT customer_id, count(*) AS orders_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spent FROM d GROUP BY 1),
r AS (SELECT p.*, row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) - 1 AS pos, count(*) OVER () AS n
      FROM per p JOIN c USING (customer_id))
SELECT customer_id, total_spent, orders_count,
       CAST(CASE WHEN pos < (n % 10) * (n // 10 + 1) THEN pos // (n // 10 + 1) + 1
                 ELSE (n % 10) + (pos - (n % 10) * (n // 10 + 1)) // (n // 10) + 1 END AS INTEGER) AS decile
FROM r
