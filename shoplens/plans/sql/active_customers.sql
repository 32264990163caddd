-- Distinct buyers of every order day and of the 7, 30 and 365 days that end with it.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), b AS (
  SELECT DISTINCT CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS day, customer_id FROM cur
  WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
), d AS (SELECT DISTINCT day FROM b)
SELECT d.day, count(DISTINCT customer_id) FILTER (WHERE b.day = d.day) AS buyers_1,
       count(DISTINCT customer_id) FILTER (WHERE b.day > d.day - 7) AS buyers_7,
       count(DISTINCT customer_id) FILTER (WHERE b.day > d.day - 30) AS buyers_30, count(DISTINCT customer_id) AS buyers_365
FROM d JOIN b ON b.day BETWEEN d.day - 364 AND d.day GROUP BY 1
