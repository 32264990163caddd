-- Days from registration to the first validly dated order.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), c AS (
  SELECT DISTINCT customer_id, CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) AS registration_date
  FROM customers WHERE regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(registration_date, '%Y-%m-%d') IS NOT NULL
), f AS (SELECT customer_id, min(day) AS first_order_date FROM d WHERE day IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.registration_date, f.first_order_date, CAST(f.first_order_date - c.registration_date AS INTEGER) AS days
FROM c JOIN f USING (customer_id)
