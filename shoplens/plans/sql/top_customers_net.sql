-- Ten highest spenders over orders that are not cancelled.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), c AS (SELECT DISTINCT * FROM customers),
per AS (SELECT customer_id, count(*) AS orders_count, sum(amount) AS total_spent FROM d
        WHERE coalesce(lower(trim(status)) <> 'cancelled', true) GROUP BY 1)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, p.orders_count,
       CAST(p.total_spent AS DECIMAL(28,2)) AS total_spent
FROM per p JOIN c USING (customer_id) ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10
