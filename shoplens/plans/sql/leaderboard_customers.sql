-- The five highest spenders with spend as currency text.
WITH t AS (
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), cust AS (SELECT DISTINCT * FROM customers),
per AS (
  SELECT customer_id, count(*) AS orders_count,
         sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2))) AS total_spent
  FROM cur GROUP BY customer_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email,
       p.orders_count, CAST(p.total_spent AS DECIMAL(28,2)) AS total_spent
FROM per p JOIN cust c USING (customer_id)
ORDER BY total_spent DESC NULLS LAST, customer_id
LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS position, customer_id,
       customer_name AS customer, email, orders_count AS orders, '$' || format('{:,.2f}', total_spent) AS total_spent
FROM t ORDER BY position LIMIT 5
