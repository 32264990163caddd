-- All-time revenue, orders and buying customers per customer state.
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
), d AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day,
         CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM cur
), c AS (SELECT DISTINCT customer_id, state FROM customers)
SELECT c.state, count(*) AS orders_count, count(DISTINCT d.customer_id) AS customers_count,
       CAST(sum(d.amount) AS DECIMAL(28,2)) AS total_revenue
FROM d JOIN c USING (customer_id) GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, state NULLS FIRST
