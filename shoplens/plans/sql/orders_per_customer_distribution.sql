-- Registered customers per number of distinct orders.
WITH n AS (SELECT customer_id, count(DISTINCT order_id) AS k FROM shop_orders GROUP BY 1)
SELECT CAST(coalesce(n.k, 0) AS BIGINT) AS n_orders, count(*) AS customers
FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN n USING (customer_id) GROUP BY 1 ORDER BY 1
