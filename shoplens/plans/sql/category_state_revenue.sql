-- Line revenue, units and buying customers per product category and customer state.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
li AS (SELECT DISTINCT * FROM order_items), c AS (SELECT DISTINCT customer_id, state FROM customers),
x AS (SELECT p.category, c.state, cur.customer_id, CAST(CAST(li.subtotal AS VARCHAR) AS DECIMAL(18,2)) AS amount, li.quantity
      FROM li JOIN cur USING (order_id) JOIN products p USING (product_id) JOIN c ON c.customer_id = cur.customer_id)
SELECT category, state, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT customer_id) AS customers
FROM x GROUP BY 1, 2 ORDER BY category NULLS FIRST, total_revenue DESC, state NULLS FIRST
